"""Shared helpers for reading, ordering and identifying documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.frames import require_columns

DOC_KEY = ("doc_order", "variant")

_NULL_ID_ORDER = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns, which identify a document and define its sort order in the corpus.

    Documents are ordered by id, nulls last. Different texts with the same id are distinct documents,
    ordered by text hash. Rows with the same id and text are the same document.
    """
    doc_order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_ORDER))
    return [doc_order.alias("doc_order"), F.xxhash64(text_or_empty()).alias("variant")]


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, the `DOC_KEY` columns and `text`."""
    require_columns(docs, "doc_id", "text")
    return docs.select("doc_id", *key_columns(), text_or_empty())


def column_named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def in_fold(doc_id: Column, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id's decimal string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)
