"""TF-IDF features over `clean_body`: sublinear term frequency, smoothed IDF and L2 normalization."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from mailsift.concurrency import run_concurrently
from mailsift.functions.batches import iter_chunks
from mailsift.functions.expressions import collection_literal
from mailsift.functions.probability import array_sum
from mailsift.functions.term_batches import TermCounter, count_terms
from mailsift.operators.frames import collect_bounded, with_projection_barrier
from mailsift.sources.workspace import checkpoint_dataframe

MAX_TERMS = 8000
MIN_DOC_FREQ = 2
MAX_DOC_SHARE = 0.95

# Size limit for a vocabulary, which is sent to every executor.
VOCABULARY_LIMIT = 200_000

_DOC_COUNT_SENTINEL = ""
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_VECTOR_SCHEMA = pa.schema(
    {
        "n_terms": pa.int32(),
        "term_idxs": pa.list_(pa.int32()),
        "counts": _FLOAT_LIST_TYPE,
        "weights": _FLOAT_LIST_TYPE,
    }
)


def build_vocabulary_table(
    documents: DataFrame,
    max_terms: int = MAX_TERMS,
    min_doc_freq: int = MIN_DOC_FREQ,
    max_doc_share: float = MAX_DOC_SHARE,
) -> DataFrame:
    """Return the `max_terms` most frequent terms within the document frequency bounds.

    Columns: term, term_idx (in alphabetical order), doc_freq, corpus_count, idf. Both counts are
    pre-aggregated per chunk of documents and then summed in a single aggregation by term.
    """
    return _select_vocabulary_terms(
        _term_counts(documents, F.lit(0), ["term"]),
        max_terms,
        min_doc_freq,
        max_doc_share,
    )


def _term_counts(documents: DataFrame, part: Column, keys: list[str]) -> DataFrame:
    """Aggregate doc_freq and corpus_count by `keys` (term and/or part). A sentinel term holds the document count."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part = (
            batch.filter(batch["part"].to_numpy() == part_id)
            for batch in batches
            for part_id in np.unique(batch["part"])
        )
        for chunk in iter_chunks(by_part):
            sentinel_counts = [_DOC_COUNT_SENTINEL], [len(chunk)], [len(chunk)]
            for columns in (count_terms(chunk["clean_body"]), sentinel_counts):
                part_ids = pa.repeat(chunk["part"][0], len(columns[0]))
                yield pa.record_batch(
                    [*columns, part_ids], ["term", "doc_freq", "corpus_count", "part"]
                )

    return (
        documents.select("clean_body", part.cast("bigint").alias("part"))
        .mapInArrow(
            count_batches,
            "term string, doc_freq bigint, corpus_count bigint, part bigint",
        )
        .groupBy(*keys)
        .agg(
            F.sum("doc_freq").alias("doc_freq"),
            F.sum("corpus_count").alias("corpus_count"),
        )
    )


def _select_vocabulary_terms(
    counts_df: DataFrame,
    max_terms: int,
    min_doc_freq: int = MIN_DOC_FREQ,
    max_doc_share: float = MAX_DOC_SHARE,
) -> DataFrame:
    doc_freq = F.col("doc_freq")
    # The sentinel's count is the number of documents. Spark reuses the shuffle for this subquery as long as both
    # branches use both counts and neither filters on the term alone, which would be pushed below the shuffle.
    n_documents = counts_df.agg(F.max(F.least(doc_freq, "corpus_count"))).scalar()
    meets_min_doc_freq = (
        F.when(F.col("term") != _DOC_COUNT_SENTINEL, doc_freq) >= min_doc_freq
    )
    selected_df = (
        counts_df.where(meets_min_doc_freq & (doc_freq / n_documents <= max_doc_share))
        .orderBy(F.desc("corpus_count"), "term")
        .limit(max_terms)
    )
    return selected_df.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_idx"),
        "doc_freq",
        "corpus_count",
        (F.log((1 + n_documents) / (1 + doc_freq)) + 1).alias("idf"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms and their IDF, ordered by term index. Vectorization needs no shuffle and supports streaming."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Vocabulary":
        """Load a vocabulary from a table with the columns term, term_idx and idf."""
        rows = sorted(
            collect_bounded(
                table.select("term_idx", "term", "idf"),
                VOCABULARY_LIMIT,
                "vocabulary terms",
            )
        )
        return cls(tuple(row.term for row in rows), tuple(row.idf for row in rows))

    @classmethod
    def fit(cls, documents: DataFrame, max_terms: int = MAX_TERMS) -> "Vocabulary":
        """Fit on the `clean_body` of `documents`."""
        return cls.from_table(build_vocabulary_table(documents, max_terms))

    @classmethod
    def fit_each(
        cls,
        documents: DataFrame,
        predicates: Sequence[Column],
        max_terms: int = MAX_TERMS,
    ) -> list["Vocabulary"]:
        """Fit one vocabulary per predicate (up to 63) on the matching documents, counting terms in a single pass."""
        bitmask = sum(
            F.when(predicate, F.lit(1 << bit).cast("bigint")).otherwise(0)
            for bit, predicate in enumerate(predicates)
        )
        counts_df = checkpoint_dataframe(
            _term_counts(documents, bitmask, ["term", "part"])
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("doc_freq", "corpus_count")]
        subsets = (
            counts_df.where(F.getbit("part", F.lit(bit)) == 1)
            for bit in range(len(predicates))
        )
        tables = [
            _select_vocabulary_terms(
                subset_df.groupBy("term").agg(*sum_exprs), max_terms
            )
            for subset_df in subsets
        ]
        return run_concurrently(
            documents.sparkSession,
            *(partial(cls.from_table, table) for table in tables),
        )

    def term_at(self, term_idx: Column) -> Column:
        """Return the term at the given index."""
        return collection_literal(self.terms)[term_idx]

    def count_known(self, documents: DataFrame) -> DataFrame:
        """Add the total term count `n_terms`, plus sorted `term_idxs` and their `counts` for in-vocabulary terms."""
        return self._with_parts(documents, ["n_terms", "term_idxs", "counts"])

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add each document's sparse vector as `term_idxs` and `weights`, both empty if no term is in vocabulary."""
        return self._with_parts(documents, ["term_idxs", "weights"])

    def vectors(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield the `count_known` and `transform` columns for each bounded chunk of `texts`. Runs on executors."""
        idf = np.array(self.idf)
        for chunk in iter_chunks([pa.record_batch({"text": texts})]):
            n_terms, doc_idxs, term_idxs, counts = self._counter.count(chunk["text"])
            raw_weights = (1 + np.log(counts)) * idf[term_idxs]
            weights = (
                raw_weights
                / np.sqrt(np.bincount(doc_idxs, raw_weights * raw_weights))[doc_idxs]
            )
            offsets = np.searchsorted(doc_idxs, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_idxs, counts.astype(float), weights)
            )
            yield pa.record_batch(
                [n_terms.astype(np.int32), *list_arrays], _VECTOR_SCHEMA
            )

    def _with_parts(self, documents: DataFrame, field_names: list[str]) -> DataFrame:
        struct_type = pa.struct(map(_VECTOR_SCHEMA.field, field_names))

        @F.arrow_udf(from_arrow_type(struct_type))
        def vectorize(texts: pa.Array) -> pa.Array:
            chunks = [
                batch.select(field_names).to_struct_array()
                for batch in self.vectors(texts)
            ]
            return pa.chunked_array(chunks, struct_type).combine_chunks()

        # Mark the UDF nondeterministic so the optimizer cannot inline it into a later filter and push that down.
        vectors_df = with_projection_barrier(documents).withColumn(
            "_vector", vectorize.asNondeterministic()("clean_body")
        )
        return vectors_df.withColumns(
            {name: F.col("_vector")[name] for name in field_names}
        ).drop("_vector")

    @cached_property
    def _counter(self) -> TermCounter:
        return TermCounter(self.terms)


def term_weights(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return TF-IDF weights in long format: one row per email_id and in-vocabulary term."""
    entries = F.inline(F.arrays_zip("term_idxs", "weights")).alias("term_idx", "weight")
    return (
        vocabulary.transform(documents)
        .select("email_id", entries)
        .select(
            "email_id",
            vocabulary.term_at(F.col("term_idx")).alias("term"),
            "term_idx",
            "weight",
        )
    )


def top_terms(
    documents: DataFrame, vocabulary: Vocabulary, label_col: str, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` terms per label, ranked by mean weight over all documents with that label."""
    # Every document adds weight 1 at the sentinel index -1, which then sums to the label's document count.
    entries = F.arrays_zip(
        F.array_prepend("term_idxs", -1), F.array_prepend("weights", 1.0)
    )
    weight_sums_df = (
        vocabulary.transform(documents)
        .select(label_col, F.inline(entries).alias("term_idx", "weight"))
        .groupBy(label_col, "term_idx")
        .agg(F.sum("weight").alias("weight"))
    )
    # Window partitions are bounded: after aggregation, a label has at most one row per vocabulary term.
    label_window = Window.partitionBy(label_col)
    n_documents = F.max(F.when(F.col("term_idx") == -1, F.col("weight"))).over(
        label_window
    )
    # Round to nine decimals so that floating-point summation order does not break ties between equal means.
    rank_window = label_window.orderBy(F.round("mean_weight", 9).desc(), "term_idx")
    return (
        weight_sums_df.withColumn("mean_weight", F.col("weight") / n_documents)
        .where(F.col("term_idx") >= 0)
        .withColumn("term_rank", F.row_number().over(rank_window))
        .where(F.col("term_rank") <= top_n)
        .select(
            label_col,
            "term_rank",
            vocabulary.term_at(F.col("term_idx")).alias("term"),
            "mean_weight",
        )
    )


def vocabulary_coverage(
    documents: DataFrame, vocabulary: Vocabulary, label_col: str
) -> DataFrame:
    """Return the fraction of term occurrences covered by `vocabulary` for each label."""
    counts_df = vocabulary.count_known(documents).select(
        label_col, "n_terms", array_sum(F.col("counts")).cast("bigint").alias("n_known")
    )
    return counts_df.groupBy(label_col).agg(
        F.count("*").alias("n_emails"),
        F.sum("n_terms").alias("n_terms"),
        F.sum("n_known").alias("n_known"),
        F.try_divide(F.sum("n_known"), F.sum("n_terms")).alias("coverage"),
        F.count_if(F.col("n_known") == 0).alias("n_unseen_emails"),
    )
