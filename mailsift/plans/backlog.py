"""Build the deduplicated backlog of texts that the slow external model has not yet scored."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.functions.text import model_body
from mailsift.operators import zero_shot
from mailsift.operators.enrichment import drop_null_bodies
from mailsift.operators.frames import deduplicate_by_key
from mailsift.operators.scoring import BATCH_SIZE
from mailsift.sources.tables import write_table
from mailsift.sources.workspace import checkpoint_dataframe

# monotonically_increasing_id stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


def write_backlog(
    emails: DataFrame,
    feed: DataFrame,
    calls: DataFrame,
    output_dir: str,
    preset: str = zero_shot.DEFAULT_PRESET,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write and return `scoring_backlog`: the distinct texts of current messages that have no valid prediction.

    A message's current version is its latest delivery in `feed`, falling back to its row in `emails`. `calls`
    refers to the rows of `emails`, and a prediction applies to every message with the same text. Columns: the
    smallest email_id with the text, model_body, n_emails, and batch_no, which is assigned in id order.
    Texts are compared by hash, and bodies are joined back only for the unscored ones.
    """
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    scored_df = zero_shot.latest_logits(calls, [preset])
    deliveries_df = checkpoint_dataframe(
        deduplicate_by_key(feed, ["email_id"], greatest="delivery_id").select(
            "email_id", "email_body"
        )
    )
    export_hashes_df = checkpoint_dataframe(
        _hash_texts(emails).withColumn("is_delivered", F.lit(False))
    )
    current_df = export_hashes_df.join(
        deliveries_df, "email_id", "left_anti"
    ).unionByName(_hash_texts(deliveries_df).withColumn("is_delivered", F.lit(True)))
    unscored_df = (
        current_df.groupBy("digest")
        .agg(
            F.min(F.struct("email_id", "is_delivered")).alias("first"),
            F.count("*").alias("n_emails"),
        )
        .join(
            export_hashes_df.join(scored_df, "email_id", "left_semi")
            .select("digest")
            .distinct(),
            "digest",
            "left_anti",
        )
        .select("first.*", "n_emails")
    )
    bodies_df = emails.select(
        "email_id", "email_body", F.lit(False).alias("is_delivered")
    ).unionByName(deliveries_df.withColumn("is_delivered", F.lit(True)))
    backlog_df = _with_global_row_number(unscored_df, "email_id").join(
        bodies_df, ["email_id", "is_delivered"]
    )
    batch_no = F.call_function("div", F.col("number"), F.lit(batch_size)).alias(
        "batch_no"
    )
    return write_table(
        backlog_df.select("email_id", _text(), "n_emails", batch_no),
        output_dir,
        "scoring_backlog",
    )


def _text() -> Column:
    return model_body(F.col("email_body")).alias("model_body")


def _hash_texts(messages: DataFrame) -> DataFrame:
    return drop_null_bodies(messages).select(
        "email_id", F.unhex(F.sha2(_text(), 256)).alias("digest")
    )


def _with_global_row_number(df: DataFrame, order: str) -> DataFrame:
    """Add a zero-based `number` sorted by `order`. Rows are numbered per partition; only the sizes are collected."""
    sorted_df = checkpoint_dataframe(
        df.orderBy(order).withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _ROW_OFFSET_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = collection_literal(
        [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))],
        "array<bigint>",
    )
    return sorted_df.withColumn(
        "number", offsets[partition_id] + F.col("place") % (1 << _ROW_OFFSET_BITS)
    ).drop("place")
