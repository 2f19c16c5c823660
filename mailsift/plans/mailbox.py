"""Build the enriched mailbox by full load from an export or by incremental upsert from a delivery feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.enrichment import (
    ENRICHED_COLUMNS,
    ANNOTATION_COLUMNS,
    drop_null_bodies,
    enrich,
)
from mailsift.operators.frames import deduplicate_by_key, task_count
from mailsift.sources.incremental import UpsertTable, partition_by_id_range
from mailsift.sources.tables import write_table
from mailsift.sources.workspace import checkpoint_dataframe


def write_enriched(emails: DataFrame, phrases: DataFrame, output_dir: str) -> DataFrame:
    """Enrich every message that has a body, write the table `enriched_emails` and return it."""
    enriched_df = enrich(drop_null_bodies(emails), phrases).select(
        "email_id", *ENRICHED_COLUMNS
    )
    return write_table(enriched_df, output_dir, "enriched_emails")


def merge_feed(
    emails: DataFrame, feed: DataFrame, phrases: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert `feed` into the table in `table_dir` and return the updated table.

    The first run initializes the table from `emails`. A message's delivery with the highest
    delivery_id replaces all of its fields, or deletes it if the body is null. Only deliveries
    newer than the stored version are enriched and written, so the merge is idempotent, tolerates
    out-of-order deliveries and can be retried after an interruption. It reads only the
    partitions that cover the feed's ids, and skips the write if there are no updates.
    """
    initial_df = _to_versioned_rows(
        drop_null_bodies(emails).withColumn("delivery_id", F.lit(None).cast("bigint")),
        phrases,
    )
    table = UpsertTable(
        emails.sparkSession,
        table_dir,
        initial_df.schema,
        ["email_id"],
        partition_by_id_range("email_id"),
    )
    if table.last_batch() is None:
        table.write(initial_df, 0)

    existing_df = table.read(parts=table.parts_of(feed)).select(
        "email_id", F.col("delivery_id").alias("stored_id")
    )
    updates_df = checkpoint_dataframe(
        deduplicate_by_key(feed, ["email_id"], greatest="delivery_id")
        .join(existing_df.dropna(), "email_id", "left")
        .filter(
            F.col("stored_id").isNull() | (F.col("delivery_id") > F.col("stored_id"))
        )
        .repartition(task_count(feed), "delivery_id")
    )
    if not updates_df.isEmpty():
        table.write(_to_versioned_rows(updates_df, phrases), table.last_batch() + 1)
    return table.read().filter(~F.col("removed")).drop("removed")


def _to_versioned_rows(messages: DataFrame, phrases: DataFrame) -> DataFrame:
    """Enrich messages into the table schema. Deletes are kept as tombstones so older deliveries cannot undo them."""
    flagged_df = messages.withColumn("removed", F.col("email_body").isNull()).fillna(
        "", ["email_body"]
    )
    return enrich(flagged_df, phrases).select(
        "email_id",
        "delivery_id",
        "company",
        "subject",
        "parsed_datetime",
        *ANNOTATION_COLUMNS,
        "removed"
    )
