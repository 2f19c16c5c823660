"""Streaming jobs for the at-least-once email delivery feed. `feed` contains rows with a non-null body.

Duplicate deliveries yield identical results, so deduplication runs after text processing, once bodies are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.models.classifier import TextClassifier
from mailsift.operators.enrichment import ANNOTATION_COLUMNS, enrich, with_clean_body
from mailsift.operators.rules import with_rule_labels
from mailsift.streaming.job import (
    StreamJob,
    create_append_job,
    deduplicate_stream,
    create_upsert_job,
)

LATE_AFTER_HOURS = 24


def enrich_deliveries(feed: DataFrame, phrases: DataFrame, job_dir: str) -> StreamJob:
    """Enrich, deduplicate and append deliveries."""
    metadata_columns = ("delivery_id", "email_id", "received_at")
    return create_append_job(
        deduplicate_stream(
            enrich(feed, phrases).select(*metadata_columns, *ANNOTATION_COLUMNS),
            "delivery_id",
        ),
        job_dir,
    )


def predict_deliveries(
    feed: DataFrame, phrases: DataFrame, model_path: str, job_dir: str
) -> StreamJob:
    """Append deduplicated deliveries with rule labels and predictions from the model saved at `model_path`."""
    model = TextClassifier.load(feed.sparkSession, model_path)
    predictions = model.predict(with_clean_body(with_rule_labels(feed, phrases)))
    labels = predictions.select("delivery_id", "email_id", "rule_label", "prediction")
    return create_append_job(deduplicate_stream(labels, "delivery_id"), job_dir)


def count_daily_labels(feed: DataFrame, phrases: DataFrame, job_dir: str) -> StreamJob:
    """Upsert total and late delivery counts per sent date and rule label."""
    sent_at = F.col("parsed_datetime")
    is_late = F.col("received_at") > sent_at + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )
    labeled_df = with_rule_labels(feed.filter(sent_at.isNotNull()), phrases).select(
        "delivery_id",
        sent_at.cast("date").alias("sent_date"),
        "rule_label",
        is_late.alias("is_late"),
    )
    key_columns = ("sent_date", "rule_label")
    counts = (
        deduplicate_stream(labeled_df, "delivery_id")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n_deliveries"), F.count_if("is_late").alias("n_late"))
    )
    return create_upsert_job(counts, job_dir, key_columns)
