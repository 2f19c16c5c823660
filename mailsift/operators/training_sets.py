"""Labelled training sets with the columns source, email_id, clean_body, label and label_confidence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.enrichment import with_clean_body
from mailsift.operators.frames import require_columns
from mailsift.operators.rules import with_rule_labels

REAL = "real"
SYNTHETIC = "synthetic"


def from_real(
    emails: DataFrame, phrases: DataFrame, key: str = "email_id"
) -> DataFrame:
    """Build a training set from real emails, with the rule label as the target. `key` must be unique."""
    return from_enriched(with_clean_body(with_rule_labels(emails, phrases)), key)


def from_enriched(enriched_df: DataFrame, key: str = "email_id") -> DataFrame:
    """Build a training set from real emails that already have `clean_body` and a rule label. `key` must be unique."""
    return enriched_df.select(
        F.lit(REAL).alias("source"),
        F.col(key).alias("email_id"),
        "clean_body",
        F.col("rule_label").alias("label"),
        F.col("rule_confidence").alias("label_confidence"),
    )


def from_synthetic(
    synthetic_df: DataFrame, key: str = "email_id", label_col: str = "true_label"
) -> DataFrame:
    """Build a training set from synthetic emails, with `label_col` as the target. `key` must be unique."""
    require_columns(synthetic_df, label_col)
    return with_clean_body(synthetic_df).select(
        F.lit(SYNTHETIC).alias("source"),
        F.col(key).alias("email_id"),
        "clean_body",
        F.col(label_col).alias("label"),
    )


def union_training_sets(real_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union two training sets without deduplicating, since an id present in both refers to different messages."""
    if real_df.schema["email_id"].dataType != synthetic_df.schema["email_id"].dataType:
        real_df, synthetic_df = (
            df.withColumn("email_id", F.col("email_id").cast("string"))
            for df in (real_df, synthetic_df)
        )
    return real_df.unionByName(synthetic_df, allowMissingColumns=True)


def with_given_or_rule_labels(records: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add `label`, `label_confidence` and `label_source`, using the file's label if `has_labels`, else the rules."""
    has_labels = F.col("has_labels")
    given_label = (
        F.col("true_label") if "true_label" in records.columns else F.lit(None)
    )
    return with_rule_labels(records, phrases).select(
        *records.columns,
        F.when(has_labels, given_label).otherwise(F.col("rule_label")).alias("label"),
        F.when(~has_labels, F.col("rule_confidence")).alias("label_confidence"),
        F.when(has_labels, "given").otherwise("rules").alias("label_source"),
    )


def class_weights(training_set: DataFrame) -> DataFrame:
    """Return each label's index, row count per source and balanced class weight."""
    label_counts_df = training_set.groupBy("label").agg(
        F.count_if(F.col("source") == SYNTHETIC).alias("n_synthetic"),
        F.count_if(F.col("source") == REAL).alias("n_real"),
    )
    # An unpartitioned window is safe here because there is only one row per label.
    global_window = Window.partitionBy()
    n_rows = F.col("n_synthetic") + F.col("n_real")
    return label_counts_df.select(
        "label",
        (F.row_number().over(global_window.orderBy("label")) - 1).alias("label_idx"),
        "n_synthetic",
        "n_real",
        (
            F.sum(n_rows).over(global_window)
            / (F.count("*").over(global_window) * n_rows)
        ).alias("class_weight"),
    )
