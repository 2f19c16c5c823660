"""Streaming jobs for external model responses, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsift.operators import hybrid, zero_shot
from mailsift.operators.rules import with_rule_labels
from mailsift.sources.incremental import AppendTable, UpsertTable, partition_by_id_range
from mailsift.sources.workspace import checkpoint_dataframe
from mailsift.streaming.job import StreamJob, deduplicate_stream, create_upsert_job

_AGREEMENT_SCHEMA = "scored_date date, n_calls bigint, n_agree bigint, agreement double, miscalibrated boolean"


def _filter_valid_calls(calls: DataFrame, preset: str) -> DataFrame:
    logits = F.col(zero_shot.logits_column(preset))
    return calls.filter(zero_shot.has_valid_logits(logits)).withColumn("logits", logits)


def revise_labels(
    emails: DataFrame,
    calls: DataFrame,
    phrases: DataFrame,
    job_dir: str,
    preset: str = zero_shot.DEFAULT_PRESET,
) -> StreamJob:
    """Store each email's rule label on arrival, then upsert its hybrid label for each newer model response.

    A stream-stream join would have to buffer both inputs indefinitely. A single aggregation by
    email_id keeps only the label and the latest call in state, regardless of arrival order.
    """
    labels = with_rule_labels(emails, phrases).select("email_id", "rule_label")
    responses = _filter_valid_calls(calls, preset).select(
        "email_id", "call_id", "logits"
    )
    logits = F.col("logits")
    latest_labels = (
        labels.unionByName(responses, allowMissingColumns=True)
        .groupBy("email_id")
        .agg(
            F.max("rule_label").alias("rule_label"),
            F.max_by(logits, "call_id").alias("logits"),
        )
        .filter(F.col("rule_label").isNotNull())
        .withColumn("model_label", zero_shot.model_label(logits))
        .withColumn("model_confidence", zero_shot.model_confidence(logits))
        .withColumns(hybrid.decision_columns())
        .select("email_id", *hybrid.HYBRID_COLUMNS)
    )
    return create_upsert_job(latest_labels, job_dir, ["email_id"])


def monitor_agreement(
    emails: DataFrame,
    calls: DataFrame,
    phrases: DataFrame,
    job_dir: str,
    preset: str = zero_shot.DEFAULT_PRESET,
) -> StreamJob:
    """Track daily agreement between the streaming `calls` and the rule labels of the static `emails`.

    Rule labels are materialized on the first run, and each batch reads only the partitions containing its IDs.
    """
    spark = calls.sparkSession
    labeled_df = with_rule_labels(emails, phrases).select("email_id", "rule_label")
    rule_labels = AppendTable(
        spark,
        f"{job_dir}/rule_labels",
        labeled_df.schema,
        partition_by_id_range("email_id"),
    )
    if not rule_labels.batches():
        rule_labels.write(labeled_df, 0)

    predictions = _filter_valid_calls(calls, preset).select(
        "call_id",
        "email_id",
        F.col("scored_at").cast("date").alias("scored_date"),
        zero_shot.model_label(F.col("logits")).alias("model_label"),
    )
    table = UpsertTable(
        spark,
        f"{job_dir}/table",
        StructType.fromDDL(_AGREEMENT_SCHEMA),
        ["scored_date"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate before the join to avoid skew from emails with very many calls.
        call_counts = checkpoint_dataframe(
            batch_df.groupBy("email_id", "scored_date", "model_label").agg(
                F.count("*").alias("n_calls")
            )
        )
        n_agree = F.when(
            F.col("model_label") == F.col("rule_label"), F.col("n_calls")
        ).otherwise(0)
        joined_df = call_counts.join(
            rule_labels.read(parts=rule_labels.parts_of(call_counts)), "email_id"
        )
        increments = joined_df.select(
            "scored_date", "n_calls", n_agree.alias("n_agree")
        )
        totals = (
            increments.unionByName(
                table.read(as_of=batch_id - 1).select(*increments.columns)
            )
            .groupBy("scored_date")
            .agg(F.sum("n_calls").alias("n_calls"), F.sum("n_agree").alias("n_agree"))
        )
        table.write(
            totals.withColumns(
                hybrid.agreement_columns(F.col("n_agree"), F.col("n_calls"))
            ),
            batch_id,
        )

    return StreamJob(
        deduplicate_stream(predictions, "call_id"), job_dir, table, write_batch
    )
