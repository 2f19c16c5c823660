"""Streaming jobs that run until all available input in the data directory is processed.

Each job returns its persisted output. Rerunning with the same `output_dir` processes only the files
that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.rules import LOW_CONFIDENCE
from mailsift.models.classifier import TextClassifier
from mailsift.operators.enrichment import ANNOTATION_COLUMNS
from mailsift.queries.exports import LABELLED_RECORDS_SQL
from mailsift.queries.rules import RULE_LABELS_SQL, labelled_sql
from mailsift.queries.runs import ENRICHED_DELIVERIES
from mailsift.queries.training import save_final_model
from mailsift.queries.zero_shot import valid_calls_sql
from mailsift.sources.tables import read_mail, read_phrases, stream_mail, stream_table
from mailsift.sources.workspace import new_run_dir
from mailsift.streaming import applications, deliveries, exports, model_calls


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_run_dir(spark, "stream")


def stream_enrich_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming emails and write one row per delivery."""
    feed = stream_mail(spark, data_dir, "email_feed")
    return deliveries.enrich_deliveries(
        feed, read_phrases(spark, data_dir), _resolve_output_dir(spark, output_dir)
    ).catch_up()


DELIVERY_FINDINGS_SQL = f"""
SELECT delivery_id, email_id, received_at, {', '.join(ANNOTATION_COLUMNS)} FROM ({ENRICHED_DELIVERIES})"""


def stream_predict_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify incoming emails with the saved ensemble. The model is trained only on the first run."""
    run_dir = _resolve_output_dir(spark, output_dir)
    model_path = f"{run_dir}/stream_model"
    if not TextClassifier.is_saved(spark, model_path):
        save_final_model(spark, data_dir, model_path)
    feed = stream_mail(spark, data_dir, "email_feed")
    return deliveries.predict_deliveries(
        feed, read_phrases(spark, data_dir), model_path, run_dir
    ).catch_up()


def stream_daily_label_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running delivery counts by sent date and rule label, including all late-arriving data."""
    feed = stream_mail(spark, data_dir, "email_feed")
    return deliveries.count_daily_labels(
        feed, read_phrases(spark, data_dir), _resolve_output_dir(spark, output_dir)
    ).catch_up()


DAILY_LABEL_COUNTS_SQL = f"""
SELECT parsed_datetime::DATE AS sent_date, rule_label, count(*) AS n_deliveries,
       count(*) FILTER (received_at > parsed_datetime + INTERVAL 24 HOURS) AS n_late
FROM {labelled_sql('(SELECT DISTINCT * FROM email_feed)')}
WHERE parsed_datetime IS NOT NULL
GROUP BY ALL"""


def stream_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label incoming CSV exports, quarantine malformed records, and return counts by file and label."""
    files = stream_table(spark, data_dir, "email_files")
    labelled = exports.label_exports(
        files, read_phrases(spark, data_dir), _resolve_output_dir(spark, output_dir)
    ).catch_up()
    return labelled.groupBy("file_id", "rule_label").agg(
        F.count("*").alias("n_emails"),
        F.count_if(F.col("rule_confidence") < LOW_CONFIDENCE).alias("n_low_confidence"),
    )


EXPORT_LABEL_COUNTS_SQL = f"""
SELECT file_id, rule_label, count(*) AS n_emails, count(*) FILTER (rule_confidence < 0.6) AS n_low_confidence
FROM {LABELLED_RECORDS_SQL}
GROUP BY ALL"""


def stream_application_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the current status of each application, handling out-of-order emails."""
    emails = stream_mail(spark, data_dir)
    phrases = read_phrases(spark, data_dir)
    return applications.track_applications(
        emails, phrases, _resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_hybrid_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign rule labels on arrival and update them when the delayed model predictions arrive."""
    emails = stream_mail(spark, data_dir)
    calls = stream_table(spark, data_dir, "email_logits")
    job = model_calls.revise_labels(
        emails,
        calls,
        read_phrases(spark, data_dir),
        _resolve_output_dir(spark, output_dir),
    )
    return job.catch_up()


def stream_agreement_alarm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor daily agreement between model predictions and rule labels, flagging days with low agreement."""
    emails = read_mail(spark, data_dir)
    calls = stream_table(spark, data_dir, "email_logits")
    job = model_calls.monitor_agreement(
        emails,
        calls,
        read_phrases(spark, data_dir),
        _resolve_output_dir(spark, output_dir),
    )
    return job.catch_up()


DAILY_AGREEMENT_SQL = f"""
SELECT scored_at::DATE AS scored_date, count(*) AS n_calls, count(*) FILTER (model_label = rule_label) AS n_agree,
       n_agree / n_calls AS agreement, agreement < 0.70 AS miscalibrated
FROM ({valid_calls_sql('email_logits', 'balanced')}) JOIN ({RULE_LABELS_SQL}) USING (email_id)
GROUP BY scored_date"""
