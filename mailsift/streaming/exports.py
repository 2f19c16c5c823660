"""Streaming job that labels CSV exports as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailsift.operators.rules import with_rule_labels
from mailsift.sources import csv_exports, csv_records
from mailsift.sources.incremental import AppendTable
from mailsift.streaming.job import StreamJob


def quarantine_table(spark: SparkSession, job_dir: str) -> AppendTable:
    """Return the table of malformed records quarantined by the job in `job_dir`."""
    return AppendTable(
        spark,
        f"{job_dir}/quarantine",
        StructType.fromDDL(csv_exports.QUARANTINE_SCHEMA),
    )


def label_exports(
    files: DataFrame, phrases: DataFrame, job_dir: str, needs_id: bool = True
) -> StreamJob:
    """Append each file's valid records with their rule labels, and quarantine malformed records.

    `files` is a stream of file_id and csv_text, or `csv_records.stream_lines`. For `needs_id`, see
    `csv_exports.parse_records`.
    """
    to_records = (
        csv_records.from_texts
        if "csv_text" in files.columns
        else csv_records.from_lines
    )

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return csv_exports.parse_records(to_records(batch_df), needs_id)

    def label_valid_records(records: DataFrame) -> DataFrame:
        return with_rule_labels(csv_exports.kept(records).drop("has_labels"), phrases)

    spark = files.sparkSession
    empty_records = parse_batch(spark.createDataFrame([], files.schema))
    table = AppendTable(
        spark, f"{job_dir}/table", label_valid_records(empty_records).schema
    )
    quarantine = quarantine_table(spark, job_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = parse_batch(batch_df).persist()
        try:
            table.write(label_valid_records(records), batch_id)
            quarantine.write(csv_exports.malformed(records), batch_id)
        finally:
            records.unpersist()

    return StreamJob(files, job_dir, table, write_batch)
