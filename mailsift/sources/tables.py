"""Batch and streaming I/O for Parquet tables, stored in a data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.enrichment import drop_null_bodies
from mailsift.sources import storage
from mailsift.sources.file_streams import file_stream

_MESSAGE_SCHEMA = "sender string, parsed_datetime timestamp_ntz, email_body string, company string, subject string"

STREAM_SCHEMAS = {
    "emails": f"email_id bigint, {_MESSAGE_SCHEMA}",
    "email_feed": f"delivery_id bigint, email_id bigint, received_at timestamp_ntz, {_MESSAGE_SCHEMA}",
    "email_files": "file_id bigint, file_name string, csv_text string",
    "email_logits": (
        "call_id bigint, email_id bigint, scored_at timestamp_ntz, "
        "fast_logits array<double>, balanced_logits array<double>, best_logits array<double>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` without any transformations."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `df` as table `name` in `output_dir`, overwriting the previous run's output, and read it back."""
    path = storage.reserve_output_path(df.sparkSession, output_dir, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_small_scan(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that is too small to keep every core busy.

    Text processing costs far more per byte than Spark assumes when it sizes splits, and when a few
    files are split, only splits that start a row group get any rows. Large inputs are returned
    unchanged, without a shuffle. For a stream, size is estimated from `like`, a batch scan of the same files.
    """
    sizing_df = df if like is None else like
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = sizing_df.rdd.getNumPartitions()
    is_small = (
        n_splits < 2 * n_cores and min(n_splits, len(sizing_df.inputFiles())) < n_cores
    )
    return df.repartition(n_cores) if is_small else df


def read_mail(spark: SparkSession, data_dir: str, name: str = "emails") -> DataFrame:
    """Read emails with a non-null body, repartitioning small inputs for text processing."""
    return drop_null_bodies(repartition_small_scan(read_table(spark, data_dir, name)))


def read_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the phrase table used for rule-based labeling."""
    return read_table(spark, data_dir, "rule_phrases")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and new files using an explicit schema."""
    reader = file_stream(spark).schema(STREAM_SCHEMAS[name])
    path = table_path(data_dir, name)
    # The file source requires a directory or glob; braces create a glob that matches only this file.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if storage.is_file(spark, path) else path
    )


def stream_mail(spark: SparkSession, data_dir: str, name: str = "emails") -> DataFrame:
    """Stream emails with a non-null body, repartitioning small single-file inputs for text processing."""
    stream = stream_table(spark, data_dir, name)
    if storage.is_file(spark, table_path(data_dir, name)):
        stream = repartition_small_scan(stream, like=read_table(spark, data_dir, name))
    return drop_null_bodies(stream)
