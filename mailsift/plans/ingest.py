"""Ingest raw CSV exports into a typed table."""

from pyspark.sql import DataFrame

from mailsift.operators.frames import require_columns
from mailsift.sources import csv_exports
from mailsift.sources.tables import write_table
from mailsift.sources.workspace import checkpoint_dataframe


def ingest_exports(
    raw_df: DataFrame, output_dir: str, needs_id: bool = True
) -> DataFrame:
    """Parse raw records, overwrite the `emails` and `quarantine` tables, and return `emails`.

    Malformed records are quarantined with their source file and the reason. Records without a body
    are dropped, and duplicates are retained. For `needs_id`, see `csv_exports.parse_records`.
    """
    require_columns(raw_df, "record")
    records = checkpoint_dataframe(csv_exports.parse_records(raw_df, needs_id))
    write_table(csv_exports.malformed(records), output_dir, "quarantine")
    return write_table(
        csv_exports.kept(records).select("file_id", *csv_exports.EXPORT_SCHEMA),
        output_dir,
        "emails",
    )
