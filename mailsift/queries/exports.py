"""Queries over raw CSV exports, which are stored as one row per file."""

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.enrichment import with_clean_body
from mailsift.operators.training_sets import with_given_or_rule_labels
from mailsift.plans.ingest import ingest_exports
from mailsift.queries.rules import labelled_sql
from mailsift.queries.sql import sql_list_literal
from mailsift.queries.text import CLEAN_BODY
from mailsift.sources import csv_exports, csv_records
from mailsift.sources.tables import read_phrases, read_table
from mailsift.sources.workspace import new_run_dir


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.from_texts(read_table(spark, data_dir, "email_files"))


def ingest_email_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports into a typed table and quarantine malformed records alongside it."""
    return ingest_exports(
        _read_records(spark, data_dir), output_dir or new_run_dir(spark, "ingest")
    )


_SQL_TYPES_AND_PATTERNS = {
    "string": ("VARCHAR", "(?s).*"),
    "bigint": ("BIGINT", r"-?\d+"),
    "int": ("INT", r"-?\d+"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}


def _value_sql(header_name: str, data_type: str) -> str:
    field = f"fields[list_position(header, '{header_name}')]"
    sql_type, pattern = _SQL_TYPES_AND_PATTERNS[data_type]
    return f"""
    CASE WHEN {field} NOT IN {sql_list_literal(csv_exports.NULL_WORDS)} AND regexp_full_match({field}, '{pattern}')
         THEN try_cast({field} AS {sql_type}) END"""


_LINES_SQL = r"""
SELECT file_id, line_no,
       [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT file_id, regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
            FROM email_files))"""
_HEADERS_SQL = f"SELECT file_id, fields AS header FROM ({_LINES_SQL}) WHERE line_no = 1"
_RECORDS_SQL = f"""
SELECT file_id, {', '.join(f"{_value_sql(*field_spec)} AS {name}" for name, field_spec in csv_exports.EXPORT_SCHEMA.items())},
       'true_label' IN header AS has_labels, len(fields) <> len(header) OR email_id IS NULL AS malformed
FROM ({_LINES_SQL}) JOIN ({_HEADERS_SQL}) USING (file_id)
WHERE line_no > 1"""

INGESTED_EMAILS_SQL = f"""
SELECT * EXCLUDE (has_labels, malformed) FROM ({_RECORDS_SQL}) WHERE NOT malformed AND email_body IS NOT NULL"""


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each export's columns and count its total, malformed, missing-body and valid records."""
    return csv_exports.audit(_read_records(spark, data_dir)).drop("file_name")


CSV_LOAD_AUDIT_SQL = f"""
SELECT file_id, coalesce(len(header), 0)::INT AS n_columns, coalesce('email_body' IN header, false) AS has_body_column,
       count(malformed) AS n_records, count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (NOT malformed AND email_body IS NULL) AS n_no_body,
       count(email_body) FILTER (NOT malformed) AS n_kept
FROM email_files LEFT JOIN ({_HEADERS_SQL}) USING (file_id) LEFT JOIN ({_RECORDS_SQL}) USING (file_id)
GROUP BY ALL"""


def label_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training data from the exports, using each file's own labels if present and rule labels otherwise."""
    valid_records = csv_exports.kept(
        csv_exports.parse_records(_read_records(spark, data_dir))
    )
    labelled = with_clean_body(
        with_given_or_rule_labels(valid_records, read_phrases(spark, data_dir))
    )
    return labelled.select(
        "file_id", "email_id", "clean_body", "label", "label_confidence", "label_source"
    )


LABELLED_RECORDS_SQL = labelled_sql(
    f"(SELECT * FROM ({_RECORDS_SQL}) WHERE NOT malformed)"
)
LABELLED_EXPORTS_SQL = f"""
SELECT file_id, email_id, {CLEAN_BODY} AS clean_body, if(has_labels, true_label, rule_label) AS label,
       if(has_labels, NULL, rule_confidence) AS label_confidence, if(has_labels, 'given', 'rules') AS label_source
FROM {LABELLED_RECORDS_SQL}"""
