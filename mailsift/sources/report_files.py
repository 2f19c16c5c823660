"""Human-readable reports: small tables and text summaries, each written as a single file."""

import csv
import io

from pyspark.sql import DataFrame, Row, SparkSession

from mailsift.operators.evaluation import SCORE_COLUMNS, SUMMARY_ROWS
from mailsift.operators.frames import collect_bounded
from mailsift.operators.hybrid import MIN_AGREEMENT
from mailsift.sources import storage

MAX_REPORT_ROWS = 10_000


def collect_report_rows(df: DataFrame) -> list[Row]:
    """Collect a small aggregate of at most `MAX_REPORT_ROWS` rows to the driver."""
    return collect_bounded(df, MAX_REPORT_ROWS, "report rows")


class ReportWriter:
    """Writes reports to `output_dir`/reports, overwriting any existing report with the same name."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._path = storage.reserve_output_path(spark, output_dir, "reports")

    def table(self, name: str, df: DataFrame) -> None:
        """Write `df` to `name`.csv with a header row."""
        buffer = io.StringIO()
        csv.writer(buffer).writerows([df.columns, *collect_report_rows(df)])
        storage.write_text(self._spark, f"{self._path}/{name}.csv", buffer.getvalue())

    def text(self, name: str, title: str, *paragraphs: str) -> None:
        """Write the title and non-empty paragraphs to `name`.txt."""
        body = "\n\n".join(filter(None, paragraphs))
        storage.write_text(
            self._spark,
            f"{self._path}/{name}.txt",
            f"{title}\n{'=' * len(title)}\n\n{body}\n",
        )


def _format_number(value: float | None, format_spec: str) -> str:
    return "n/a" if value is None else format(value, format_spec)


def format_classification_report(report: DataFrame) -> str:
    """Format per-label scores to two decimals as a text table, sorted by label with summary rows last."""
    rows = sorted(collect_report_rows(report), key=lambda row: row.row_name)
    width = max((len(row.row_name) for row in rows), default=0)

    def format_line(name: str, *cells: str) -> str:
        return name.rjust(width) + "".join(cell.rjust(11) for cell in cells)

    def format_row(row: Row) -> str:
        scores = (
            "" if row[name] is None else f"{row[name]:.2f}" for name in SCORE_COLUMNS
        )
        return format_line(row.row_name, *scores, str(row.support))

    labels = "\n".join(
        format_row(row) for row in rows if row.row_name not in SUMMARY_ROWS
    )
    summaries = "\n".join(
        format_row(row) for row in rows if row.row_name in SUMMARY_ROWS
    )
    return "\n\n".join(
        filter(
            None,
            [
                format_line("", "precision", "recall", "f1-score", "support"),
                labels,
                summaries,
            ],
        )
    )


def format_fold_accuracy(folds: DataFrame) -> str:
    """Format the mean and per-fold accuracy, or just the accuracy for a single test set."""
    rows = sorted(collect_report_rows(folds))
    if len(rows) < 2:
        return f"Accuracy: {rows[0].accuracy:.4f}" if rows else ""
    per_fold = ", ".join(f"{row.accuracy:.4f}" for row in rows)
    return f"Mean fold accuracy: {rows[0].mean_accuracy:.4f}\nAccuracy per fold: {per_fold}"


def format_accuracy_summary(summary: DataFrame) -> str:
    """Format model accuracy against the majority-class baseline, with counts of ambiguous emails."""
    (row,) = collect_report_rows(summary)
    return (
        f"Dataset: {row.n_emails} e-mails, {row.n_classes} classes\n"
        f"Majority baseline ({row.majority_label or 'no label'}): {_format_number(row.majority_pct, '.1f')}%\n"
        f"Model accuracy: {_format_number(row.accuracy_pct, '.1f')}%\n"
        f"Gain over the baseline: {_format_number(row.gain_points, '+.1f')} points\n"
        f"Doubtful rule labels: {row.n_low_confidence}\n"
        f"E-mails with signals of several categories: {row.n_multi_signal}"
    )


def format_error_rates(error_rates: DataFrame) -> str:
    """Format the error count and rate for each label with misclassifications."""
    lines = [
        f"  {row.truth}: {row.n_errors} of {row.n_emails} wrong ({row.error_pct:.1f}%)"
        for row in sorted(collect_report_rows(error_rates))
    ]
    return "\n".join(["Errors per class:", *(lines or ["  none"])])


def format_agreement(row: Row) -> str:
    """Format the agreement rate between the model and the rules, with a warning if it is too low."""
    lines = [
        f"Agreement with the rules: {_format_number(row.agreement, '.1%')} of {row.n_scored} scored e-mails",
        f"Fallbacks to the rule label: {row.n_fallback}",
    ]
    if row.miscalibrated:
        lines.append(
            f"WARNING: agreement is below {MIN_AGREEMENT:.0%}; the model may be miscalibrated"
        )
    return "\n".join(lines)
