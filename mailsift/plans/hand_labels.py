"""Sample emails for manual annotation and evaluate the labelers against the completed sheets.

All other accuracy metrics measure agreement with the rules. These measure accuracy against ground truth.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.concurrency import run_concurrently
from mailsift.defaults import default_phrases
from mailsift.functions.expressions import collection_literal, let, percent
from mailsift.functions.text import model_body
from mailsift.labels import LABELS
from mailsift.models.classifier import TextClassifier
from mailsift.operators import evaluation
from mailsift.operators.enrichment import drop_null_bodies, with_clean_body
from mailsift.operators.frames import collect_bounded, require_columns
from mailsift.operators.rules import with_rule_labels
from mailsift.operators.sampling import MAX_STRATA, SEED, with_shuffled_rank
from mailsift.plans import reporting
from mailsift.sources import csv_exports, storage
from mailsift.sources.classified_csv import CSV_FORMAT
from mailsift.sources.inputs import PLACE_COLUMNS, read_input
from mailsift.sources.report_files import ReportWriter
from mailsift.sources.tables import write_table
from mailsift.sources.workspace import checkpoint_dataframe

SAMPLES_PER_LABEL = 50
# Row limit for a sheet, which is written as a single file and whose keys are broadcast to join the bodies.
MAX_SHEET_ROWS = 1_000_000

NO_LABEL = "no_label"
UNKNOWN_LABEL = "unknown_label"

_SHEET_FOLDER = "labelling_sheet"
# Maps each labeler to its prediction column.
_LABELERS = {"rules": "rule_label", "ensemble": "prediction"}


def write_sheet(
    emails: DataFrame,
    output_dir: str,
    samples_per_label: int = SAMPLES_PER_LABEL,
    label_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    key: Sequence[str] = ("email_id",),
    seed: int = SEED,
) -> DataFrame:
    """Sample `samples_per_label` distinct texts per `final_label`, write them as CSV for annotation, and return them.

    `label_fn` adds that column if `emails` lacks it, and `key` uniquely identifies a message. Texts are compared
    after model preprocessing. Empty texts are dropped, and deduplication keeps the row with the smallest key and
    its label. Sampling is uniform within each label and deterministic for the same input.

    Columns: suggested_label, draw_no, the label's n_candidates, the key, subject and email_body. The file in
    `output_dir`/labelling_sheet adds an empty true_label. It may contain manual labels, so it is never overwritten.
    """
    spark = emails.sparkSession
    path = f"{output_dir}/{_SHEET_FOLDER}"
    if samples_per_label < 1:
        raise ValueError(
            f"a sheet needs at least one message per label, not {samples_per_label}"
        )
    if storage.exists(spark, path):
        raise FileExistsError(
            f"{path} exists and may have been filled in; choose another folder"
        )
    emails = drop_null_bodies(emails).withColumn("row_id", F.struct(*key))
    digest = let(
        model_body(F.col("email_body")),
        lambda text: F.when(text != "", F.unhex(F.sha2(text, 256))),
    )
    sampled_df = _sample_per_label(
        label_fn(emails.withColumn("text_digest", digest)), samples_per_label, seed
    )

    columns = [
        "suggested_label",
        "draw_no",
        "n_candidates",
        *key,
        "subject",
        "email_body",
    ]
    sheet_df = checkpoint_dataframe(
        emails.select("row_id", *columns[3:])
        .join(F.broadcast(sampled_df), "row_id")
        .select(*columns)
    )
    template_df = sheet_df.withColumn("true_label", F.lit(None).cast("string"))
    template_df.repartition(1).sortWithinPartitions(
        "suggested_label", "draw_no"
    ).write.options(**CSV_FORMAT).csv(path)
    return sheet_df


def evaluate_labelers(
    spark: SparkSession,
    model_dir: str,
    input_path: str,
    output_dir: str,
    phrases: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the saved ensemble and the rules on the CSV exports at `input_path` that have a true_label column.

    Writes and returns the `evaluated` table: file_id, record_no, true_label, rule_label and prediction for every
    record with a body and a label in `LABELS`. Records that are malformed or have a missing or unknown label
    go to the `quarantine` table. The reports contain each labeler's metrics and confusion matrix, both
    accuracies compared with the majority baseline, and record counts by status. A rerun overwrites all outputs.
    """
    model = TextClassifier.load(spark, model_dir)
    raw_df = read_input(spark, input_path)
    require_columns(raw_df, "record")
    storage.reserve_output_dir(spark, output_dir, "evaluate")
    # Checkpoint to avoid reparsing every record for the predictions, the quarantine and the counts.
    records = checkpoint_dataframe(
        _parse_and_validate_labels(
            raw_df.filter(F.array_contains("header", "true_label"))
        )
    )

    phrases = default_phrases(spark) if phrases is None else phrases
    predictions_df = model.predict(
        with_clean_body(with_rule_labels(csv_exports.kept(records), phrases))
    )
    evaluated = write_table(
        predictions_df.select(*PLACE_COLUMNS, "true_label", *_LABELERS.values()),
        output_dir,
        "evaluated",
    )

    writer = ReportWriter(spark, output_dir)
    quarantine_df = csv_exports.malformed(
        records, (*csv_exports.MALFORMED, NO_LABEL, UNKNOWN_LABEL)
    )
    status_counts_df = records.groupBy("status").agg(F.count("*").alias("n_records"))
    run_concurrently(
        spark,
        lambda: write_table(quarantine_df, output_dir, "quarantine"),
        lambda: writer.table("record_counts", status_counts_df.orderBy("status")),
        lambda: writer.table("accuracy_comparison", _compute_accuracies(evaluated)),
        *(partial(_write_scores, writer, evaluated, name) for name in _LABELERS),
    )
    return evaluated


def _sample_per_label(
    labelled_df: DataFrame, samples_per_label: int, seed: int
) -> DataFrame:
    """Return the `row_id` and sheet position of each sampled message, without shuffling message bodies."""
    first_row = F.min(
        F.struct("row_id", F.col("final_label").alias("suggested_label"))
    ).alias("first")
    # A filter on the digest itself would be pushed into the scan and clean every body twice.
    deduplicated_df = labelled_df.groupBy("text_digest").agg(
        first_row, F.count("text_digest").alias("n_texts")
    )
    candidates_df = checkpoint_dataframe(
        deduplicated_df.filter(F.col("n_texts") > 0)
        .select("first.*")
        .dropna(subset="suggested_label")
    )
    label_counts = dict(
        collect_bounded(
            candidates_df.groupBy("suggested_label").count(), MAX_STRATA, "labels"
        )
    )
    if (
        sum(min(count, samples_per_label) for count in label_counts.values())
        > MAX_SHEET_ROWS
    ):
        raise ValueError(f"a sheet may have {MAX_SHEET_ROWS} rows at most")

    def lookup_by_label(mapping: dict[str, int]) -> Column:
        return collection_literal(mapping, "map<string, bigint>")[
            F.col("suggested_label")
        ]

    offsets = {
        label: sum(count for other, count in label_counts.items() if other < label)
        for label in label_counts
    }
    draw_no = F.col("rank") - lookup_by_label(offsets) + 1
    sampled_df = with_shuffled_rank(
        candidates_df, "suggested_label", "row_id", seed
    ).filter(draw_no <= samples_per_label)
    return sampled_df.withColumns(
        {"draw_no": draw_no.cast("int"), "n_candidates": lookup_by_label(label_counts)}
    )


def _parse_and_validate_labels(raw_df: DataFrame) -> DataFrame:
    """Parse records, setting the status to `NO_LABEL` or `UNKNOWN_LABEL` for well-formed ones without a valid label.

    Only the columns needed for evaluation are returned, and the raw `record` is set to null for valid records.
    """
    status = F.col("status")
    label = F.col("true_label")
    validated_status = (
        F.when(status.isin(*csv_exports.MALFORMED) | label.isin(*LABELS), status)
        .when(label.isNull(), NO_LABEL)
        .otherwise(UNKNOWN_LABEL)
    )
    records = csv_exports.parse_records(raw_df, needs_id=False).withColumn(
        "status", validated_status
    )
    record = F.when(status != csv_exports.KEPT, F.col("record")).alias("record")
    return records.select(
        *PLACE_COLUMNS, "file_name", record, status, label, "subject", "email_body"
    )


def _write_scores(folder: ReportWriter, evaluated: DataFrame, labeler: str) -> None:
    pair_counts_df = checkpoint_dataframe(
        evaluation.pair_counts(evaluated, "true_label", _LABELERS[labeler])
    )
    reporting.write_classification_report(
        folder,
        pair_counts_df,
        f"The {labeler} against hand labels",
        name=f"{labeler}_report",
    )
    reporting.write_confusion_matrix(
        folder, pair_counts_df, f"{labeler}_confusion_matrix"
    )


def _compute_accuracies(evaluated: DataFrame) -> DataFrame:
    """Compute the accuracy of the majority-class baseline and of each labeler."""
    correct_exprs = (
        F.count_if(F.col(column) == F.col("true_label")).alias(name)
        for name, column in _LABELERS.items()
    )
    per_label_df = evaluated.groupBy("true_label").agg(
        F.count("*").alias("size"), *correct_exprs
    )
    correct_totals = {"majority_baseline": F.max("size")} | {
        name: F.sum(name) for name in _LABELERS
    }
    summary_rows = (
        F.struct(F.lit(name).alias("approach"), F.zeroifnull(n).alias("n_correct"))
        for name, n in correct_totals.items()
    )
    totals_df = per_label_df.agg(
        F.zeroifnull(F.sum("size")).alias("n_emails"),
        F.array(*summary_rows).alias("lines"),
    )
    comparison_df = totals_df.select("n_emails", F.inline("lines")).select(
        "approach", "n_emails", "n_correct"
    )
    return comparison_df.withColumn(
        "accuracy_pct", percent(F.col("n_correct"), F.col("n_emails"))
    )
