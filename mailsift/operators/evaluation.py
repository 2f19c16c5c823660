"""Evaluate predictions against ground truth labels.

`pair_counts` is the only step that scans every email. All metrics derive from its result, which
has one row per label pair and so bounds the size of the windows and collected lists below.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal, percent

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")
SUMMARY_ROWS = ("accuracy", "macro avg", "weighted avg")

# Reported accuracy of each approach to this task, in percent, for comparison with measured accuracy.
REFERENCE_ACCURACY = {
    "majority_baseline": 77.5,
    "rules_only": 85.0,
    "svm_only": 89.0,
    "ensemble": None,
    "zero_shot_estimate": 94.0,
    "fine_tuned_estimate": 97.0,
}


def pair_counts(
    df: DataFrame, truth_col: str, prediction_col: str, **flags: Column
) -> DataFrame:
    """Count emails per (`truth`, `prediction`) pair, ignoring rows with a null prediction.

    Each keyword argument adds a column of that name, counting the rows that meet its condition.
    """
    return (
        df.filter(F.col(prediction_col).isNotNull())
        .groupBy(
            F.col(truth_col).alias("truth"), F.col(prediction_col).alias("prediction")
        )
        .agg(
            F.count("*").alias("n_emails"),
            *(F.count_if(flag).alias(name) for name, flag in flags.items()),
        )
    )


def pad_missing_labels(pairs: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pad `pairs` with zero counts for `labels`, so reports include labels that never occur."""
    label_df = pairs.sparkSession.range(1, numPartitions=1).select(
        F.explode(collection_literal(labels)).alias("truth")
    )
    zero_counts = label_df.withColumns(
        {"prediction": F.col("truth"), "n_emails": F.lit(0)}
    )
    return (
        pairs.unionByName(zero_counts)
        .groupBy("truth", "prediction")
        .agg(F.sum("n_emails").alias("n_emails"))
    )


def _n_correct() -> Column:
    return F.sum(
        F.when(F.col("truth") == F.col("prediction"), F.col("n_emails")).otherwise(0)
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def label_totals(pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Return `n_true`, `n_predicted` and `n_correct` for every true or predicted label."""

    def count_label_in(column: str) -> Column:
        return F.sum(
            F.when(F.col(column) == F.col("label"), F.col("n_emails")).otherwise(0)
        )

    return (
        pairs.withColumn(
            "label", F.explode(F.array_distinct(F.array("truth", "prediction")))
        )
        .groupBy(*group_cols, "label")
        .agg(
            count_label_in("truth").alias("n_true"),
            count_label_in("prediction").alias("n_predicted"),
            _n_correct().alias("n_correct"),
        )
    )


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Return the dense confusion matrix over all observed labels, with 0 for missing pairs."""
    pair_key = F.struct("truth", "prediction")
    matrix = pairs.agg(
        F.sort_array(
            F.array_union(F.collect_set("truth"), F.collect_set("prediction"))
        ).alias("labels"),
        F.map_from_entries(F.collect_list(F.struct(pair_key, "n_emails"))).alias(
            "counts"
        ),
    )
    return (
        matrix.withColumn("truth", F.explode("labels"))
        .withColumn("prediction", F.explode("labels"))
        .select(
            "truth",
            "prediction",
            F.coalesce(F.col("counts")[pair_key], F.lit(0)).alias("n_emails"),
        )
    )


def classification_report(pairs: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per label, followed by the `SUMMARY_ROWS`."""
    n_true = F.col("n_true")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_correct")
    scores = [
        _ratio_or_zero(n_correct, n_predicted),
        _ratio_or_zero(n_correct, n_true),
        _ratio_or_zero(2 * n_correct, n_true + n_predicted),
    ]

    def build_row(name: Column, values: Sequence[Column], support: Column) -> Column:
        score_fields = (
            value.cast("double").alias(column)
            for column, value in zip(SCORE_COLUMNS, values)
        )
        return F.struct(name.alias("row_name"), *score_fields, support.alias("support"))

    n_emails = F.sum(n_true)
    summaries = (
        [F.lit(None), F.lit(None), F.try_divide(F.sum(n_correct), n_emails)],
        [F.avg(score) for score in scores],
        [F.try_divide(F.sum(score * n_true), n_emails) for score in scores],
    )
    report_rows = F.concat(
        F.sort_array(F.collect_list(build_row(F.col("label"), scores, n_true))),
        F.array(
            *(
                build_row(F.lit(name), values, n_emails)
                for name, values in zip(SUMMARY_ROWS, summaries)
            )
        ),
    )
    return (
        label_totals(pairs)
        .agg(F.when(n_emails > 0, report_rows).alias("lines"))
        .select(F.inline("lines"))
    )


def class_error_rates(pairs: DataFrame) -> DataFrame:
    """Return the email count, error count and error percentage for each true label with at least one error."""
    return (
        pairs.groupBy("truth")
        .agg(
            F.sum("n_emails").alias("n_emails"),
            (F.sum("n_emails") - _n_correct()).alias("n_errors"),
        )
        .filter(F.col("n_errors") > 0)
        .withColumn("error_pct", percent(F.col("n_errors"), F.col("n_emails")))
    )


def accuracy_summary(pairs: DataFrame) -> DataFrame:
    """Return one row comparing accuracy with the majority-class baseline, plus totals for any flag columns."""
    flags = [
        name
        for name in pairs.columns
        if name not in ("truth", "prediction", "n_emails")
    ]

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    majority_pct = percent(F.max("n_emails"), F.sum("n_emails"))
    accuracy_pct = percent(F.sum("n_correct"), F.sum("n_emails"))
    per_label = pairs.groupBy("truth").agg(
        sum_or_zero("n_emails"),
        _n_correct().alias("n_correct"),
        *map(sum_or_zero, flags),
    )
    return per_label.agg(
        sum_or_zero("n_emails"),
        F.count_if(F.col("n_emails") > 0).alias("n_classes"),
        F.min_by("truth", F.struct(-F.col("n_emails"), "truth")).alias(
            "majority_label"
        ),
        majority_pct.alias("majority_pct"),
        accuracy_pct.alias("accuracy_pct"),
        (accuracy_pct - majority_pct).alias("gain_points"),
        *map(sum_or_zero, flags),
    )


def fold_accuracy(
    predictions: DataFrame, truth_col: str, prediction_col: str
) -> DataFrame:
    """Return accuracy per `fold`, with the unweighted mean across folds on every row."""
    return (
        predictions.groupBy("fold")
        .agg(
            F.count("*").alias("n_emails"),
            F.count_if(F.col(truth_col) == F.col(prediction_col)).alias("n_correct"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_emails"))
        .withColumn("mean_accuracy", F.avg("accuracy").over(Window.partitionBy()))
    )


def accuracy_comparison(pairs: DataFrame, approach: str) -> DataFrame:
    """Return one row per `REFERENCE_ACCURACY` entry, measuring the majority baseline and `approach` from `pairs`."""
    per_label = pairs.groupBy("truth").agg(
        F.sum("n_emails").alias("size"), _n_correct().alias("hits")
    )
    correct_counts = {"majority_baseline": F.max("size"), approach: F.sum("hits")}

    def build_row(position: int, name: str) -> Column:
        counts = (F.sum("size"), correct_counts[name]) if name in correct_counts else ()
        n_emails, n_correct = [F.zeroifnull(count) for count in counts] or [
            F.lit(None).cast("bigint")
        ] * 2
        return F.struct(
            F.lit(name).alias("approach"),
            F.lit(position).alias("approach_no"),
            F.lit(REFERENCE_ACCURACY[name]).cast("double").alias("quoted_pct"),
            n_emails.alias("n_emails"),
            n_correct.alias("n_correct"),
        )

    report_rows = F.array(
        *(
            build_row(position, name)
            for position, name in enumerate(REFERENCE_ACCURACY, start=1)
        )
    )
    comparison = per_label.agg(report_rows.alias("lines")).select(F.inline("lines"))
    return comparison.withColumn(
        "measured_pct", percent(F.col("n_correct"), F.col("n_emails"))
    )
