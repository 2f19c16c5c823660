"""Combine model predictions with rule labels and measure their agreement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators import zero_shot
from mailsift.operators.evaluation import label_totals

CONFIDENCE_THRESHOLD = 0.65
MIN_AGREEMENT = 0.70

HYBRID_COLUMNS = (
    "rule_label",
    "model_label",
    "model_confidence",
    "final_label",
    "fell_back",
)


def _should_fall_back(
    model_label: Column, confidence: Column, threshold: float
) -> Column:
    return ((model_label != F.col("rule_label")) & (confidence < threshold)).eqNullSafe(
        True
    )


def decision_columns(threshold: float = CONFIDENCE_THRESHOLD) -> dict[str, Column]:
    """Build `final_label` (the model label if confident enough) and `fell_back` (whether the rules overrode it)."""
    label = F.col("model_label")
    confidence = F.col("model_confidence")
    return {
        "final_label": F.when(confidence >= threshold, label).otherwise(
            F.col("rule_label")
        ),
        "fell_back": _should_fall_back(label, confidence, threshold),
    }


def with_hybrid_labels(
    labelled: DataFrame, predictions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Left join model predictions to rule-labelled emails and add the `decision_columns`.

    email_id is unique on both sides, so the join is not skewed.
    """
    joined = labelled.join(
        predictions.select("email_id", "model_label", "model_confidence"),
        "email_id",
        "left",
    )
    return joined.withColumns(decision_columns(threshold))


def agreement_columns(n_agree: Column, n_scored: Column) -> dict[str, Column]:
    """Build the model-rule `agreement` rate and a `miscalibrated` flag for rates below `MIN_AGREEMENT`."""
    agreement_rate = F.try_divide(n_agree, n_scored)
    return {
        "agreement": agreement_rate,
        "miscalibrated": agreement_rate < MIN_AGREEMENT,
    }


def _agreement_counts(
    model_label: Column, confidence: Column, threshold: float
) -> list[Column]:
    return [
        F.count(model_label).alias("n_scored"),
        F.count_if(model_label == F.col("rule_label")).alias("n_agree"),
        F.count_if(_should_fall_back(model_label, confidence, threshold)).alias(
            "n_fallback"
        ),
    ]


def agreement(hybrid: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Return one row summarizing scored emails, model-rule agreement and fallbacks to the rule label."""
    counts = hybrid.agg(
        *_agreement_counts(F.col("model_label"), F.col("model_confidence"), threshold)
    )
    return counts.withColumns(agreement_columns(F.col("n_agree"), F.col("n_scored")))


def agreement_by_preset(
    labelled: DataFrame, calls: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compute the `agreement` metrics for every preset in a single pass over emails and model calls."""
    per_preset = []
    for preset in zero_shot.PRESETS:
        logits = F.col(zero_shot.logits_column(preset))
        counts = _agreement_counts(
            zero_shot.model_label(logits), zero_shot.model_confidence(logits), threshold
        )
        per_preset.append(F.struct(F.lit(preset).alias("preset"), *counts))
    return (
        labelled.join(zero_shot.latest_logits(calls, zero_shot.PRESETS), "email_id")
        .agg(F.array(*per_preset).alias("presets"))
        .select(F.inline("presets"))
        .withColumns(agreement_columns(F.col("n_agree"), F.col("n_scored")))
    )


def threshold_sweep(
    hybrid: DataFrame, thresholds_pct: Sequence[int] = range(40, 100, 5)
) -> DataFrame:
    """Compute fallback counts and accuracy against `true_label` for each confidence threshold in a single pass."""
    per_threshold = []
    for threshold_pct in thresholds_pct:
        decision = decision_columns(threshold_pct / 100)
        per_threshold.append(
            F.struct(
                F.lit(threshold_pct).alias("threshold_pct"),
                F.count("*").alias("n_emails"),
                F.count_if(decision["fell_back"]).alias("n_fallback"),
                F.count_if(decision["final_label"] == F.col("true_label")).alias(
                    "n_correct"
                ),
            )
        )
    return (
        hybrid.agg(F.array(*per_threshold).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("accuracy", F.try_divide("n_correct", "n_emails"))
    )


def compare_labelers(hybrid: DataFrame) -> DataFrame:
    """Compare rule, model and hybrid predictions with `true_label`, per label, on the emails the model scored."""
    labelers = {
        "rules": "rule_label",
        "zero_shot": "model_label",
        "hybrid": "final_label",
    }
    predictions = (
        hybrid.filter(F.col("model_label").isNotNull())
        .select(
            F.col("true_label").alias("truth"),
            *(F.col(column).alias(name) for name, column in labelers.items())
        )
        .unpivot("truth", list(labelers), "labeler", "prediction")
        .withColumn("n_emails", F.lit(1))
    )
    labeler_window = Window.partitionBy("labeler")
    accuracy = F.sum("n_correct").over(labeler_window) / F.sum("n_true").over(
        labeler_window
    )
    return label_totals(predictions, "labeler").withColumn("accuracy", accuracy)
