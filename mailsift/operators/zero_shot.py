"""Predictions from an external entailment model, read from its call log.

Each call holds one logits array per preset. Calls may be duplicated, arrive out of order or contain
invalid arrays; the latest call with valid logits is used for each message and preset.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal, let
from mailsift.functions.probability import (
    array_sum,
    select_by_max_score,
    is_finite_vector,
    rounded,
    rounded_softmax,
    softmax,
)
from mailsift.labels import LABELS
from mailsift.operators.frames import require_columns

PRESETS = ("fast", "balanced", "best")
DEFAULT_PRESET = "balanced"

# Votes within this tolerance are treated as tied, to allow for floating-point error.
_VOTE_TOLERANCE = 1e-12


def validate_preset(preset: str) -> None:
    """Raise ValueError if `preset` is not in `PRESETS`."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose from {', '.join(PRESETS)}")


def logits_column(preset: str) -> str:
    """Return the name of a preset's logits column."""
    validate_preset(preset)
    return f"{preset}_logits"


def has_valid_logits(logits: Column) -> Column:
    """Check whether the array holds one finite logit per label."""
    return is_finite_vector(logits, len(LABELS))


def model_label(logits: Column) -> Column:
    """Return the label with the highest logit."""
    return select_by_max_score(collection_literal(LABELS), logits)


def model_confidence(logits: Column) -> Column:
    """Return the probability of the predicted label, rounded to the output precision."""
    max_logit = F.array_max(logits)
    return rounded(
        1
        / sum(F.exp(logits[label_idx] - max_logit) for label_idx in range(len(LABELS)))
    )


def latest_logits(calls: DataFrame, presets: Sequence[str]) -> DataFrame:
    """Return each preset's latest valid logits (or null), with one row per email_id that has any.

    `max_by` is partially aggregated on the map side, so a message with many calls does not cause skew.
    """
    logits_cols = [logits_column(preset) for preset in presets]
    require_columns(calls, "call_id", "email_id", *logits_cols)
    is_valid = {name: has_valid_logits(F.col(name)) for name in logits_cols}
    latest_exprs = [
        F.max_by(name, F.when(is_valid[name], F.col("call_id"))).alias(name)
        for name in logits_cols
    ]
    return (
        calls.filter(reduce(or_, is_valid.values()))
        .groupBy("email_id")
        .agg(*latest_exprs)
    )


def model_answers(calls: DataFrame, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Return `model_label`, `model_confidence` and the `p_<label>` columns for each email_id with valid logits."""
    logits = F.col(logits_column(preset))
    probabilities = F.col("probabilities")
    return (
        latest_logits(calls, [preset])
        .withColumn("probabilities", rounded_softmax(logits))
        .select(
            "email_id",
            model_label(logits).alias("model_label"),
            model_confidence(logits).alias("model_confidence"),
            *(
                probabilities[label_idx].alias(f"p_{label}")
                for label_idx, label in enumerate(LABELS)
            ),
        )
    )


def soft_vote(
    calls: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Return the label with the highest weighted mean probability across presets for each email_id.

    Presets are weighted equally by default. A preset without valid logits is excluded along with
    its weight. Ties go to the alphabetically first label.
    """
    weights = weights or dict.fromkeys(PRESETS, 1.0)
    if min(weights.values()) <= 0:
        raise ValueError(
            "vote weights must be positive; leave a preset out to ignore it"
        )

    predictions = [
        F.struct(
            F.lit(float(weight)).alias("weight"),
            softmax(F.col(logits_column(preset))).alias("shares"),
        )
        for preset, weight in weights.items()
    ]
    valid_predictions = F.filter(
        F.array(*predictions), lambda prediction: prediction["shares"].isNotNull()
    )

    def compute_weighted_mean(label_idx: Column) -> Column:
        weighted = F.transform(
            "voters",
            lambda prediction: prediction["weight"] * prediction["shares"][label_idx],
        )
        return array_sum(weighted) / array_sum(F.col("voters.weight"))

    sorted_labels = sorted(LABELS)
    votes = F.transform(
        collection_literal(
            [LABELS.index(label) for label in sorted_labels], "array<int>"
        ),
        compute_weighted_mean,
    )
    is_max_vote = let(
        F.array_max("votes"),
        lambda max_vote: F.transform(
            "votes", lambda vote: max_vote - vote <= _VOTE_TOLERANCE
        ),
    )
    return (
        latest_logits(calls, list(weights))
        .withColumn("voters", valid_predictions)
        .withColumn("votes", votes)
        .withColumn("leading", is_max_vote)
        .select(
            "email_id",
            F.size("voters").alias("n_voters"),
            select_by_max_score(
                collection_literal(sorted_labels), F.col("leading")
            ).alias("label"),
            select_by_max_score(F.col("votes"), F.col("leading")).alias("probability"),
        )
    )
