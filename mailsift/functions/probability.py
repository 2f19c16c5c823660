"""Softmax, argmax and rounding helpers for arrays of raw scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.expressions import let

# Output scores are rounded to four decimal places.
TICKS_PER_POINT = 10_000


def rounded(value: Column) -> Column:
    """Round `value` to the output precision using half-even rounding."""
    return F.rint(value * TICKS_PER_POINT) / TICKS_PER_POINT


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def is_finite_vector(values: Column, size: int) -> Column:
    """Return whether `values` has exactly `size` elements, none of them null, NaN or infinite."""
    # Nulls sort first and NaN last, so only the first and last sorted elements need checking.
    sorted_values = F.sort_array(values)
    all_finite = (F.get(sorted_values, 0) > float("-inf")) & (
        F.get(sorted_values, size - 1) < float("inf")
    )
    return ((F.size(values) == size) & all_finite).eqNullSafe(True)


def softmax(logits: Column) -> Column:
    """Compute the softmax of `logits`, subtracting the maximum logit to avoid overflow."""

    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(
                values, lambda value: F.exp(value - max_logit)
            ),
        )

    def normalize(values: Column) -> Column:
        return let(
            array_sum(values),
            lambda total: F.transform(values, lambda value: value / total),
        )

    return let(let(logits, shifted_exp), normalize)


def rounded_softmax(logits: Column) -> Column:
    """Compute the softmax of `logits`, rounded to the output precision."""
    return F.transform(softmax(logits), rounded)


def select_by_max_score(choices: Column, scores: Column) -> Column:
    """Return the element of `choices` at the argmax of `scores`. Ties resolve to the first."""
    return F.get(
        choices, (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    )
