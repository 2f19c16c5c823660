"""Sigmoid calibration (Platt 1999): from a raw score x to the probability 1 / (1 + exp(-(slope x + intercept)))."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.models.blocks import TrainingBlock, Blocks
from mailsift.models.linear import OneVersusRest
from mailsift.models.solvers import newton, solve_in_lockstep
from mailsift.sources.workspace import checkpoint_dataframe

_SIGMOID_SCHEMA = pa.schema(
    {
        "label": pa.string(),
        "n_positive": pa.int64(),
        "n_negative": pa.int64(),
        "slope": pa.float64(),
        "intercept": pa.float64(),
    }
)
# An SVM puts its classes near -1 and 1, where this sigmoid is already close to the fitted one.
_MARGIN_START = (4.0, 0.0)
# An SVM's held-out margins, which of those rows have its label, and the `_targets` for both kinds.
_Sample = tuple[np.ndarray, np.ndarray, tuple[float, float]]


def _platt_targets(n_positive: int, n_negative: int) -> tuple[float, float]:
    """What a positive and a negative row are fitted to. Short of 1 and 0, they keep the slope finite."""
    return (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)


def _newton_summands(loss, error, variance, x) -> tuple:
    """What a Newton step needs summed over the rows; works on columns and on arrays."""
    return loss, error * x, error, variance * x * x, variance * x, variance


def _newton_terms(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian from the sums of `_summands`."""
    return sums[0], sums[1:3], np.array([sums[3:5], sums[4:6]])


def calibrate_logits(scored: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Fit a sigmoid per label to rows of `true_label` and `logits`, which follow the order of `labels`.

    Returns label, n_positive, n_negative, slope and intercept; the last two are null if the label's
    logit never varies. Rows are first counted per distinct logit, and each Newton step is one
    aggregation over these counts for all labels.
    """
    position, x, positives, negatives = map(
        F.col, ("position", "x", "positives", "negatives")
    )
    is_positive = F.col("true_label").eqNullSafe(collection_literal(labels)[position])
    counts = checkpoint_dataframe(
        scored.select("true_label", F.posexplode("logits").alias("position", "x"))
        .groupBy(position, x)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )

    sizes, solvers = [(0, 0)] * len(labels), {}
    totals = counts.groupBy(position).agg(
        F.sum(positives), F.sum(negatives), F.count(x)
    )
    for at, n_positive, n_negative, n_values in totals.collect():
        sizes[at] = (n_positive, n_negative)
        if n_values > 1:
            solvers[at] = newton(
                np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
            )

    slope, intercept, high, low = (F.col("trial")[at] for at in range(4))
    z = slope * x + intercept
    n_rows = positives + negatives
    target = positives * high + negatives * low
    probability = 1 / (1 + F.exp(-z))
    loss = n_rows * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - target * z
    error = n_rows * probability - target
    variance = n_rows * probability * (1 - probability)
    sums = F.array(*map(F.sum, _newton_summands(loss, error, variance, x)))

    def evaluate(points: dict[int, np.ndarray]) -> dict[int, tuple]:
        trials = [
            [*points.get(at, (0, 0)), *_platt_targets(*size)]
            for at, size in enumerate(sizes)
        ]
        tried = counts.withColumn(
            "trial", collection_literal(trials, "array<array<double>>")[position]
        )
        found = dict(tried.groupBy(position).agg(sums).collect())
        return {at: _newton_terms(np.array(found[at])) for at in points}

    sigmoids = solve_in_lockstep(solvers, evaluate)
    rows = [
        (label, *sizes[at], *sigmoids.get(at, (None, None)))
        for at, label in enumerate(labels)
    ]
    return scored.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)), schema=_SIGMOID_SCHEMA)
    )


def calibrate_svms(
    blocks: Blocks, svms: dict[OneVersusRest, np.ndarray], class_rows: np.ndarray
) -> dict[OneVersusRest, np.ndarray]:
    """Fit each SVM's sigmoid on its held-out inner fold and multiply it into the coefficients.

    `class_rows` counts the rows by split, inner fold and label.
    """
    problems = list(svms)
    stacked = np.vstack(list(svms.values()), dtype=np.float32)

    def held_out_margins(block: TrainingBlock) -> list[_Sample]:
        samples = []
        for svm, margins in zip(
            problems, block.margins(stacked, [svm.split for svm in problems])
        ):
            sizes = class_rows[svm.split, svm.held_out]
            targets = _platt_targets(sizes[svm.label], sizes.sum() - sizes[svm.label])
            held_out = block.in_split(svm.split) & (block.inner_fold == svm.held_out)
            samples.append(
                (margins[held_out], block.label[held_out] == svm.label, targets)
            )
        return samples

    with blocks.map(held_out_margins) as samples:

        def evaluate(points: dict[int, np.ndarray]) -> dict[int, tuple]:
            return dict(
                zip(points, map(_newton_terms, samples.total(_sigmoid_sums, points)))
            )

        sigmoids = solve_in_lockstep(
            {at: newton(np.array(_MARGIN_START), 1e-4) for at in range(len(problems))},
            evaluate,
        )

    calibrated = {}
    for svm, (slope, intercept) in zip(problems, sigmoids.values()):
        calibrated[svm] = slope * svms[svm][0]
        calibrated[svm][-1] += intercept
    return calibrated


def _sigmoid_sums(samples: list[_Sample], points: dict[int, np.ndarray]) -> tuple:
    sums = []
    for at, (slope, intercept) in points.items():
        x, is_own, targets = samples[at]
        z = slope * x + intercept
        target = np.where(is_own, *targets)
        softplus = np.logaddexp(0, z)
        probability = np.exp(z - softplus)
        error = probability - target
        variance = probability * (1 - probability)
        sums.append(
            np.sum(_newton_summands(softplus - target * z, error, variance, x), axis=1)
        )
    return tuple(sums)
