"""Train an ensemble of calibrated SVM, logistic regression and naive Bayes models.

A single call trains one ensemble per split. Splits are overlapping subsets of the same rows, such
as cross-validation training sets, and the `splits` column is a bitmask of each row's membership.
The rows stay distributed; only aggregates per label and term are collected to the driver.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.concurrency import run_concurrently
from mailsift.functions.expressions import collection_literal
from mailsift.models.blocks import TrainingBlock, Blocks, Vectorizer
from mailsift.models.calibration import calibrate_svms
from mailsift.models.linear import Multinomial, OneVersusRest, Problem, fit_linear
from mailsift.models.voting import Ensemble, Voter
from mailsift.operators.sampling import Oversampler

SVM = "svm"
LOGISTIC_REGRESSION = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
VOTE_WEIGHTS = {SVM: 2.0, LOGISTIC_REGRESSION: 2.0, NAIVE_BAYES: 1.0}

INNER_FOLDS = 3
BAYES_SMOOTHING = 0.5

# Limit the total number of coefficients, since all of them are broadcast on every training pass.
MAX_COEFFICIENTS = 20_000_000
MAX_SPLITS = 62

# Intercept for a label with no rows in a split, which gives that label probability 0.
_LOG_ZERO = -1e30

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class SplitGroup:
    """Consecutive splits that share a vocabulary, a label set and an oversampling target."""

    n_splits: int
    min_class_rows: int
    idf: np.ndarray | None = None
    """IDF weight per term, 0 for terms outside the group's vocabulary. Required when training multiple groups."""


@dataclass(frozen=True)
class _ClassTotals:
    rows: np.ndarray
    """Row counts by split, inner fold and label."""
    term_weights: np.ndarray
    """Summed TF-IDF weights by split, label and term."""


def fit_ensembles(
    rows: DataFrame,
    n_splits: int,
    n_terms: int,
    min_class_rows: int,
    vote_weights: Mapping[str, float] = VOTE_WEIGHTS,
    vectorize: Vectorizer | None = None,
) -> list[Ensemble]:
    """Train one ensemble per split, using the model types in `vote_weights`.

    `rows` must have the columns row_key, label, splits and inner_fold, and is read several times. Within each
    split, every class is first oversampled to `min_class_rows`. Features come from the term_idxs and weights
    columns, or `vectorize` computes them once from clean_body while the rows are packed into blocks.
    """
    return fit_split_groups(
        rows, [SplitGroup(n_splits, min_class_rows)], n_terms, vote_weights, vectorize
    )[0]


def fit_split_groups(
    rows: DataFrame,
    groups: Sequence[SplitGroup],
    n_terms: int,
    vote_weights: Mapping[str, float] = VOTE_WEIGHTS,
    vectorize: Vectorizer | None = None,
) -> list[list[Ensemble]]:
    """Train each split group as in `fit_ensembles`, with its own vocabulary and labels, sharing passes over the data."""
    if not vote_weights or not vote_weights.keys() <= VOTE_WEIGHTS.keys():
        raise ValueError(f"vote weights must name some of: {', '.join(VOTE_WEIGHTS)}")
    *offsets, n_splits = accumulate((group.n_splits for group in groups), initial=0)
    sampling_tasks = (
        partial(_oversample_splits, rows, group, offset)
        for group, offset in zip(groups, offsets)
    )
    group_labels, extra_dfs = zip(*run_concurrently(rows.sparkSession, *sampling_tasks))
    labels = sorted(set().union(*group_labels))
    if n_splits * (INNER_FOLDS + 1) * len(labels) * (n_terms + 1) > MAX_COEFFICIENTS:
        if len(groups) == 1:
            raise ValueError(
                f"too many coefficients for {n_splits} splits, {len(labels)} labels and {n_terms} terms"
            )
        group_args = (
            (_select_group_rows(rows, group, offset), [group])
            for group, offset in zip(groups, offsets)
        )
        return [
            fit_split_groups(*args, n_terms, vote_weights, vectorize)[0]
            for args in group_args
        ]
    if not labels:
        return [[Ensemble((), ())] * group.n_splits for group in groups]

    if extra_dfs := [df for df in extra_dfs if df is not None]:
        # Coalesce the few oversampled rows into the existing partitions to avoid extra tasks on every pass.
        rows = reduce(DataFrame.unionByName, extra_dfs, rows).coalesce(
            rows.rdd.getNumPartitions()
        )
    label_idx = (F.array_position(collection_literal(labels), F.col("label")) - 1).cast(
        "int"
    )
    rows = rows.withColumn("label_idx", label_idx)

    split_to_group = np.repeat(
        np.arange(len(groups)), [group.n_splits for group in groups]
    )
    idfs, vocab_mask = None, np.ones((1, n_terms), bool)
    if groups[0].idf is not None:
        idfs = np.array([group.idf for group in groups]), split_to_group
        vocab_mask = idfs[0] > 0
    if vote_weights.keys() == {NAIVE_BAYES}:
        # Naive Bayes takes a single pass, so there is no need to cache the blocks or downcast to float32.
        totals = _class_totals(
            Blocks.pack(rows, n_terms, np.float64, vectorize, idfs),
            n_splits,
            len(labels),
        )
        coefficients = {}
    else:
        with Blocks.pack(rows, n_terms, np.float32, vectorize, idfs) as blocks:
            totals = _class_totals(blocks, n_splits, len(labels))
            coefficients = _fit_linear_models(
                blocks, totals, vote_weights, split_to_group.tolist()
            )
    coefficients[NAIVE_BAYES] = _fit_naive_bayes(totals, vocab_mask[split_to_group])

    def build_ensemble(split: int, family: int) -> Ensemble:
        indexer = np.ix_(
            [labels.index(label) for label in group_labels[family]],
            np.append(vocab_mask[family], True),
        )
        voters = (
            Voter(
                model_type,
                weight / len(coefficients[model_type][split]),
                model_type == SVM,
                matrix[indexer],
            )
            for model_type, weight in vote_weights.items()
            for matrix in coefficients[model_type][split]
        )
        return Ensemble(
            group_labels[family], tuple(voters) if group_labels[family] else ()
        )

    return [
        [build_ensemble(split, i) for split in np.flatnonzero(split_to_group == i)]
        for i in range(len(groups))
    ]


def _select_group_rows(rows: DataFrame, family: SplitGroup, first: int) -> DataFrame:
    """Select the rows of the split group starting at split `first`, renumbering its splits from 0."""
    group_bitmask = F.shiftright("splits", first).bitwiseAND((1 << family.n_splits) - 1)
    return rows.withColumn("splits", group_bitmask).filter(F.col("splits") != 0)


def _oversample_splits(
    rows: DataFrame, family: SplitGroup, first: int
) -> tuple[tuple[str, ...], DataFrame | None]:
    """Return a split group's sorted labels and its extra oversampled rows, or None if no rows are needed.

    Each extra row belongs only to the split it was sampled for.
    """
    memberships_df = (
        _select_group_rows(rows, family, first)
        .withColumn(
            "split", F.explode(F.sequence(F.lit(0), F.lit(family.n_splits - 1)))
        )
        .filter(F.getbit("splits", "split") == 1)
        .withColumn("stratum", F.concat_ws(":", F.col("split").cast("string"), "label"))
    )
    sampler = Oversampler(
        memberships_df, "stratum", family.min_class_rows, key="row_key"
    )
    labels = tuple(sorted({stratum.partition(":")[2] for stratum in sampler.sizes}))
    if all(size >= family.min_class_rows for size in sampler.sizes.values()):
        return labels, None

    extra_df = sampler.extra_rows().withColumns(
        {
            "splits": F.expr(f"shiftleft(1L, split + {first})"),
            "inner_fold": (F.col("slot") % INNER_FOLDS).cast("int"),
        }
    )
    return labels, extra_df.select(*rows.columns)


def _class_totals(blocks: Blocks, n_splits: int, n_labels: int) -> _ClassTotals:
    row_counts, term_weights, n_bytes = blocks.total(
        _block_class_totals, (n_splits, n_labels)
    )
    log.info("The features of the training rows take %d bytes", n_bytes)
    return _ClassTotals(row_counts, term_weights)


def _block_class_totals(
    block: TrainingBlock, sizes: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, int]:
    (n_splits, n_labels), (n_rows, n_columns) = sizes, block.features.shape
    fold_label_idxs = block.inner_fold * n_labels + block.label
    split_masks = np.array([block.in_split(split) for split in range(n_splits)])
    row_counts = [
        np.bincount(fold_label_idxs, mask, INNER_FOLDS * n_labels)
        for mask in split_masks
    ]
    class_masks = split_masks[:, None] & (np.arange(n_labels)[:, None] == block.label)
    weights = block.weighted_sums(
        class_masks.reshape(-1, n_rows), np.repeat(np.arange(n_splits), n_labels)
    )
    term_weights = np.reshape(weights, (n_splits, n_labels, n_columns))[:, :, :-1]
    return (
        np.reshape(row_counts, (n_splits, INNER_FOLDS, n_labels)),
        term_weights,
        block.features.nbytes,
    )


def _fit_naive_bayes(totals: _ClassTotals, vocab_mask: np.ndarray) -> np.ndarray:
    """Return log likelihoods and unsmoothed log priors, indexed by split, voter (always one) and label."""
    smoothed = totals.term_weights + BAYES_SMOOTHING
    normalizer = (smoothed * vocab_mask[:, None]).sum(axis=2, keepdims=True)
    log_likelihood = np.log(smoothed / np.maximum(normalizer, BAYES_SMOOTHING))
    class_counts = totals.rows.sum(axis=1)
    prior = class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    log_prior = np.log(
        prior, where=class_counts > 0, out=np.full(class_counts.shape, _LOG_ZERO)
    )
    return np.dstack([log_likelihood, log_prior])[:, None]


def _balanced_class_weights(sizes: np.ndarray) -> np.ndarray:
    """Return per-class sample weights that give every non-empty class the same total weight."""
    return sizes.sum() / np.maximum(np.count_nonzero(sizes) * sizes, 1)


def _build_problems(
    totals: _ClassTotals, vote_weights: Mapping[str, float]
) -> dict[Problem, np.ndarray]:
    """Map each gradient-based optimization problem to its centering vector, the average of its class means."""
    centers = {}
    for split, (fold_counts, term_weights) in enumerate(
        zip(totals.rows, totals.term_weights)
    ):
        counts = fold_counts.sum(axis=0)
        labels = np.flatnonzero(counts).tolist()
        means = term_weights / np.maximum(counts, 1)[:, None]
        if LOGISTIC_REGRESSION in vote_weights and labels:
            centers[
                Multinomial(
                    split, tuple(labels), tuple(_balanced_class_weights(counts))
                )
            ] = means[labels].mean(axis=0)
        if SVM in vote_weights:
            rest_means = (term_weights.sum(axis=0) - term_weights) / np.maximum(
                counts.sum() - counts, 1
            )[:, None]
            for held_out, label in product(range(INNER_FOLDS), labels):
                class_weight = _balanced_class_weights(counts - fold_counts[held_out])[
                    label
                ]
                centers[OneVersusRest(split, held_out, label, class_weight)] = (
                    means[label] + rest_means[label]
                ) / 2
    return centers


def _fit_linear_models(
    blocks: Blocks,
    totals: _ClassTotals,
    vote_weights: Mapping[str, float],
    split_to_group: list[int],
) -> dict[str, np.ndarray]:
    """Fit the calibrated SVMs and logistic regression, returning coefficients indexed by split, voter and label."""
    n_splits, n_labels, n_terms = totals.term_weights.shape
    default_coefs = np.append(np.zeros(n_terms), _LOG_ZERO)
    svm, logistic = (
        np.tile(default_coefs, (n_splits, n_voters, n_labels, 1))
        for n_voters in (INNER_FOLDS, 1)
    )

    uncalibrated_svms = {}
    for problem, coefs in fit_linear(
        blocks,
        _build_problems(totals, vote_weights),
        totals.rows.sum(axis=1),
        split_to_group,
    ).items():
        if isinstance(problem, Multinomial):
            logistic[problem.split, 0, list(problem.labels)] = coefs
        else:
            uncalibrated_svms[problem] = coefs
    if uncalibrated_svms:
        for problem, coefs in calibrate_svms(
            blocks, uncalibrated_svms, totals.rows
        ).items():
            svm[problem.split, problem.held_out, problem.label] = coefs
    return {SVM: svm, LOGISTIC_REGRESSION: logistic}
