"""Tests that curvature preconditioning reduces data passes without changing the optimum. All rows are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.models import curvature, linear, training
from mailsift.models.blocks import Blocks, FeatureMatrix
from tests.helpers import create_dataframe
from tests.test_models import N_TERMS, make_training_df, normalize_rows


@pytest.fixture
def passes(monkeypatch) -> list:
    calls = []
    total = Blocks.total
    gather = Blocks.gather
    monkeypatch.setattr(
        Blocks, "total", lambda *args: calls.append("total") or total(*args)
    )
    monkeypatch.setattr(
        Blocks, "gather", lambda *args: calls.append("gather") or gather(*args)
    )
    return calls


def test_large_dataset_converges_in_few_passes(spark, passes):
    rng = np.random.default_rng(1)
    n_rows = 60_000
    n_terms = 80
    features = normalize_rows(
        1.0 * (rng.random((n_rows, n_terms)) < np.geomspace(0.6, 0.001, n_terms))
    )
    is_positive = features @ rng.normal(0, 3, n_terms) > rng.logistic(size=n_rows)
    df = create_dataframe(
        spark,
        row_key=range(n_rows),
        label=np.where(is_positive, "yes", "no").tolist(),
        term_idxs=[np.flatnonzero(row).astype(np.int32) for row in features],
        weights=[row[row > 0] for row in features],
        splits=np.ones(n_rows, np.int64),
        inner_fold=np.zeros(n_rows, np.int32),
    )
    (ensemble,) = training.fit_ensembles(
        df, 1, n_terms, 0, {training.LOGISTIC_REGRESSION: 1.0}
    )

    design = np.column_stack([features, np.ones(n_rows)])
    expected = np.zeros(n_terms + 1)
    weight = n_rows / (2 * np.bincount(is_positive)[1 * is_positive])
    penalty = np.diag([0.5] * n_terms + [0.0])
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design @ expected))
        hessian = design.T * (weight * probs * (1 - probs)) @ design + penalty
        expected -= np.linalg.solve(
            hessian, design.T @ (weight * (probs - is_positive)) + penalty @ expected
        )
    np.testing.assert_allclose(
        np.diff(ensemble.voters[0].coefficients, axis=0)[0], expected, atol=0.01
    )
    assert len(passes) <= 25


@pytest.mark.parametrize(
    "steps", [(3, 4), (1, 1)], ids=["two vocabularies", "no terms"]
)
def test_preconditioning_does_not_change_fitted_models(
    spark, monkeypatch, passes, steps
):
    df = make_training_df(spark, splits=1 + np.arange(600) // 3 % 3).coalesce(1)
    df = df.withColumn(
        "label", F.when(F.col("row_key") == 6, "rare").otherwise(F.col("label"))
    )
    groups = [
        training.SplitGroup(1, 5, np.arange(N_TERMS) % step * 1.5) for step in steps
    ]
    for model_cls in (linear.OneVersusRest, linear.Multinomial):
        monkeypatch.setattr(model_cls, "tolerance", 1e-7)

    def fit_models() -> list:
        return [
            ensemble for (ensemble,) in training.fit_split_groups(df, groups, N_TERMS)
        ]

    baseline = fit_models()
    assert "gather" not in passes
    monkeypatch.setattr(linear, "_MANY_ROWS", 0)
    monkeypatch.setattr(linear, "_CURVATURE_PASSES", (1, 4))
    for actual, expected in zip(fit_models(), baseline, strict=True):
        for actual_voter, expected_voter in zip(
            actual.voters, expected.voters, strict=True
        ):
            np.testing.assert_allclose(
                actual_voter.coefficients, expected_voter.coefficients, atol=0.02
            )
    assert "gather" in passes


def test_svm_curvature_is_estimated_per_split_group_and_skips_rare_labels(
    spark, monkeypatch
):
    calls, original = [], linear.estimate_curvatures
    monkeypatch.setattr(
        linear,
        "estimate_curvatures",
        lambda *args: calls.append(args[1]) or original(*args),
    )
    for name, value in {
        "_MANY_ROWS": 600,
        "_OWN_SHARE": 0.1,
        "_CURVATURE_PASSES": (1,),
    }.items():
        monkeypatch.setattr(linear, name, value)
    groups = [
        training.SplitGroup(1, 0, np.arange(N_TERMS) % step * 1.5) for step in (3, 4)
    ]
    training.fit_split_groups(
        make_training_df(spark, splits=3).coalesce(1),
        groups,
        N_TERMS,
        {training.SVM: 1.0},
    )

    assert calls == [
        {
            (group, linear.OneVersusRest, label): group
            for group in (0, 1)
            for label in (0, 1)
        }
    ]


def test_sample_is_bounded_and_reweighted_to_full_dataset(spark, monkeypatch):
    monkeypatch.setattr(curvature, "_DRAWN_ROWS", 1000)
    monkeypatch.setattr(curvature, "_with_penalty", lambda *args: args)
    monkeypatch.setattr(
        curvature,
        "_sharpest_bends",
        lambda _, __, chunks: [*map(np.concatenate, zip(*chunks))],
    )
    df = spark.range(20_000, numPartitions=3).selectExpr(
        "id AS row_key",
        "int(id % 2) AS label_idx",
        "1L AS splits",
        "0 AS inner_fold",
        "sequence(0, 254) AS term_idxs",
        "array_repeat(1D, 255) AS weights",
    )
    outputs = {"bent": 0, "flat": 0}
    blocks = Blocks.pack(df, 255)
    result = curvature.estimate_curvatures(
        blocks, outputs, 255, lambda block, _: np.outer([3, 0], block.label), None
    )

    (weights,) = (columns[-1] for columns in result.values())
    assert (len(weights), weights.sum()) == pytest.approx((500, 30_000), rel=0.25)


def test_feature_matrix_returns_entries_of_selected_rows():
    rng = np.random.default_rng(2)
    dense = rng.random((300, 200)) * (
        rng.random((300, 200)) < np.geomspace(1, 0.001, 200)
    )
    features = FeatureMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    row_mask = rng.random(300) < 0.3
    rows, columns, values = features.entries(row_mask)
    actual = np.zeros(dense.shape)
    np.add.at(actual, (rows, columns), values)

    np.testing.assert_array_equal(actual, dense * row_mask[:, None])
    np.testing.assert_array_equal(features.lengths(), np.count_nonzero(dense, axis=1))
