"""Tests that compare fitted models with Spark ML and dense reference solutions of the same objectives."""

import pickle
import re
from itertools import count

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from mailsift.labels import LABELS
from mailsift.models import training
from mailsift.models.blocks import Blocks, SparseMatrix
from mailsift.models.calibration import calibrate_logits
from mailsift.models.classifier import TextClassifier
from mailsift.models.solvers import lbfgs, solve_in_lockstep
from mailsift.queries import zero_shot
from tests.helpers import create_dataframe, run_sql

N_TERMS = 30
CLASSES = ("a", "b", "c")


def normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12)


_rng = np.random.default_rng(5)
LABEL = _rng.choice(3, 600, p=[0.7, 0.25, 0.05])
_term_mask = _rng.random((600, N_TERMS)) < 0.08 + 0.2 * (
    np.arange(N_TERMS) % 3 == LABEL[:, None]
)
FEATURES = normalize_rows(_term_mask * _rng.random((600, N_TERMS)))
INNER_FOLD = np.arange(600) % 3


def make_training_df(spark, splits=1):
    return create_dataframe(
        spark,
        row_key=range(600),
        label=[CLASSES[label] for label in LABEL],
        term_idxs=[np.flatnonzero(row).astype(np.int32) for row in FEATURES],
        weights=[row[row > 0] for row in FEATURES],
        splits=np.broadcast_to(splits, 600).astype(np.int64),
        inner_fold=INNER_FOLD.astype(np.int32),
    )


def probabilities(ensemble, df) -> np.ndarray:
    vectors = df.toArrow()
    return ensemble.probabilities(
        vectors["term_idxs"].combine_chunks(), vectors["weights"].combine_chunks()
    )


def fit_and_predict_probabilities(spark, vote_weights, partitions=3) -> np.ndarray:
    training_df = make_training_df(spark)
    (ensemble,) = training.fit_ensembles(
        training_df.repartition(partitions), 1, N_TERMS, 0, vote_weights
    )
    return probabilities(ensemble, training_df)


def sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))


def smooth_targets(is_positive: np.ndarray) -> np.ndarray:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )


def fit_dense_sigmoid(x: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    design = np.column_stack([x, np.ones(len(x))])
    parameters = np.zeros(2)
    for _ in range(200):
        p = sigmoid(design @ parameters)
        parameters -= (
            np.linalg.solve(
                design.T * (p * (1 - p)) @ design,
                design.T @ (p - smooth_targets(is_positive)),
            )
            / 2
        )
    return parameters


def fit_dense_svm(
    design: np.ndarray, sign: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    penalty = np.diag([1.0] * N_TERMS + [0.0])
    coefficients = np.zeros(N_TERMS + 1)
    for _ in range(100):
        active = 2 * design.T * (sample_weight * (sign * (design @ coefficients) < 1))
        coefficients = (
            coefficients + np.linalg.solve(penalty + active @ design, active @ sign)
        ) / 2
    return coefficients


@pytest.mark.parametrize("shape", [(300, 5000), (20, 70_000), (256, 255)])
def test_sparse_products_match_dense_products(shape):
    dense = _rng.random(shape) * (
        _rng.random(shape) < np.linspace(0, 1, shape[0])[:, None] ** 8
    )
    columns, rows = np.nonzero(dense.T)
    right = _rng.random((shape[1], 4))
    left = _rng.random((shape[0], 4))
    sparse = SparseMatrix(rows, columns, dense[rows, columns].astype(np.float32), shape)
    np.testing.assert_allclose(sparse @ right, dense @ right, rtol=1e-4)
    np.testing.assert_allclose(sparse.transposed() @ left, dense.T @ left, rtol=1e-4)


def test_sparse_matrix_stores_each_entry_once_without_padding():
    rows, columns = np.nonzero(
        _rng.random((2000, 3000)) < np.geomspace(0.001, 0.5, 2000)[:, None]
    )
    sparse = SparseMatrix(rows, columns, np.ones(len(rows), np.float32), (2000, 3000))
    assert sparse.nbytes == 6 * len(rows) + 4 * 2000
    assert len(pickle.dumps(sparse)) < sparse.nbytes + 1000


@pytest.mark.parametrize(
    "kind, n_cached", [(training.LOGISTIC_REGRESSION, 1), (training.NAIVE_BAYES, 0)]
)
def test_training_caches_features_at_most_once_and_logs_size(
    spark, monkeypatch, caplog, kind, n_cached
):
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    new_rdd_ids = set()

    def total_with_cache_tracking(blocks, *args, original_total=Blocks.total):
        result = original_total(blocks, *args)
        new_rdd_ids.update(set(spark._jsc.getPersistentRDDs()) - initial_rdd_ids)
        return result

    monkeypatch.setattr(Blocks, "total", total_with_cache_tracking)
    caplog.set_level("INFO", "mailsift")
    bodies = ["good news"] * 40 + ["bad luck"] * 3
    labels = ["yes"] * 40 + ["no"] * 3
    corpus_df = create_dataframe(
        spark, source=["real"] * 43, email_id=range(43), clean_body=bodies, label=labels
    )
    TextClassifier.fit(corpus_df, vote_weights={kind: 1.0})

    assert len(new_rdd_ids) == n_cached and not new_rdd_ids & set(
        spark._jsc.getPersistentRDDs()
    )
    assert re.search(r"features of the training rows take [1-9]\d+ bytes", caplog.text)


def test_solvers_share_passes_until_each_converges():
    scales = {"easy": np.ones(20), "hard": np.geomspace(1, 300, 20)}
    passes = []

    def evaluate(points):
        passes.append(set(points))
        return {
            key: (scales[key] @ (x - 1) ** 2, 2 * scales[key] * (x - 1))
            for key, x in points.items()
        }

    solutions = solve_in_lockstep(
        {key: lbfgs(np.zeros(20), 1e-12, 500) for key in scales}, evaluate
    )
    np.testing.assert_allclose(list(solutions.values()), 1, atol=1e-4)
    assert (passes[0], passes[-1]) == ({"easy", "hard"}, {"hard"})


def test_logistic_regression_matches_spark_ml(spark):
    sample_weight = 600 / (3 * np.bincount(LABEL))[LABEL]
    df = create_dataframe(
        spark, label=LABEL, weight=sample_weight, values=list(FEATURES)
    )
    df = df.withColumn("features", array_to_vector("values")).coalesce(1)
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / 600, standardization=False, tol=1e-10
    )
    expected = [
        row.probability.toArray() for row in regression.fit(df).transform(df).collect()
    ]

    # Use 40 partitions so the sums go through a level of tree reduction.
    actual = fit_and_predict_probabilities(
        spark, {training.LOGISTIC_REGRESSION: 1.0}, partitions=40
    )
    np.testing.assert_allclose(actual, expected, atol=0.005)


def test_calibrated_svm_matches_dense_solution(spark):
    design = np.column_stack([FEATURES, np.ones(600)])
    expected = np.zeros((600, 3))
    for fold in range(3):
        is_train = INNER_FOLD != fold
        class_probabilities = []
        for is_positive in LABEL == np.arange(3)[:, None]:
            sample_weight = (
                np.where(
                    is_positive,
                    is_train.sum() / (3 * (is_positive & is_train).sum()),
                    1,
                )
                * is_train
            )
            margins = design @ fit_dense_svm(
                design, 2.0 * is_positive - 1, sample_weight
            )
            slope, intercept = fit_dense_sigmoid(
                margins[~is_train], is_positive[~is_train]
            )
            class_probabilities.append(sigmoid(slope * margins + intercept))
        expected += (
            np.transpose(class_probabilities / np.sum(class_probabilities, axis=0)) / 3
        )

    np.testing.assert_allclose(
        fit_and_predict_probabilities(spark, {training.SVM: 1.0}), expected, atol=0.02
    )


def test_ensemble_is_weighted_mean_of_its_models(spark):
    per_model = [
        fit_and_predict_probabilities(spark, {kind: 1.0})
        for kind in training.VOTE_WEIGHTS
    ]
    expected = np.average(per_model, axis=0, weights=[2, 2, 1])
    np.testing.assert_allclose(
        fit_and_predict_probabilities(spark, training.VOTE_WEIGHTS), expected, atol=1e-4
    )


def test_training_data_does_not_leak_between_splits(spark):
    in_second_split = (np.arange(600) % 4 != 0) & (LABEL != 1)
    training_df = make_training_df(spark, splits=1 + 2 * in_second_split)
    _, joint_model = training.fit_ensembles(training_df.coalesce(2), 2, N_TERMS, 0)
    second_split_df = training_df.filter("splits = 3").withColumn(
        "splits", F.lit(1).cast("bigint")
    )
    (standalone_model,) = training.fit_ensembles(
        second_split_df.coalesce(2), 1, N_TERMS, 0
    )

    assert (joint_model.labels, standalone_model.labels) == (CLASSES, ("a", "c"))
    expected = np.insert(probabilities(standalone_model, training_df), 1, 0, axis=1)
    np.testing.assert_allclose(
        probabilities(joint_model, training_df), expected, atol=1e-4
    )


def test_training_produces_same_model_after_cache_loss(spark, monkeypatch):
    expected = fit_and_predict_probabilities(spark, {training.SVM: 1.0})
    pass_counter = count(1)

    def total_with_cache_loss(blocks, *args, original_total=Blocks.total):
        if next(pass_counter) % 4 == 0:
            # Remove all cached blocks to simulate losing every executor.
            block_master = (
                spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
            )
            for rdd_id in spark._jsc.getPersistentRDDs():
                block_master.removeRdd(rdd_id, True)
        return original_total(blocks, *args)

    monkeypatch.setattr(Blocks, "total", total_with_cache_loss)
    np.testing.assert_allclose(
        fit_and_predict_probabilities(spark, {training.SVM: 1.0}), expected, atol=1e-6
    )
    assert next(pass_counter) > 8


def test_sigmoid_calibration_converges_to_minimum(spark, odd_dir):
    calls_sql = zero_shot.latest_calls_sql("synthetic_logits", "balanced")
    scored = run_sql(
        odd_dir,
        f"FROM synthetic_emails JOIN ({calls_sql}) USING (email_id) WHERE email_body IS NOT NULL",
    )
    fitted = {
        row.label: row
        for row in zero_shot.sigmoid_calibration(spark, odd_dir).collect()
    }

    for label, x in zip(
        LABELS, np.transpose(scored["logits"].to_pylist()), strict=True
    ):
        row, is_positive = fitted[label], scored["true_label"].to_numpy() == label
        residuals = sigmoid(row.slope * x + row.intercept) - smooth_targets(is_positive)
        assert (row.n_positive, row.n_negative) == (
            is_positive.sum(),
            (~is_positive).sum(),
        )
        assert (residuals.sum(), residuals @ x) == pytest.approx((0, 0), abs=1e-6)


def test_sigmoid_calibration_handles_constant_separable_and_absent_labels(spark):
    logits = [[1.0, 1000.0, 0.5], [1.0, 1001.0, 2.0], [1.0, 1001.0, 3.0]]
    scored_df = create_dataframe(spark, true_label=["a", "b", "b"], logits=logits)
    constant, separable, absent = calibrate_logits(scored_df, CLASSES).collect()

    assert constant == ("a", 1, 2, None, None)
    assert sigmoid(
        separable.slope * np.array([1000, 1001]) + separable.intercept
    ) == pytest.approx([1 / 3, 3 / 4])
    assert (absent.slope, sigmoid(absent.intercept)) == pytest.approx((0, 1 / 5))
