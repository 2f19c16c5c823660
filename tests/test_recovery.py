"""Tests that loading, training and streaming produce the same results when executor data is lost mid-run."""

import csv

import numpy as np
import pytest

from mailsift.queries import streams, training
from tests.helpers import assert_same_rows, sorted_rows
from tests.losses import assert_recovers_from_executor_loss, run_with_executor_loss


@pytest.mark.parametrize(
    "query", [training.stratified_folds, training.oversample_minority]
)
def test_sampling_and_stored_tables_are_unchanged_after_executor_loss(
    spark, small_dir, query
):
    assert_recovers_from_executor_loss(
        spark, lambda: query(spark, small_dir), every_jobs=2
    )


def test_stream_does_not_double_count_after_executor_loss(spark, small_dir):
    # Use more partitions than cores so some commit their state before the others fail on missing input.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    counts = run_with_executor_loss(
        spark,
        lambda: streams.stream_daily_label_counts(session, small_dir),
        by_stage=True,
    )
    assert_same_rows(counts, streams.stream_daily_label_counts(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [training.logistic_regression_probabilities, training.calibrated_svm_probabilities],
)
def test_training_recomputes_features_after_executor_loss(spark, small_dir, query):
    def collect_probabilities() -> list[tuple]:
        return sorted_rows(
            query(spark, small_dir).select("email_id", "label", "probability")
        )

    actual = run_with_executor_loss(spark, collect_probabilities, every_jobs=2)
    expected = collect_probabilities()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], atol=1e-4
    )
