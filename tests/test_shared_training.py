"""Tests that models with different vocabularies share training passes and match separately trained models."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.models import classifier, training
from mailsift.models.blocks import Blocks
from mailsift.operators.tfidf import Vocabulary
from tests.helpers import create_dataframe, sorted_rows
from tests.test_models import N_TERMS, make_training_df


def corpus(spark, source: str, labels: list[str], word_offset: int = 0):
    # The texts are synthetic.
    rng = random.Random(word_offset)
    bodies = [
        " ".join([label, *(f"w{word_offset + rng.randrange(60)}" for _ in range(4))])
        for label in labels
    ]
    df = create_dataframe(
        spark,
        source=[source] * len(labels),
        email_id=range(len(labels)),
        clean_body=bodies,
        label=labels,
    )
    return classifier.materialize_corpus(df)


def assert_same_predictions(actual, expected) -> None:
    """Assert that rows match, with a tolerance on the probability (last column) as training is in single precision."""
    assert sorted_rows(actual) == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-4)) for row in sorted_rows(expected)
    ]


@pytest.fixture
def packings(monkeypatch) -> list:
    calls, original_pack = [], Blocks.pack
    monkeypatch.setattr(
        Blocks, "pack", lambda df, *args: calls.append(df) or original_pack(df, *args)
    )
    return calls


def test_jointly_fitted_vocabularies_match_separate_fits(spark):
    df = corpus(spark, "real", ["yes", "no"] * 30)
    email_id = F.col("email_id")
    filters = [email_id % 3 != 0, F.when(email_id < 25, True), email_id < 0]
    assert Vocabulary.fit_each(df, filters, 20) == [
        Vocabulary.fit(df.filter(condition), 20) for condition in filters
    ]


def test_split_groups_over_coefficient_limit_train_sequentially(
    spark, monkeypatch, packings
):
    training_df = make_training_df(spark, splits=1 + np.arange(600) % 3).coalesce(1)
    split_groups = [
        training.SplitGroup(1, 40, np.arange(N_TERMS) % step * 1.5) for step in (3, 4)
    ]

    def fit_coefficients() -> np.ndarray:
        fitted = training.fit_split_groups(
            training_df, split_groups, N_TERMS, {training.NAIVE_BAYES: 1.0}
        )
        return np.hstack([ensemble.voters[0].coefficients for (ensemble,) in fitted])

    joint_coefficients = fit_coefficients()
    monkeypatch.setattr(training, "MAX_COEFFICIENTS", 500)
    np.testing.assert_allclose(fit_coefficients(), joint_coefficients)
    assert len(packings) == 3


def test_cross_validation_with_fold_vocabularies_packs_once_and_matches_separate_fit(
    spark, packings
):
    df = corpus(spark, "real", ["yes", "no"] * 30 + ["rare"] * 8)
    actual = sorted(
        classifier.cross_validate_with_fold_vocabularies(df, folds=3)
        .filter("fold = 2")
        .collect()
    )
    assert len(packings) == 1

    vocabulary, (ensemble,) = classifier._train(
        df.filter("rank % 3 != 2"), F.lit(1), classifier._rank_within_fold(3), 1, 25
    )
    standalone_df = (
        classifier.TextClassifier(vocabulary, ensemble)
        .predict(df.filter("rank % 3 = 2"))
        .orderBy("email_id")
    )
    expected = [
        (row.email_id, row.prediction, pytest.approx(row.probability, abs=1e-4))
        for row in standalone_df.collect()
    ]
    assert [
        (row.email_id, row.prediction, row.probability) for row in actual
    ] == expected
