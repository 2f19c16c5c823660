"""Tests for classifier cross-validation, persistence and prediction. Texts built by the tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from mailsift.models.classifier import (
    TextClassifier,
    cross_validate,
    cross_validate_with_fold_vocabularies,
)
from mailsift.models.training import NAIVE_BAYES
from mailsift.operators.sampling import with_stratified_folds
from mailsift.queries import training
from mailsift.queries.rules import RULE_LABELS_SQL, labelled_sql
from tests.helpers import (
    assert_same_rows,
    create_dataframe,
    read_csv,
    run_sql,
    sorted_rows,
)


def corpus(spark, bodies, labels, source="real"):
    return create_dataframe(
        spark,
        source=[source] * len(bodies),
        email_id=range(len(bodies)),
        clean_body=bodies,
        label=labels,
    )


def make_random_dataset(spark, n_rows=240):
    """Build a corpus of random words with random labels, which a model can memorize but not generalize from."""
    rng = random.Random(1)
    bodies = [
        " ".join(f"w{rng.randrange(1500)}" for _ in range(25)) for _ in range(n_rows)
    ]
    return corpus(
        spark, bodies, [rng.choice("ab") for _ in range(n_rows - 3)] + ["rare"] * 3
    )


def agreement_rate(pairs) -> float:
    pairs = list(pairs)
    return sum(left == right for left, right in pairs) / len(pairs)


def test_cross_validation_does_not_leak_test_rows_or_their_copies(spark):
    df = make_random_dataset(spark)
    result = cross_validate(df, fit_final=True)
    predictions = result.predictions.select("label", "prediction").collect()

    assert (
        agreement_rate(
            result.final_model.predict(df).select("label", "prediction").collect()
        )
        > 0.9
    )
    assert agreement_rate(predictions) < 0.62
    assert ("rare", "rare") not in predictions


def test_synthetic_rows_are_train_only_and_do_not_affect_folds(spark):
    bodies = ["good news today", "bad news today"] * 20 + ["", "lone wolf"]
    real_df = corpus(spark, bodies, ["yes", "no"] * 20 + ["no", "wolf"])
    synthetic_df = corpus(
        spark, ["lone wolf", "other words"] * 4, ["wolf", "other"] * 4, "synthetic"
    )
    result = cross_validate(real_df.unionByName(synthetic_df))

    assert result.labels == ("no", "other", "wolf", "yes")
    expected_folds = with_stratified_folds(real_df, "label").select("email_id", "fold")
    assert_same_rows(result.predictions.select("email_id", "fold"), expected_folds)
    rows = sorted(result.predictions.collect())
    assert all(1 / 4 <= row.probability <= 1 for row in rows)
    assert all(row.prediction == row.label for row in rows if row.email_id != 40)


@pytest.mark.parametrize(
    "bodies, labels",
    [
        (["only one"], ["a"]),
        (["", "", "?"], ["a", "b", "a"]),
        (["same label"] * 4 + ["all over"] * 3, ["a"] * 7),
    ],
    ids=["one row", "no terms", "one label"],
)
def test_degenerate_corpora_still_get_predictions(spark, bodies, labels):
    rows = cross_validate(corpus(spark, bodies, labels)).predictions.collect()
    assert len(rows) == len(bodies)
    assert all(row.prediction in labels and 0.5 <= row.probability <= 1 for row in rows)


def test_empty_input_yields_no_predictions(spark, empty_dir):
    assert training.cross_validated_predictions(spark, empty_dir).collect() == []


def test_strict_validation_predicts_every_row_once(spark):
    df = corpus(spark, ["good news today", "bad news today"] * 10, ["yes", "no"] * 10)
    predictions = cross_validate_with_fold_vocabularies(df, folds=2).select(
        "email_id", F.col("prediction").alias("label")
    )
    assert_same_rows(predictions, df.select("email_id", "label"))


def test_only_strict_validation_excludes_test_fold_from_vocabulary(spark):
    # Each term occurs in exactly two documents, so it only enters a vocabulary fitted on both.
    df = corpus(spark, [f"pair{i // 2}" for i in range(120)], ["a", "a", "b", "b"] * 30)
    shared_df = cross_validate(df, folds=3).predictions
    strict_df = cross_validate_with_fold_vocabularies(df, folds=3)
    assert agreement_rate(shared_df.select("label", "prediction").collect()) > 0.7
    assert agreement_rate(strict_df.select("label", "prediction").collect()) == 0.5


def test_latest_saved_model_matches_fitted_model_predictions(spark, tmp_path):
    df = make_random_dataset(spark, 60)
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        TextClassifier.load(spark, path)
    TextClassifier.fit(df, vote_weights={NAIVE_BAYES: 1.0}).save(spark, path)
    fitted = TextClassifier.fit(df)
    fitted.save(spark, path)

    loaded = TextClassifier.load(spark, path)
    assert sorted_rows(loaded.predict(df.repartition(7))) == sorted_rows(
        fitted.predict(df)
    )


def test_every_message_gets_one_out_of_fold_prediction(spark, medium_dir):
    predictions = training.cross_validated_predictions(spark, medium_dir)
    rows = predictions.collect()

    assert_same_rows(
        predictions.select("email_id", "rule_label", "fold"),
        training.stratified_folds(spark, medium_dir),
    )
    assert all(1 / 6 <= row.probability <= 1 for row in rows)
    assert 0.83 <= agreement_rate((row.rule_label, row.prediction) for row in rows) < 1


def test_strict_validation_meets_accuracy_threshold(spark, medium_dir):
    assert (
        training.strict_fold_accuracy(spark, medium_dir).first().mean_accuracy >= 0.83
    )


def test_approaches_meet_accuracy_thresholds(spark, medium_dir):
    rows = training.approach_comparison(spark, medium_dir).collect()
    accuracy = {row.approach: row.accuracy_pct for row in rows if row.measured}
    labels = run_sql(medium_dir, RULE_LABELS_SQL)["rule_label"].to_pylist()

    assert {row[:2] for row in rows if not row.measured} == {
        ("zero_shot_estimate", 94),
        ("fine_tuned_estimate", 97),
    }
    assert accuracy.pop("majority_baseline") == pytest.approx(
        100 * max(map(labels.count, set(labels))) / len(labels)
    )
    assert 67 <= accuracy.pop("synthetic_to_real") < min(accuracy.values())
    assert accuracy.keys() == {"real_only", "combined"} and min(accuracy.values()) >= 83


def test_held_out_accuracy_on_real_emails(spark, medium_dir, tmp_path):
    folds = training.fold_accuracy(spark, medium_dir, str(tmp_path)).collect()

    assert sorted(row.fold for row in folds) == [0, 1, 2, 3, 4]
    assert (
        sum(row.n_emails for row in folds)
        == run_sql(medium_dir, RULE_LABELS_SQL).num_rows
    )
    assert folds[0].mean_accuracy == pytest.approx(
        sum(row.n_correct / row.n_emails for row in folds) / 5
    )
    assert 0.83 <= folds[0].mean_accuracy < 1
    report = (tmp_path / "reports/real_only_report.txt").read_text()
    assert f"Mean fold accuracy: {folds[0].mean_accuracy:.4f}" in report


@pytest.mark.parametrize(
    "query, name, least",
    [
        (training.train_synthetic_test_real, "synthetic_to_real", 0.67),
        (training.train_combined_cv, "combined", 0.83),
    ],
)
def test_held_out_accuracy_with_synthetic_emails(
    spark, medium_dir, tmp_path, query, name, least
):
    predictions = query(spark, medium_dir, str(tmp_path))
    pairs = predictions.select("rule_label", "prediction").collect()

    assert_same_rows(
        predictions.select("email_id", "rule_label"),
        run_sql(medium_dir, RULE_LABELS_SQL).select([0, 1]),
    )
    assert least <= agreement_rate(pairs) < 1
    matrix = read_csv(tmp_path / f"reports/{name}_confusion_matrix.csv")
    assert len(matrix) == 36
    assert all(
        int(cell["n_emails"]) == pairs.count((cell["truth"], cell["prediction"]))
        for cell in matrix
    )


@pytest.mark.parametrize(
    "query",
    [training.logistic_regression_probabilities, training.calibrated_svm_probabilities],
)
def test_individual_models_generalize_from_synthetic_emails(spark, medium_dir, query):
    per_email = (
        query(spark, medium_dir)
        .groupBy("email_id")
        .agg(F.max_by("label", "probability"), F.sum("probability"))
    )
    ids, predicted_labels, probability_sums = zip(*sorted_rows(per_email))
    expected_ids, rule_labels, _ = zip(
        *sorted_rows(run_sql(medium_dir, RULE_LABELS_SQL))
    )

    assert ids == expected_ids
    assert probability_sums == pytest.approx([1] * len(ids))
    assert agreement_rate(zip(predicted_labels, rule_labels)) >= 0.67


def test_accuracy_on_new_emails(spark, medium_dir):
    deliveries_sql = f"SELECT DISTINCT delivery_id, email_id, rule_label FROM {labelled_sql('email_feed')}"
    expected = sorted_rows(run_sql(medium_dir, deliveries_sql))
    actual = sorted_rows(training.predict_new_emails(spark, medium_dir))

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        agreement_rate((left[2], right[2]) for left, right in zip(actual, expected))
        >= 0.77
    )
