"""Queries for building training sets, training individual and ensemble models, and running experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.models.classifier import (
    TextClassifier,
    cross_validate,
    cross_validate_with_fold_vocabularies,
)
from mailsift.models.training import LOGISTIC_REGRESSION, NAIVE_BAYES, SVM
from mailsift.operators import evaluation, sampling, training_sets
from mailsift.operators.frames import deduplicate_by_key
from mailsift.plans import experiments
from mailsift.queries.features import SYNTHETIC_VOCABULARY_SQL, weights_sql
from mailsift.queries.rules import labelled_sql, read_labelled
from mailsift.queries.sql import rows_with_body_sql
from mailsift.queries.text import CLEAN_BODY, read_cleaned
from mailsift.sources.tables import read_mail, read_phrases, write_table
from mailsift.sources.workspace import checkpoint_dataframe, new_run_dir


def _read_real_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_sets.from_real(
        read_mail(spark, data_dir), read_phrases(spark, data_dir)
    )


def _read_synthetic_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_sets.from_synthetic(read_mail(spark, data_dir, "synthetic_emails"))


def _read_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(
        read_labelled(spark, data_dir).select("email_id", "rule_label")
    )


def combined_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union synthetic emails (ground-truth labels) and real emails (rule labels) into one training set."""
    return training_sets.union_training_sets(
        _read_real_training_set(spark, data_dir),
        _read_synthetic_training_set(spark, data_dir),
    )


COMBINED_TRAINING_SET_SQL = f"""
SELECT 'real' AS source, email_id, {CLEAN_BODY} AS clean_body, rule_label AS label, rule_confidence AS label_confidence
FROM {labelled_sql('emails')}
UNION ALL
SELECT 'synthetic', email_id, {CLEAN_BODY}, true_label, NULL FROM {rows_with_body_sql('synthetic_emails')}"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's real and synthetic row counts and its balanced class weight."""
    return training_sets.class_weights(combined_training_set(spark, data_dir))


BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT label, (rank() OVER (ORDER BY label) - 1)::INT AS label_idx,
       count(*) FILTER (source = 'synthetic') AS n_synthetic, count(*) FILTER (source = 'real') AS n_real,
       avg(count(*)) OVER () / count(*) AS class_weight
FROM ({COMBINED_TRAINING_SET_SQL})
GROUP BY label"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign emails to five shuffled folds, stratified by rule label."""
    return sampling.with_stratified_folds(
        _read_rule_labels(spark, data_dir), "rule_label"
    )


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rows: int = sampling.MIN_CLASS_ROWS,
) -> DataFrame:
    """Oversample minority classes to `min_rows`, write one row per copy, and return the copy count per email."""
    sampler = sampling.Oversampler(
        _read_rule_labels(spark, data_dir), "rule_label", min_rows
    )
    write_table(
        sampler.oversampled(),
        output_dir or new_run_dir(spark, "oversample"),
        "oversampled",
    )
    return sampler.copy_counts().withColumnRenamed("stratum_rows", "label_rows")


def _single_model_probabilities(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    model = TextClassifier.fit(
        _read_synthetic_training_set(spark, data_dir),
        min_class_rows=0,
        vote_weights={model_type: 1.0},
    )
    return model.label_probabilities(read_cleaned(spark, data_dir))


def naive_bayes_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train multinomial naive Bayes on synthetic emails and return label probabilities for real emails."""
    return _single_model_probabilities(spark, data_dir, NAIVE_BAYES)


NAIVE_BAYES_PROBABILITIES_SQL = f"""
WITH vocabulary AS ({SYNTHETIC_VOCABULARY_SQL}),
sums AS (
    SELECT true_label AS label, term, sum(weight) AS term_sum
    FROM ({weights_sql('synthetic_emails', 'FROM vocabulary')}) JOIN synthetic_emails USING (email_id)
    GROUP BY ALL),
classes AS (
    SELECT label, n_rows, coalesce(sum(term_sum), 0) + 0.5 * (SELECT count(*) FROM vocabulary) AS mass
    FROM (SELECT true_label AS label, count(*) AS n_rows FROM {rows_with_body_sql('synthetic_emails')} GROUP BY ALL)
    LEFT JOIN sums USING (label)
    GROUP BY label, n_rows),
scores AS (
    SELECT email_id, label, ln(n_rows) + coalesce(sum(weight * ln((coalesce(term_sum, 0) + 0.5) / mass)), 0) AS score
    FROM (SELECT email_id, unnest((SELECT list(label) FROM classes)) AS label FROM {rows_with_body_sql('emails')})
    JOIN classes USING (label)
    LEFT JOIN ({weights_sql('emails', 'FROM vocabulary')}) USING (email_id)
    LEFT JOIN sums USING (label, term)
    GROUP BY email_id, label, n_rows)
SELECT email_id, label, odds / sum(odds) OVER (PARTITION BY email_id) AS probability
FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY email_id)) AS odds FROM scores)"""


def logistic_regression_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class-balanced logistic regression on synthetic emails and return label probabilities for real emails."""
    return _single_model_probabilities(spark, data_dir, LOGISTIC_REGRESSION)


def calibrated_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a calibrated linear SVM on synthetic emails and return label probabilities for real emails."""
    return _single_model_probabilities(spark, data_dir, SVM)


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's out-of-fold prediction from an ensemble trained on rule labels."""
    return cross_validate(
        _read_real_training_set(spark, data_dir)
    ).predictions.withColumnRenamed("label", "rule_label")


def fold_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the real-only experiment, write its reports, and return per-fold and mean accuracy."""
    experiment = experiments.real_only(_read_real_training_set(spark, data_dir))
    experiment.write_reports(output_dir or new_run_dir(spark, "experiment"))
    return experiment.fold_accuracy()


def strict_fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy, fitting the vocabulary on the training folds only to avoid data leakage."""
    return evaluation.fold_accuracy(
        cross_validate_with_fold_vocabularies(_read_real_training_set(spark, data_dir)),
        "label",
        "prediction",
    )


def save_final_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train the ensemble on all exported emails and save it as the latest version under `path`."""
    TextClassifier.fit(_read_real_training_set(spark, data_dir)).save(spark, path)


def predict_new_emails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the final ensemble on the current emails, save it, and classify each delivery with the saved model."""
    model_path = f"{output_dir or new_run_dir(spark, 'predict')}/model"
    save_final_model(spark, data_dir, model_path)
    predictions = TextClassifier.load(spark, model_path).predict(
        read_cleaned(spark, data_dir, "email_feed")
    )
    # Duplicate deliveries get identical predictions, so deduplicate after scoring to avoid shuffling email bodies.
    return deduplicate_by_key(
        predictions.select("delivery_id", "email_id", "prediction", "probability"),
        ["delivery_id"],
    )


def train_synthetic_test_real(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the ensemble on synthetic emails only, write the reports, and return predictions for real emails."""
    experiment = experiments.synthetic_to_real(
        _read_real_training_set(spark, data_dir),
        _read_synthetic_training_set(spark, data_dir),
    )
    experiment.write_reports(output_dir or new_run_dir(spark, "experiment"))
    return experiment.predictions.select(
        "email_id", F.col("label").alias("rule_label"), "prediction"
    )


def train_combined_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add synthetic emails to every training split, write the reports, and return out-of-fold predictions."""
    experiment = experiments.combined(
        _read_real_training_set(spark, data_dir),
        _read_synthetic_training_set(spark, data_dir),
    )
    experiment.write_reports(output_dir or new_run_dir(spark, "experiment"))
    return experiment.predictions.select(
        "email_id", F.col("label").alias("rule_label"), "fold", "prediction"
    )


def approach_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the three training approaches with the majority baseline and two fixed estimates."""
    return experiments.compare(
        experiments.run_all(
            _read_real_training_set(spark, data_dir),
            _read_synthetic_training_set(spark, data_dir),
        )
    )


def default_run_accuracy_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the measured ensemble and majority baseline accuracy alongside reported figures for other approaches."""
    pair_counts = evaluation.pair_counts(
        cross_validate(_read_real_training_set(spark, data_dir)).predictions,
        "label",
        "prediction",
    )
    comparison = evaluation.accuracy_comparison(pair_counts, "ensemble")
    return write_table(
        comparison,
        output_dir or new_run_dir(spark, "comparison"),
        "accuracy_comparison",
    )
