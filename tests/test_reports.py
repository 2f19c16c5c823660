"""Hand-computed edge cases for the metrics, reports, vocabulary and hybrid rule."""

import pytest
from pyspark.sql import functions as F

from mailsift.operators import evaluation, hybrid, tfidf
from mailsift.operators.frames import collect_bounded
from mailsift.sources.report_files import format_classification_report
from tests.helpers import create_dataframe, sorted_rows


@pytest.fixture
def pairs(spark):
    """Return (true, predicted) pair counts where b is never predicted and c is never the true label."""
    return evaluation.pair_counts(
        create_dataframe(spark, true=list("aabb"), predicted=list("aaac")),
        "true",
        "predicted",
    )


def test_report_scores_missing_labels_as_zero_and_formats_as_table(pairs):
    report = format_classification_report(evaluation.classification_report(pairs))
    assert report.splitlines() == [
        "              precision     recall   f1-score    support",
        "",
        "           a       0.67       1.00       0.80          2",
        "           b       0.00       0.00       0.00          2",
        "           c       0.00       0.00       0.00          0",
        "",
        "    accuracy                             0.50          4",
        "   macro avg       0.22       0.33       0.27          4",
        "weighted avg       0.33       0.50       0.40          4",
    ]


def test_majority_tie_resolves_to_first_label(pairs):
    assert evaluation.accuracy_summary(pairs).collect() == [
        (4, 2, "a", 50.0, 50.0, 0.0)
    ]


def test_confusion_matrix_includes_training_only_labels(pairs):
    cells = sorted_rows(
        evaluation.confusion_matrix(evaluation.pad_missing_labels(pairs, ["a", "d"]))
    )
    assert len(cells) == 16
    assert [cell for cell in cells if cell[2]] == [
        ("a", "a", 2),
        ("b", "a", 1),
        ("b", "c", 1),
    ]


def test_confidence_threshold_is_inclusive(spark):
    scored_df = create_dataframe(
        spark,
        model_label=["b", "b", "a", None],
        model_confidence=[0.65, 0.6499, 0.2, None],
    )
    decisions_df = scored_df.withColumn("rule_label", F.lit("a")).select(
        *hybrid.decision_columns().values()
    )
    assert decisions_df.collect() == [
        ("b", False),
        ("a", True),
        ("a", False),
        ("a", False),
    ]


def test_vocabulary_bounds_are_inclusive_and_ties_break_alphabetically(spark):
    documents_df = create_dataframe(
        spark, clean_body=["bb aa"] * 2 + ["often"] * 57 + ["once once once"]
    )
    vocabulary_df = tfidf.build_vocabulary_table(documents_df, max_terms=3).select(
        "term_idx", "term", "doc_freq"
    )
    assert sorted_rows(vocabulary_df) == [(0, "aa", 2), (1, "bb", 2), (2, "often", 57)]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
