"""Evaluate the external zero-shot model against the rule labels, using only the emails it scored."""

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators import evaluation
from mailsift.operators.hybrid import with_hybrid_labels
from mailsift.operators.rules import with_signals
from mailsift.plans import reporting
from mailsift.queries.rules import (
    LOW_CONFIDENCE_EMAILS_SQL,
    MULTI_SIGNAL_EMAILS_SQL,
    read_labelled,
)
from mailsift.queries.zero_shot import (
    HYBRID_LABELS_SQL,
    hybrid_labels,
    zero_shot_scores,
)
from mailsift.sources.report_files import ReportWriter
from mailsift.sources.workspace import checkpoint_dataframe, new_run_dir

_LABEL_NAMES = {"truth": "rule_label", "prediction": "model_label"}

_SCORED_SQL = f"""
scored AS (SELECT * FROM ({HYBRID_LABELS_SQL}) WHERE model_label IS NOT NULL),
occurring AS (SELECT rule_label AS label FROM scored UNION SELECT model_label FROM scored)"""


def _read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pair_counts(
        hybrid_labels(spark, data_dir), "rule_label", "model_label"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of model labels against rule labels, including zero counts."""
    return evaluation.confusion_matrix(_read_pairs(spark, data_dir)).withColumnsRenamed(
        _LABEL_NAMES
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED_SQL}
SELECT rule_label, model_label, count(email_id) AS n_emails
FROM (SELECT label AS rule_label, unnest((SELECT list(label) FROM occurring)) AS model_label FROM occurring)
LEFT JOIN scored USING (rule_label, model_label)
GROUP BY ALL"""


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the model's per-label and overall precision, recall and F1, and write them as a text table."""
    pair_counts = checkpoint_dataframe(_read_pairs(spark, data_dir))
    writer = ReportWriter(spark, output_dir or new_run_dir(spark, "report"))
    reporting.write_classification_report(
        writer, pair_counts, "Zero-shot model against the rule labels"
    )
    return evaluation.classification_report(pair_counts)


CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED_SQL},
per_label AS (
    SELECT label, count(*) FILTER (rule_label = label) AS n,
           coalesce(avg((rule_label = label)::INT) FILTER (model_label = label), 0) AS p,
           coalesce(avg((model_label = label)::INT) FILTER (rule_label = label), 0) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM occurring JOIN scored ON label IN (rule_label, model_label)
    GROUP BY label)
SELECT label AS row_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM per_label
UNION ALL
SELECT 'accuracy', NULL, NULL, avg((rule_label = model_label)::INT), count(*) FROM scored HAVING count(*) > 0
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM per_label HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', weighted_avg(p, n), weighted_avg(r, n), weighted_avg(f, n), sum(n)::BIGINT
FROM per_label HAVING count(*) > 0"""


def accuracy_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return model accuracy, the majority-class baseline and ambiguous email counts, and write a text report."""
    flagged = with_signals(read_labelled(spark, data_dir))
    pair_counts = reporting.model_against_rules(
        with_hybrid_labels(flagged, zero_shot_scores(spark, data_dir))
    )
    reporting.write_accuracy_summary(
        ReportWriter(spark, output_dir or new_run_dir(spark, "report")), pair_counts
    )
    return evaluation.accuracy_summary(pair_counts)


ACCURACY_SUMMARY_SQL = f"""
WITH {_SCORED_SQL},
majority AS (SELECT rule_label FROM scored GROUP BY rule_label ORDER BY count(*) DESC, rule_label LIMIT 1),
shares AS (
    SELECT count(*) AS n_emails, count(DISTINCT rule_label) AS n_classes, (FROM majority) AS majority_label,
           100 * avg((rule_label = (FROM majority))::INT) AS majority_pct,
           100 * avg((rule_label = model_label)::INT) AS accuracy_pct
    FROM scored)
SELECT *, accuracy_pct - majority_pct AS gain_points,
       (SELECT count(*) FROM scored JOIN ({LOW_CONFIDENCE_EMAILS_SQL}) USING (email_id)) AS n_low_confidence,
       (SELECT count(*) FROM scored JOIN ({MULTI_SIGNAL_EMAILS_SQL}) USING (email_id)) AS n_multi_signal
FROM shares"""


def class_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's error rate for each rule label with at least one misclassification."""
    return evaluation.class_error_rates(
        _read_pairs(spark, data_dir)
    ).withColumnsRenamed(_LABEL_NAMES)


CLASS_ERROR_RATES_SQL = f"""
WITH {_SCORED_SQL}
SELECT rule_label, count(*) AS n_emails, count(*) FILTER (model_label <> rule_label) AS n_errors,
       100 * n_errors / n_emails AS error_pct
FROM scored GROUP BY rule_label HAVING n_errors > 0"""
