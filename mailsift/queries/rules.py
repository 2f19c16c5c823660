"""Queries for phrase matches, rule scores and rule labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.rules import JOB_WORDS, SIGNAL_PHRASES, SUBJECT_HINTS
from mailsift.labels import LABELS
from mailsift.operators import rules
from mailsift.operators.frames import filter_without_pushdown
from mailsift.queries.sql import LABEL_LIST, count_phrases_sql, rows_with_body_sql
from mailsift.sources.tables import read_mail, read_phrases


def read_labelled(
    spark: SparkSession, data_dir: str, table_name: str = "emails"
) -> DataFrame:
    """Read the emails that have a body and add `rule_label` and `rule_confidence`."""
    return rules.with_rule_labels(
        read_mail(spark, data_dir, table_name), read_phrases(spark, data_dir)
    )


def phrase_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching phrases in each email by label and tier."""
    return rules.hits_per_list(
        read_mail(spark, data_dir), read_phrases(spark, data_dir)
    )


PHRASE_MATCH_COUNTS_SQL = f"""
SELECT email_id, label, tier, count(*)::INT AS n_phrases
FROM {rows_with_body_sql('emails')} JOIN rule_phrases ON contains(text, phrase)
GROUP BY ALL"""


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each email's score per label from matched phrase weights plus subject hint bonuses."""
    scored = rules.with_rule_scores(
        read_mail(spark, data_dir), read_phrases(spark, data_dir)
    )
    return scored.select(
        "email_id",
        *(F.col("rule_scores")[idx].alias(label) for idx, label in enumerate(LABELS)),
    )


def _scored_sql(table: str) -> str:
    subject = "lower(coalesce(subject, ''))"
    hint_flags = {
        label: f"({count_phrases_sql(subject, hints)} > 0)::INT"
        for label, (hints, _) in SUBJECT_HINTS.items()
    }
    weight_sums = ", ".join(
        f"coalesce(sum(weight) FILTER (label = '{label}'), 0) AS {label}"
        for label in LABELS
    )
    return f"""
    SELECT * REPLACE (
        rejection + 2 * (rejection > 0)::INT * {hint_flags['rejection']} AS rejection,
        interview + 3 * {hint_flags['interview']} AS interview,
        action_required + 3 * {hint_flags['action_required']} AS action_required,
        unrelated + 2 * ({count_phrases_sql('text', JOB_WORDS)} = 0)::INT AS unrelated)
    FROM {rows_with_body_sql(table)}
    JOIN (SELECT text, {weight_sums}
          FROM (SELECT DISTINCT text FROM {rows_with_body_sql(table)}) LEFT JOIN rule_phrases ON contains(text, phrase)
          GROUP BY text) USING (text)"""


RULE_SCORES_SQL = f"SELECT email_id, {', '.join(LABELS)} FROM ({_scored_sql('emails')})"


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's rule label and confidence. These are the training labels for real emails."""
    return read_labelled(spark, data_dir).select(
        "email_id", "rule_label", "rule_confidence"
    )


def labelled_sql(table: str) -> str:
    """Build a subquery that adds scores, margin, rule_label and rule_confidence to the rows of `table` with a body."""
    return f"""(
    SELECT *, CASE WHEN top = 0 THEN 'in_process' ELSE {LABEL_LIST}[list_position(scores, top)] END AS rule_label,
           CASE WHEN top = 0 THEN 0.30 WHEN margin >= 5 THEN 0.95 WHEN margin >= 3 THEN 0.85
                WHEN margin >= 1.5 THEN 0.70 ELSE 0.55 END::DOUBLE AS rule_confidence
    FROM (SELECT *, [{', '.join(LABELS)}] AS scores, list_max(scores) AS top, top - list_sort(scores)[-2] AS margin
          FROM ({_scored_sql(table)})))"""


RULE_LABELS_SQL = (
    f"SELECT email_id, rule_label, rule_confidence FROM {labelled_sql('emails')}"
)


def low_confidence_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails with a low-confidence rule label, along with the runner-up label, for manual review."""
    low_confidence_df = rules.doubtful_labels(
        read_mail(spark, data_dir), read_phrases(spark, data_dir)
    )
    return low_confidence_df.select(
        "email_id", "rule_label", "rule_confidence", "runner_up", "margin"
    )


LOW_CONFIDENCE_EMAILS_SQL = f"""
SELECT email_id, rule_label, rule_confidence, CASE WHEN score <> 0 THEN other END AS runner_up, margin
FROM (SELECT *, unnest(scores) AS score, unnest({LABEL_LIST}) AS other, generate_subscripts(scores, 1) AS place
      FROM {labelled_sql('emails')} WHERE rule_confidence < 0.6)
WHERE other <> rule_label
QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY score DESC, place) = 1"""


def multi_signal_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails that match signal phrases from more than one category."""
    flagged = rules.with_signals(read_mail(spark, data_dir)).select(
        "email_id", *SIGNAL_PHRASES, "n_signals"
    )
    return filter_without_pushdown(flagged, F.col("n_signals") > 1)


_SIGNAL_FLAGS_SQL = ", ".join(
    f"{count_phrases_sql('text', phrases)} > 0 AS {flag}"
    for flag, phrases in SIGNAL_PHRASES.items()
)
MULTI_SIGNAL_EMAILS_SQL = f"""
SELECT email_id, {_SIGNAL_FLAGS_SQL}, {' + '.join(f"{flag}::INT" for flag in SIGNAL_PHRASES)} AS n_signals
FROM {rows_with_body_sql('emails')}
WHERE n_signals >= 2"""


def rule_phrase_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule phrase's match count on real emails and its precision on synthetic emails."""
    real_emails = read_mail(spark, data_dir)
    synthetic_emails = read_mail(spark, data_dir, "synthetic_emails")
    return rules.phrase_quality(
        real_emails, synthetic_emails, read_phrases(spark, data_dir)
    )


RULE_PHRASE_QUALITY_SQL = f"""
SELECT *, n_correct / nullif(n_synthetic, 0) AS hit_precision
FROM (SELECT phrase_id, label, phrase,
             (SELECT count(*) FROM {rows_with_body_sql('emails')} WHERE contains(text, phrase)) AS n_real,
             (SELECT count(*) FROM {rows_with_body_sql('synthetic_emails')} WHERE contains(text, phrase)) AS n_synthetic,
             (SELECT count(*) FROM {rows_with_body_sql('synthetic_emails')}
              WHERE contains(text, phrase) AND true_label = label) AS n_correct
      FROM rule_phrases)"""
