"""Mailbox summary reports by hybrid label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.labels import LABELS
from mailsift.operators import reports
from mailsift.operators.enrichment import enrich, with_clean_body, with_sentiment
from mailsift.operators.frames import collect_bounded
from mailsift.operators.hybrid import with_hybrid_labels
from mailsift.queries.rules import read_labelled
from mailsift.queries.sentiment import SENTIMENT_SCORES_SQL
from mailsift.queries.text import SUMMARIES_SQL
from mailsift.queries.zero_shot import HYBRID_LABELS_SQL, read_hybrid, zero_shot_scores
from mailsift.sources.tables import read_mail, read_phrases, read_table

_LABELLED_SENTIMENT_SQL = f"""
SELECT email_id, final_label, sentiment_compound::DECIMAL(9, 4) AS compound
FROM ({HYBRID_LABELS_SQL}) JOIN ({SENTIMENT_SCORES_SQL}) USING (email_id)"""


def _read_labelled_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read emails with sentiment scores and hybrid labels.

    Sentiment is scored before the join to avoid shuffling email bodies.
    """
    sentiment_df = with_sentiment(with_clean_body(read_labelled(spark, data_dir)))
    return with_hybrid_labels(sentiment_df, zero_shot_scores(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's column and row counts, including the number of rows dropped for a null body."""
    return reports.load_counts(read_table(spark, data_dir, "emails"))


LOAD_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (DESCRIBE emails))::INT AS n_columns, count(*) AS n_read,
       count(*) FILTER (email_body IS NULL) AS n_dropped, count(email_body) AS n_kept
FROM emails"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of emails per label, for both rule labels and final hybrid labels."""
    return reports.label_distribution(read_hybrid(spark, data_dir))


LABEL_DISTRIBUTION_SQL = f"""
WITH hybrid AS ({HYBRID_LABELS_SQL})
SELECT label, coalesce(by_rules.n, 0) AS n_rule, 100 * n_rule / (SELECT count(*) FROM hybrid) AS pct_rule,
       coalesce(at_last.n, 0) AS n_final, 100 * n_final / (SELECT count(*) FROM hybrid) AS pct_final
FROM (SELECT rule_label AS label, count(*) AS n FROM hybrid GROUP BY ALL) AS by_rules
FULL JOIN (SELECT final_label AS label, count(*) AS n FROM hybrid GROUP BY ALL) AS at_last USING (label)"""


def mean_sentiment_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean compound sentiment score for each label."""
    return reports.tone_by_label(_read_labelled_sentiment(spark, data_dir))


MEAN_SENTIMENT_BY_LABEL_SQL = f"""
SELECT final_label, count(*) AS n_emails, avg(compound) AS mean_compound,
       CASE WHEN sum(compound) < -0.1 * n_emails THEN 'negative' WHEN sum(compound) > 0.1 * n_emails THEN 'positive'
            ELSE 'neutral' END AS tone
FROM ({_LABELLED_SENTIMENT_SQL})
GROUP BY final_label"""


def company_label_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails per company, pivoted by label."""
    return reports.company_pivot(read_hybrid(spark, data_dir))


COMPANY_LABEL_PIVOT_SQL = f"""
SELECT company, {', '.join(f"count(*) FILTER (final_label = '{label}') AS {label}" for label in LABELS)},
       count(*) AS n_emails
FROM ({HYBRID_LABELS_SQL}) JOIN emails USING (email_id)
WHERE company <> ''
GROUP BY company"""


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 companies by email count, with a breakdown by label."""
    return reports.top_companies(read_hybrid(spark, data_dir))


TOP_COMPANIES_SQL = f"""
SELECT row_number() OVER (ORDER BY n_emails DESC, company)::INT AS company_rank, *
FROM ({COMPANY_LABEL_PIVOT_SQL})
QUALIFY company_rank <= 15"""


def first_email_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first email in the export for each label as a sample.

    The few matching IDs are collected first so that the filter is pushed down to the scan and only
    those emails are cleaned and summarized.
    """
    enriched = enrich(read_mail(spark, data_dir), read_phrases(spark, data_dir))
    classified = with_hybrid_labels(enriched, zero_shot_scores(spark, data_dir))
    min_id_rows = collect_bounded(
        classified.groupBy("final_label").agg(F.min("email_id")), len(LABELS), "labels"
    )
    return reports.label_samples(
        classified.filter(
            F.col("email_id").isin([email_id for _, email_id in min_id_rows])
        )
    )


FIRST_EMAIL_PER_LABEL_SQL = f"""
SELECT final_label, email_id, company, left(subject, 70) AS subject, sentiment_label, left(summary, 100) AS summary
FROM (SELECT final_label, min(email_id) AS email_id FROM ({HYBRID_LABELS_SQL}) GROUP BY ALL)
JOIN emails USING (email_id)
JOIN ({SENTIMENT_SCORES_SQL}) USING (email_id)
JOIN ({SUMMARIES_SQL}) USING (email_id)"""


def weekly_label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly email count, percentage and mean sentiment for each label."""
    return reports.weekly_trend(_read_labelled_sentiment(spark, data_dir))


WEEKLY_LABEL_TREND_SQL = f"""
SELECT week_start, final_label, count(*) AS n_emails,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS week_pct, avg(compound) AS mean_compound
FROM ({_LABELLED_SENTIMENT_SQL})
JOIN (SELECT email_id, date_trunc('week', parsed_datetime)::DATE AS week_start FROM emails) USING (email_id)
WHERE week_start IS NOT NULL
GROUP BY week_start, final_label"""
