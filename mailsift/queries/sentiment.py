"""Queries for per-email sentiment and mailbox-wide sentiment statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import sentiment
from mailsift.operators import reports
from mailsift.operators.enrichment import with_sentiment
from mailsift.queries.sql import count_phrases_sql
from mailsift.queries.text import CLEAN_BODIES_SQL, clean_bodies


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive, negative and neutral lexicon terms in each email."""
    return (
        clean_bodies(spark, data_dir)
        .withColumns(sentiment.count_sentiment_terms(F.col("clean_body")))
        .drop("clean_body")
    )


def _count_sql(terms: tuple[str, ...]) -> str:
    emphatic_terms = [term for term in sentiment.EMPHATIC_TERMS if term in terms]
    return f"({count_phrases_sql('clean_body', terms)} + {count_phrases_sql('clean_body', emphatic_terms)})::INT"


SENTIMENT_COUNTS_SQL = f"""
SELECT email_id, {_count_sql(sentiment.POSITIVE_TERMS)} AS n_positive, {_count_sql(sentiment.NEGATIVE_TERMS)} AS n_negative,
       {count_phrases_sql('clean_body', sentiment.NEUTRAL_TERMS)}::INT AS n_neutral
FROM ({CLEAN_BODIES_SQL})"""


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each email's sentiment proportions, compound score and sentiment label."""
    return with_sentiment(clean_bodies(spark, data_dir)).drop("clean_body")


SENTIMENT_SCORES_SQL = f"""
SELECT email_id, round_even(n_positive / total, 4) AS sentiment_positive,
       round_even(n_negative / total, 4) AS sentiment_negative, round_even(n_neutral / total, 4) AS sentiment_neutral,
       round_even(compound, 4) AS sentiment_compound,
       CASE WHEN compound > 0.15 THEN 'positive' WHEN compound < -0.15 THEN 'negative' ELSE 'neutral' END
           AS sentiment_label
FROM (SELECT *, greatest(n_positive + n_negative + n_neutral, 1) AS total,
             (n_positive - n_negative) / greatest(n_positive + n_negative, 1) AS compound
      FROM ({SENTIMENT_COUNTS_SQL}))"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of emails per sentiment label."""
    return reports.distribution(sentiment_scores(spark, data_dir), "sentiment_label")


SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT sentiment_label, count(*) AS n_emails, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM ({SENTIMENT_SCORES_SQL})
GROUP BY sentiment_label"""


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of compound scores with 30 equal-width bins."""
    return reports.sentiment_histogram(sentiment_scores(spark, data_dir))


SENTIMENT_HISTOGRAM_SQL = f"""
WITH scores AS (SELECT sentiment_compound::DECIMAL(9, 4) AS x FROM ({SENTIMENT_SCORES_SQL})),
bins AS (
    SELECT unnest(range(30))::INT AS bin, low, high - low AS width
    FROM (SELECT min(x) - 0.5 * (min(x) = max(x))::INT AS low, max(x) + 0.5 * (min(x) = max(x))::INT AS high
          FROM scores HAVING count(*) > 0))
SELECT bin, round(low + width * bin / 30, 6) AS bin_low, round(low + width * (bin + 1) / 30, 6) AS bin_high,
       count(x) AS n_emails
FROM bins LEFT JOIN scores ON 30 * (x - low) >= width * bin AND (30 * (x - low) < width * (bin + 1) OR bin = 29)
GROUP BY ALL"""
