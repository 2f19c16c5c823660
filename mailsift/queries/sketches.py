"""Approximate mailbox statistics with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators import sketches
from mailsift.operators.enrichment import with_clean_body
from mailsift.queries.rules import read_labelled
from mailsift.queries.text import read_cleaned


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter terms (at least 0.01% of all occurrences) without counting rare terms."""
    return sketches.frequent_terms(read_cleaned(spark, data_dir))


def approx_distinct_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms, senders and companies per rule label and overall."""
    return sketches.distinct_counts(
        with_clean_body(read_labelled(spark, data_dir)), "rule_label"
    )


def approx_body_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate body length quantiles per rule label, to assess truncation at the language model's input limit."""
    return sketches.body_length_quantiles(read_labelled(spark, data_dir), "rule_label")
