"""Per-email enrichment stages. Each is a projection, so they run in a single pass without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import dates, entities, sentiment, summary, text
from mailsift.operators.frames import require_columns
from mailsift.operators.rules import with_rule_labels

ENRICHED_COLUMNS = (
    "clean_body",
    "model_body",
    "rule_label",
    "rule_confidence",
    "sentiment_label",
    "sentiment_compound",
    "sentiment_positive",
    "sentiment_negative",
    "extracted_role",
    "contact_person",
    "contact_email",
    "dates_mentioned",
    "summary",
)

# Enrichment columns stored in long-lived tables: annotations only, without copies of the body text.
ANNOTATION_COLUMNS = (
    "rule_label",
    "rule_confidence",
    "sentiment_label",
    "sentiment_compound",
    "extracted_role",
    "contact_person",
    "contact_email",
    "dates_mentioned",
    "summary",
)

_OPTIONAL_COLUMNS = ("subject", "company")


def drop_null_bodies(emails: DataFrame) -> DataFrame:
    """Drop emails with a null body, keeping blank ones. Add a missing subject or company column as null."""
    require_columns(emails, "email_body")
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in _OPTIONAL_COLUMNS
        if name not in emails.columns
    }
    return emails.filter(F.col("email_body").isNotNull()).withColumns(missing_columns)


def with_date_only(emails: DataFrame) -> DataFrame:
    """Fill missing `date_only` values from `parsed_datetime`. Return the input unchanged if it has neither column."""
    date_columns = [
        F.col(name).cast("date")
        for name in ("date_only", "parsed_datetime")
        if name in emails.columns
    ]
    return (
        emails.withColumn("date_only", F.coalesce(*date_columns))
        if date_columns
        else emails
    )


def with_clean_body(emails: DataFrame) -> DataFrame:
    """Add `clean_body`."""
    return emails.withColumn("clean_body", text.clean_body(F.col("email_body")))


def with_sentiment(cleaned: DataFrame) -> DataFrame:
    """Add the `sentiment_*` columns, computed from `clean_body`."""
    counts = sentiment.count_sentiment_terms(F.col("clean_body"))
    scores = sentiment.compute_sentiment_scores(*map(F.col, counts))
    return cleaned.withColumns(counts).withColumns(scores).drop(*counts)


def with_entities(emails: DataFrame) -> DataFrame:
    """Add `extracted_role`, `contact_person`, `contact_email`, `dates` and its string form, `dates_mentioned`."""
    body = F.col("email_body")
    entity_columns = {
        "extracted_role": entities.job_role(body),
        "contact_person": entities.contact_person(body),
        "contact_email": entities.contact_email(body),
        "dates": dates.date_mentions(body),
    }
    return emails.withColumns(entity_columns).withColumn(
        "dates_mentioned", F.array_join("dates", "; ")
    )


def enrich(
    emails: DataFrame,
    phrases: DataFrame,
    summary_sentences: int = summary.SUMMARY_SENTENCES,
) -> DataFrame:
    """Add all `ENRICHED_COLUMNS`. Column pruning skips any that are not selected downstream."""
    return with_text_annotations(with_rule_labels(emails, phrases), summary_sentences)


def with_text_annotations(
    emails: DataFrame, summary_sentences: int = summary.SUMMARY_SENTENCES
) -> DataFrame:
    """Add the `ENRICHED_COLUMNS` that do not depend on rule phrases."""
    body = F.col("email_body")
    # Use one projection so both columns share the subexpression that strips markup and links.
    cleaned = emails.withColumns(
        {"clean_body": text.clean_body(body), "model_body": text.model_body(body)}
    )
    annotated = with_entities(with_sentiment(cleaned)).drop("dates")
    return annotated.withColumn(
        "summary", summary.summarize(F.col("clean_body"), summary_sentences)
    )
