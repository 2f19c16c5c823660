"""Job application reports built from emails: status, funnel, deadlines and contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.dates import next_mentioned_date
from mailsift.functions.entities import contact_email, contact_person, job_role
from mailsift.operators.frames import filter_without_pushdown
from mailsift.operators.rules import with_rule_labels

APPLICATION_KEY = ("company", "extracted_role")
ACTIONABLE_LABELS = ("interview", "action_required")
DECISION_LABELS = ("acceptance", "rejection")


def application_status(emails: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per company and role, with the label of the latest email as its `status`.

    All aggregates support partial aggregation, so skewed companies are reduced before the shuffle,
    arrival order does not matter, and the function also works on streaming DataFrames.
    """
    return _aggregate_by_application(emails, phrases)


def build_funnel(emails: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count each company's applications that reached an interview, offer or rejection, or are still open.

    Wait time is the calendar days from an application's first email to its first decision, or null if it
    starts with a decision. The exact median stores only a count per distinct wait time, regardless of company size.
    """
    status = F.col("status")
    decided_at = F.col("decided_at")
    first_decision = F.min(
        F.when(F.col("rule_label").isin(*DECISION_LABELS), F.col("parsed_datetime"))
    )
    wait_days = F.when(
        decided_at > F.col("first_at"),
        F.datediff(decided_at.cast("date"), F.col("first_at").cast("date")),
    )
    return (
        _aggregate_by_application(emails, phrases, first_decision.alias("decided_at"))
        .groupBy("company")
        .agg(
            F.count("*").alias("n_applications"),
            F.count_if("had_interview").alias("n_interviewed"),
            F.count_if(status == "acceptance").alias("n_offers"),
            F.count_if(status == "rejection").alias("n_rejected"),
            F.count_if(~status.isin(*DECISION_LABELS)).alias("n_open"),
            F.count(wait_days).alias("n_timed"),
            F.median(wait_days).alias("median_wait_days"),
        )
    )


def _aggregate_by_application(
    emails: DataFrame, phrases: DataFrame, *extra_aggs: Column
) -> DataFrame:
    valid_emails = emails.filter(
        (F.col("company") != "") & F.col("parsed_datetime").isNotNull()
    )
    with_roles = valid_emails.withColumn(
        "extracted_role", job_role(F.col("email_body"))
    )
    labelled = with_rule_labels(
        filter_without_pushdown(with_roles, F.col("extracted_role").isNotNull()),
        phrases,
    )
    return (
        filter_without_pushdown(labelled, F.col("rule_label") != "unrelated")
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.count("*").alias("n_emails"),
            F.min("parsed_datetime").alias("first_at"),
            F.max("parsed_datetime").alias("last_at"),
            F.max_by("rule_label", F.struct("parsed_datetime", "email_id")).alias(
                "status"
            ),
            F.bool_or(F.col("rule_label") == "interview").alias("had_interview"),
            *extra_aggs,
        )
    )


def extract_deadlines(labelled: DataFrame) -> DataFrame:
    """Return interview and action-required emails, with the next date they mention as `due_date`."""
    sent_date = F.col("parsed_datetime").cast("date")
    return (
        filter_without_pushdown(labelled, F.col("rule_label").isin(*ACTIONABLE_LABELS))
        .withColumn("due_date", next_mentioned_date(F.col("email_body"), sent_date))
        .withColumn("days_left", F.datediff("due_date", sent_date))
    )


def build_contact_directory(emails: DataFrame) -> DataFrame:
    """Return one row per company and contact address, with its most frequently mentioned contact person."""
    body = F.col("email_body")
    address = F.rtrim(F.lower(contact_email(body)), F.lit("."))
    with_address = emails.filter(F.col("company") != "").withColumn("address", address)
    per_person = (
        filter_without_pushdown(with_address, F.col("address").isNotNull())
        .withColumn("person", contact_person(body))
        .groupBy("company", "address", "person")
        .agg(
            F.count("*").alias("n_emails"), F.max("parsed_datetime").alias("last_seen")
        )
    )
    person_sort_key = F.when(
        F.col("person").isNotNull(), F.struct(-F.col("n_emails"), "person")
    )
    return per_person.groupBy("company", "address").agg(
        F.sum("n_emails").alias("n_emails"),
        F.max("last_seen").alias("last_seen"),
        F.min_by("person", person_sort_key).alias("contact_person"),
    )
