"""Entity extraction queries (roles, contacts, addresses, dates) and the job application views built on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.dates import MONTHS
from mailsift.functions.entities import (
    NO_REPLY_MARKERS,
    contact_email,
    contact_person,
    job_role,
)
from mailsift.operators import applications, reports
from mailsift.operators.enrichment import with_entities
from mailsift.queries.rules import labelled_sql, read_labelled
from mailsift.queries.sql import (
    SPACE,
    WORD_CHARS,
    count_phrases_sql,
    quoted,
    rows_with_body_sql,
)
from mailsift.sources.tables import read_mail, read_phrases

_WHITESPACE_PATTERN = f"{SPACE}+"


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_entities(read_mail(spark, data_dir))


def _first_groups_sql(*patterns: str) -> str:
    groups = ", ".join(
        f"regexp_extract(email_body, {quoted(pattern)}, 1)" for pattern in patterns
    )
    return f"[{groups}]"


def extract_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job title from each email."""
    return read_mail(spark, data_dir).select(
        "email_id", job_role(F.col("email_body")).alias("extracted_role")
    )


_TITLE_PATTERN = rf"(.{{5,80}}?){_WHITESPACE_PATTERN}"
_TITLE_CANDIDATES_SQL = _first_groups_sql(
    f"(?i)(?:applied|applying|application){_WHITESPACE_PATTERN}(?:for|to){_WHITESPACE_PATTERN}(?:the{_WHITESPACE_PATTERN})?{_TITLE_PATTERN}"
    "(?:position|role|opening|job|opportunity)",
    f"(?i)interest in (?:the{_WHITESPACE_PATTERN})?{_TITLE_PATTERN}(?:position|role|opening)",
    f"(?i)for the {_TITLE_PATTERN}(?:position|role){_WHITESPACE_PATTERN}at",
)
ROLES_SQL = f"""
SELECT email_id,
       list_filter([trim(regexp_replace(title, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '.,;:''"') FOR title IN {_TITLE_CANDIDATES_SQL}],
                   lambda title: length(title) BETWEEN 4 AND 79)[1] AS extracted_role
FROM {rows_with_body_sql('emails')}"""


def extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date strings from each email, as both an array and a delimited string."""
    return _read_entities(spark, data_dir).select(
        "email_id", "dates", "dates_mentioned"
    )


def _number_pattern(quantifier: str) -> str:
    return rf"\x01\p{{Nd}}{{{quantifier}}}\x02"


# DuckDB's \b is ASCII-only, so word boundaries are first marked with the control characters \x01 and \x02.
_MONTH_PATTERN = rf"\x01(?i:(?:{'|'.join(MONTHS)})[a-z]*)\x02\.?"
_DATE_PATTERNS = (
    f"{_number_pattern('1,2')}[/-]{_number_pattern('1,2')}[/-]{_number_pattern('2,4')}",
    f"{_MONTH_PATTERN}{_WHITESPACE_PATTERN}{_number_pattern('1,2')},?{_WHITESPACE_PATTERN}{_number_pattern('4')}",
    f"{_number_pattern('1,2')}{_WHITESPACE_PATTERN}{_MONTH_PATTERN}{_WHITESPACE_PATTERN}{_number_pattern('4')}",
    f"{_number_pattern('4')}-{_number_pattern('2')}-{_number_pattern('2')}",
)
DATES_SQL = rf"""
SELECT email_id, dates, coalesce(list_aggregate(dates, 'string_agg', '; '), '') AS dates_mentioned
FROM (SELECT email_id, regexp_replace(email_body, '[{WORD_CHARS}]+', chr(1) || '\0' || chr(2), 'g') AS wrapped,
             {' || '.join(f"regexp_extract_all(wrapped, '{pattern}')" for pattern in _DATE_PATTERNS)} AS found,
             [regexp_replace(mention, '[\x01\x02]', '', 'g') FOR mention IN found] AS dates
      FROM {rows_with_body_sql('emails')})"""


def extract_contact_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the recruiter or contact name from each email."""
    return read_mail(spark, data_dir).select(
        "email_id", contact_person(F.col("email_body")).alias("contact_person")
    )


_NAME_PATTERN = f"([A-Z][a-z]+{_WHITESPACE_PATTERN}[A-Z][a-z]+)"
_NAME_CANDIDATES_SQL = _first_groups_sql(
    f"(?:recruiter|hiring manager|contact){SPACE}*(?:is|:){SPACE}*{_NAME_PATTERN}",
    f"(?:reach out to|contact){_WHITESPACE_PATTERN}{_NAME_PATTERN}",
    rf"(?:sincerely|regards|best|cheers),?{SPACE}*\n{SPACE}*{_NAME_PATTERN}",
)
CONTACT_PERSONS_SQL = f"""
SELECT email_id, list_filter({_NAME_CANDIDATES_SQL}, lambda person: length(person) BETWEEN 1 AND 39)[1] AS contact_person
FROM {rows_with_body_sql('emails')}"""


def extract_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a contact address from each email body, using a no-reply address only as a fallback."""
    return read_mail(spark, data_dir).select(
        "email_id", contact_email(F.col("email_body")).alias("contact_email")
    )


CONTACT_EMAILS_SQL = rf"""
SELECT email_id,
       coalesce(list_filter(found, lambda address: {count_phrases_sql('lower(address)', NO_REPLY_MARKERS)} = 0)[1], found[1])
           AS contact_email
FROM (SELECT email_id, regexp_extract_all(email_body, '[{WORD_CHARS}.+-]+@[{WORD_CHARS}-]+\.[{WORD_CHARS}.]+') AS found
      FROM {rows_with_body_sql('emails')})"""


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per email with its company, role, contact details and dates."""
    return _read_entities(spark, data_dir).select(
        "email_id",
        F.nullif("company", F.lit("")).alias("company"),
        F.col("extracted_role").alias("job_role"),
        "contact_person",
        "contact_email",
        "dates",
    )


ENTITIES_SQL = f"""
SELECT email_id, nullif(company, '') AS company, extracted_role AS job_role, contact_person, contact_email, dates
FROM emails
JOIN ({ROLES_SQL}) USING (email_id)
JOIN ({CONTACT_PERSONS_SQL}) USING (email_id)
JOIN ({CONTACT_EMAILS_SQL}) USING (email_id)
JOIN ({DATES_SQL}) USING (email_id)"""


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails with each type of extracted entity: role, contact, address and date."""
    return reports.entity_coverage(_read_entities(spark, data_dir))


ENTITY_COVERAGE_SQL = f"""
SELECT count(*) AS n_emails, count(job_role) AS n_roles, count(contact_person) AS n_persons,
       count(contact_email) AS n_addresses, count(dates[1]) AS n_dated
FROM ({ENTITIES_SQL})"""


def company_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's contact addresses and the associated contact names."""
    return applications.build_contact_directory(read_mail(spark, data_dir))


CONTACT_DIRECTORY_SQL = f"""
WITH contacts AS (
    SELECT found.company, rtrim(lower(contact_email), '.') AS address, contact_person, parsed_datetime
    FROM ({ENTITIES_SQL}) AS found JOIN emails USING (email_id)
    WHERE found.company IS NOT NULL AND contact_email IS NOT NULL)
SELECT company, address, count(*) AS n_emails, max(parsed_datetime) AS last_seen,
       first(contact_person ORDER BY n_mentions DESC, contact_person) AS contact_person
FROM (SELECT *, count(contact_person) OVER (PARTITION BY company, address, contact_person) AS n_mentions FROM contacts)
GROUP BY company, address"""


def application_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each application, grouping emails by company and role."""
    return applications.application_status(
        read_mail(spark, data_dir), read_phrases(spark, data_dir)
    )


APPLICATION_STATUS_SQL = f"""
SELECT company, extracted_role, count(*) AS n_emails, min(parsed_datetime) AS first_at, max(parsed_datetime) AS last_at,
       last(rule_label ORDER BY parsed_datetime, email_id) AS status, bool_or(rule_label = 'interview') AS had_interview
FROM {labelled_sql('emails')} JOIN ({ROLES_SQL}) USING (email_id)
WHERE parsed_datetime IS NOT NULL AND company <> '' AND extracted_role IS NOT NULL AND rule_label <> 'unrelated'
GROUP BY company, extracted_role"""


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications with an interview, offer or rejection per company, with the median days to a decision."""
    return applications.build_funnel(
        read_mail(spark, data_dir), read_phrases(spark, data_dir)
    )


APPLICATION_FUNNEL_SQL = f"""
WITH decisions AS (
    SELECT company, extracted_role, min(parsed_datetime) AS decided_at
    FROM {labelled_sql('emails')} JOIN ({ROLES_SQL}) USING (email_id)
    WHERE rule_label IN ('acceptance', 'rejection') GROUP BY ALL)
SELECT company, count(*) AS n_applications, count(*) FILTER (had_interview) AS n_interviewed,
       count(*) FILTER (status = 'acceptance') AS n_offers, count(*) FILTER (status = 'rejection') AS n_rejected,
       n_applications - n_offers - n_rejected AS n_open, count(wait) AS n_timed, median(wait) AS median_wait_days
FROM (SELECT *, nullif(decided_at, first_at)::DATE - first_at::DATE AS wait
      FROM ({APPLICATION_STATUS_SQL}) LEFT JOIN decisions USING (company, extracted_role))
GROUP BY company"""


def action_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interview and action-required emails with the earliest date mentioned on or after the sent date."""
    deadlines = applications.extract_deadlines(read_labelled(spark, data_dir))
    return deadlines.select("email_id", "rule_label", "due_date", "days_left")


ACTION_DEADLINES_SQL = rf"""
WITH mentions AS (
    SELECT email_id, regexp_extract_all(mention, '[0-9]+') AS n, regexp_extract(mention, '[A-Za-z]{{3}}') AS month
    FROM (SELECT email_id, unnest(dates) AS mention FROM ({DATES_SQL}))
    WHERE regexp_full_match(mention, '([[:ascii:]]|{SPACE})*')),
days AS (
    SELECT email_id,
           CASE WHEN month <> '' THEN try_strptime(concat_ws(' ', n[2], month, n[1]), '%Y %b %d')
                WHEN length(n[1]) = 4 THEN try_strptime(concat_ws(' ', n[1], n[2], n[3]), '%Y %m %d')
                WHEN length(n[3]) <> 3 THEN try_strptime(concat_ws(' ', lpad(n[3], 4, '20'), n[1], n[2]), '%Y %m %d')
           END::DATE AS day
    FROM mentions)
SELECT email_id, rule_label, min(day) FILTER (day >= sent_on) AS due_date, (due_date - sent_on)::INT AS days_left
FROM (SELECT *, parsed_datetime::DATE AS sent_on FROM {labelled_sql('emails')}) LEFT JOIN days USING (email_id)
WHERE rule_label IN ('interview', 'action_required')
GROUP BY email_id, rule_label, sent_on"""
