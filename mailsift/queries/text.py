"""Queries for text cleaning, tokenization, sentence splitting, summarization and calendar columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import dates, summary, text
from mailsift.operators.enrichment import with_clean_body
from mailsift.queries.sql import (
    NON_SPACE,
    SPACE,
    SPACE_CHARS,
    WORD_CHARS,
    replace_with_space_sql,
    sql_list_literal,
    count_phrases_sql,
    rows_with_body_sql,
)
from mailsift.sources.tables import read_mail, read_table, repartition_small_scan

_MARKUP = ("<[^>]+>", "&[a-zA-Z]+;", f"&#?[{WORD_CHARS}]+;")
_URL = rf"https?://{NON_SPACE}+|www\.{NON_SPACE}+"
_EMAIL_ADDRESS = rf"{NON_SPACE}+@{NON_SPACE}+\.{NON_SPACE}+"
_SYMBOL = f"""[^a-zA-Z0-9{SPACE_CHARS}.,!?;:'"-]"""
_WHITESPACE = f"{SPACE}+"

CLEAN_BODY = f"lower(trim({replace_with_space_sql('email_body', *_MARKUP, _URL, _EMAIL_ADDRESS, _SYMBOL, _WHITESPACE)}, ' '))"
READABLE_BODY = (
    f"trim({replace_with_space_sql('email_body', *_MARKUP, _URL, _WHITESPACE)}, ' ')"
)


def read_cleaned(
    spark: SparkSession, data_dir: str, table_name: str = "emails"
) -> DataFrame:
    """Read emails with a non-null body and add the `clean_body` column."""
    return with_clean_body(read_mail(spark, data_dir, table_name))


def derive_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the export's calendar columns from each email's sent timestamp."""
    columns = dates.build_calendar_columns(F.col("parsed_datetime"))
    return (
        read_table(spark, data_dir, "emails")
        .withColumns(columns)
        .select("email_id", *columns)
    )


DATE_COLUMNS_SQL = """
SELECT email_id, strftime(parsed_datetime, '%-m/%-d/%y, %-I:%M %p') AS date_text,
       parsed_datetime::DATE AS date_only, week(parsed_datetime)::INT AS week,
       month(parsed_datetime)::INT AS month, year(parsed_datetime)::INT AS year,
       (DATE '2025-04-11' - parsed_datetime::DATE)::INT AS days_since
FROM emails"""


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags and entities from web pages."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", text.strip_html(F.col("html")).alias("text"))


STRIPPED_HTML_SQL = (
    f"SELECT page_id, {replace_with_space_sql('html', *_MARKUP)} AS text FROM pages"
)


def remove_urls_and_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs and email addresses from each body and collapse whitespace to single spaces."""
    redacted = text.remove_email_addresses(
        text.remove_urls(F.col("email_body")), raw=F.col("email_body")
    )
    return read_mail(spark, data_dir).select(
        "email_id", text.normalize_whitespace(redacted).alias("text")
    )


REDACTED_BODIES_SQL = f"""
SELECT email_id, trim({replace_with_space_sql('email_body', _URL, _EMAIL_ADDRESS, _WHITESPACE)}, ' ') AS text
FROM emails WHERE email_body IS NOT NULL"""


def clean_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase plain text used for sentiment analysis, summarization and feature extraction."""
    return read_cleaned(spark, data_dir).select("email_id", "clean_body")


def clean_bodies_sql(table: str) -> str:
    """Build SQL that selects cleaned bodies from the given email table."""
    return (
        f"SELECT email_id, {CLEAN_BODY} AS clean_body FROM {rows_with_body_sql(table)}"
    )


CLEAN_BODIES_SQL = clean_bodies_sql("emails")


def prepare_model_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lightly clean each body and truncate it to fit the language model's input limit."""
    return read_mail(spark, data_dir).select(
        "email_id", text.model_body(F.col("email_body")).alias("model_body")
    )


MODEL_BODIES_SQL = f"SELECT email_id, left({READABLE_BODY}, 2000) AS model_body FROM {rows_with_body_sql('emails')}"


def tokenize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word tokens and token count for each cleaned body."""
    tokens = text.word_tokens(F.col("clean_body")).alias("tokens")
    return (
        read_cleaned(spark, data_dir)
        .select("email_id", tokens)
        .withColumn("n_tokens", F.size("tokens"))
    )


TOKENS_SQL = f"""
SELECT email_id,
       list_filter(regexp_extract_all(clean_body, '[a-z0-9]+'), lambda run: regexp_full_match(run, '[a-z]{{2,}}'))
           AS tokens,
       len(tokens)::INT AS n_tokens
FROM ({CLEAN_BODIES_SQL})"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each email's tokens and count how many were removed."""
    return (
        tokenize_emails(spark, data_dir)
        .withColumn("content_tokens", text.remove_stopwords(F.col("tokens")))
        .select(
            "email_id",
            "content_tokens",
            (F.col("n_tokens") - F.size("content_tokens")).alias("n_removed"),
        )
    )


CONTENT_TOKENS_SQL = f"""
SELECT email_id, list_filter(tokens, lambda word: word NOT IN {sql_list_literal(text.STOP_WORDS)}) AS content_tokens,
       (n_tokens - len(content_tokens))::INT AS n_removed
FROM ({TOKENS_SQL})"""


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned body into one row per sentence, with its zero-based position."""
    sentences = summary.sentences(F.col("clean_body"))
    return read_cleaned(spark, data_dir).select(
        "email_id", F.posexplode(sentences).alias("pos", "sentence")
    )


SENTENCES_SQL = rf"""
SELECT email_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS sentence
FROM (SELECT email_id, list_filter(string_split(regexp_replace(clean_body, '([.!?]) ', '\1|', 'g'), '|'),
                                   lambda piece: length(piece) > 15) AS pieces
      FROM ({CLEAN_BODIES_SQL}))"""


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sentence for extractive summarization."""
    scores = summary.sentence_scores(summary.sentences(F.col("clean_body")))
    return read_cleaned(spark, data_dir).select(
        "email_id", F.posexplode(scores).alias("pos", "score")
    )


_KEYWORD_POINTS = " + ".join(
    f"{points} * {count_phrases_sql('sentence', keywords)}"
    for points, keywords in summary.KEYWORDS_BY_POINTS.items()
)
SENTENCE_SCORES_SQL = f"""
SELECT email_id, pos,
       ({_KEYWORD_POINTS}
        + CASE WHEN pos <= 1 THEN 2 WHEN pos = max(pos) OVER (PARTITION BY email_id) THEN 1 ELSE 0 END
        + CASE WHEN n_words BETWEEN 8 AND 30 THEN 1 WHEN n_words < 5 THEN -2 ELSE 0 END)::DOUBLE AS score
FROM (SELECT *, len(string_split(sentence, ' ')) AS n_words FROM ({SENTENCES_SQL}))"""


def summarize_emails(
    spark: SparkSession, data_dir: str, max_sentences: int = summary.SUMMARY_SENTENCES
) -> DataFrame:
    """Summarize each email with its highest-scoring sentences, in their original order."""
    summary_col = summary.summarize(F.col("clean_body"), max_sentences)
    return read_cleaned(spark, data_dir).select(
        "email_id", summary_col.alias("summary")
    )


SUMMARIES_SQL = f"""
WITH chosen AS (
    SELECT * FROM ({SENTENCES_SQL}) JOIN ({SENTENCE_SCORES_SQL}) USING (email_id, pos)
    QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY score DESC, pos) <= 2),
joined AS (SELECT email_id, string_agg(sentence, ' ' ORDER BY pos) AS best FROM chosen GROUP BY email_id)
SELECT email_id, CASE WHEN length(clean_body) < 30 THEN clean_body ELSE coalesce(best, '') END AS summary
FROM ({CLEAN_BODIES_SQL}) LEFT JOIN joined USING (email_id)"""
