"""Queries for term frequencies, TF-IDF features and per-label vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.terms import term_frequencies, terms
from mailsift.operators import tfidf
from mailsift.operators.enrichment import with_clean_body
from mailsift.operators.tfidf import Vocabulary
from mailsift.queries.rules import RULE_LABELS_SQL, read_labelled
from mailsift.queries.text import clean_bodies_sql, read_cleaned
from mailsift.sources.tables import write_table
from mailsift.sources.workspace import new_run_dir


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram and bigram frequencies for each email."""
    return read_cleaned(spark, data_dir).select(
        "email_id", F.inline(term_frequencies(terms(F.col("clean_body"))))
    )


def _term_counts_sql(table: str) -> str:
    return f"""
    WITH tokens AS (
        SELECT email_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(clean_body, '[a-z0-9]{{2,}}') AS words FROM ({clean_bodies_sql(table)})))
    SELECT email_id, term, count(*) AS tf
    FROM (SELECT email_id, word AS term FROM tokens
          UNION ALL
          SELECT email_id, word || ' ' || lead(word) OVER (PARTITION BY email_id ORDER BY place) FROM tokens)
    WHERE term IS NOT NULL
    GROUP BY ALL"""


TERM_COUNTS_SQL = _term_counts_sql("emails")


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vocabulary of up to 8,000 terms with their inverse document frequencies."""
    return tfidf.build_vocabulary_table(read_cleaned(spark, data_dir))


def _vocabulary_sql(table: str) -> str:
    n_documents = f"(SELECT count(email_body) FROM {table})"
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx, doc_freq, corpus_count,
           ln((1 + {n_documents}) / (1 + doc_freq)) + 1 AS idf
    FROM (SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS corpus_count FROM ({_term_counts_sql(table)})
          GROUP BY term HAVING doc_freq BETWEEN 2 AND 0.95 * {n_documents}
          ORDER BY corpus_count DESC, term LIMIT 8000)"""


VOCABULARY_SQL = _vocabulary_sql("emails")
SYNTHETIC_VOCABULARY_SQL = _vocabulary_sql("synthetic_emails")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights, with one row per email and term."""
    documents = read_cleaned(spark, data_dir)
    return tfidf.term_weights(documents, Vocabulary.fit(documents))


def weights_sql(table: str, vocabulary_sql: str) -> str:
    """Build SQL that computes TF-IDF weights for an email table using the given vocabulary."""
    return f"""
    SELECT email_id, term, term_idx, raw / sqrt(sum(raw * raw) OVER (PARTITION BY email_id)) AS weight
    FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM ({_term_counts_sql(table)}) JOIN ({vocabulary_sql}) USING (term))"""


TFIDF_WEIGHTS_SQL = weights_sql("emails", VOCABULARY_SQL)


def tfidf_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on synthetic emails, then use the saved copy to vectorize real emails."""
    vocabulary_df = tfidf.build_vocabulary_table(
        read_cleaned(spark, data_dir, "synthetic_emails")
    )
    saved_vocabulary = Vocabulary.from_table(
        write_table(
            vocabulary_df, output_dir or new_run_dir(spark, "tfidf"), "vocabulary"
        )
    )
    return saved_vocabulary.transform(read_cleaned(spark, data_dir)).select(
        "email_id", "term_idxs", "weights"
    )


TRANSFORMED_VECTORS_SQL = f"""
SELECT email_id, coalesce(term_idxs, []) AS term_idxs, coalesce(weights, []) AS weights
FROM emails
LEFT JOIN (SELECT email_id, list(term_idx ORDER BY term_idx) AS term_idxs, list(weight ORDER BY term_idx) AS weights
           FROM ({weights_sql('emails', SYNTHETIC_VOCABULARY_SQL)}) GROUP BY email_id) USING (email_id)
WHERE email_body IS NOT NULL"""


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by mean TF-IDF weight for each rule label."""
    documents = with_clean_body(read_labelled(spark, data_dir))
    return tfidf.top_terms(documents, Vocabulary.fit(documents), "rule_label")


TOP_TERMS_PER_LABEL_SQL = f"""
SELECT rule_label,
       row_number() OVER (PARTITION BY rule_label ORDER BY round(mean_weight, 9) DESC, term)::INT AS term_rank,
       term, mean_weight
FROM (SELECT rule_label, term, sum(weight) / n_emails AS mean_weight
      FROM (SELECT *, count(*) OVER (PARTITION BY rule_label) AS n_emails FROM ({RULE_LABELS_SQL}))
      JOIN ({TFIDF_WEIGHTS_SQL}) USING (email_id)
      GROUP BY rule_label, term, n_emails)
QUALIFY term_rank <= 20"""


def vocabulary_domain_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well a vocabulary fitted on synthetic emails covers the terms in real emails, per rule label."""
    vocabulary = Vocabulary.fit(read_cleaned(spark, data_dir, "synthetic_emails"))
    return tfidf.vocabulary_coverage(
        with_clean_body(read_labelled(spark, data_dir)), vocabulary, "rule_label"
    )


VOCABULARY_DOMAIN_GAP_SQL = f"""
SELECT rule_label, count(*) AS n_emails, sum(used)::BIGINT AS n_terms, sum(known)::BIGINT AS n_known,
       n_known / nullif(n_terms, 0) AS coverage, count(*) FILTER (known = 0) AS n_unseen_emails
FROM (SELECT email_id, rule_label, coalesce(sum(tf), 0) AS used, coalesce(sum(tf) FILTER (idf IS NOT NULL), 0) AS known
      FROM ({RULE_LABELS_SQL})
      LEFT JOIN ({TERM_COUNTS_SQL}) USING (email_id)
      LEFT JOIN ({SYNTHETIC_VOCABULARY_SQL}) USING (term)
      GROUP BY ALL)
GROUP BY rule_label"""
