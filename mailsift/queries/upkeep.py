"""Labeler maintenance: rule phrase suggestions and the external model's scoring backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import hybrid, rule_upkeep
from mailsift.operators.scoring import BATCH_SIZE
from mailsift.operators.zero_shot import DEFAULT_PRESET
from mailsift.plans.backlog import write_backlog
from mailsift.queries.sql import rows_with_body_sql
from mailsift.queries.text import MODEL_BODIES_SQL, READABLE_BODY
from mailsift.queries.zero_shot import (
    HYBRID_LABELS_SQL,
    ZERO_SHOT_SCORES_SQL,
    read_hybrid,
)
from mailsift.sources.tables import read_mail, read_phrases, read_table
from mailsift.sources.workspace import new_run_dir


def suggest_rule_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to 20 new phrases per label from emails where a high-confidence prediction overrides the rules."""
    high_confidence_emails = read_hybrid(spark, data_dir).filter(
        F.col("model_confidence") >= hybrid.CONFIDENCE_THRESHOLD
    )
    return rule_upkeep.suggest_phrases(
        high_confidence_emails, read_phrases(spark, data_dir)
    )


SUGGESTED_PHRASES_SQL = f"""
WITH runs AS (
    SELECT email_id, rule_label, model_label, unnest(regexp_extract_all(text, '[a-z]+( [a-z]+)*')) AS run
    FROM ({HYBRID_LABELS_SQL}) JOIN {rows_with_body_sql('emails')} USING (email_id)
    WHERE model_confidence >= 0.65),
uses AS (
    SELECT DISTINCT email_id, rule_label, model_label AS label,
           unnest([array_to_string(words[place:place + 2], ' ') FOR place IN range(1, len(words) - 1)]) AS phrase
    FROM (SELECT *, string_split(run, ' ') AS words FROM runs)),
counts AS (
    SELECT label, phrase, (sum(count(*)) OVER (PARTITION BY phrase))::BIGINT AS n_emails, count(*) AS n_label,
           count(*) FILTER (rule_label <> label) AS n_missed
    FROM uses GROUP BY label, phrase)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY n_missed DESC, phrase)::INT AS phrase_rank,
       phrase, n_emails, n_label, n_missed
FROM counts
WHERE n_missed >= 2 AND n_label >= 0.7 * n_emails AND NOT EXISTS (
    FROM rule_phrases AS listed
    WHERE listed.label = counts.label
          AND (contains(listed.phrase, counts.phrase) OR contains(counts.phrase, listed.phrase)))
QUALIFY phrase_rank <= 20"""


def scoring_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: str = DEFAULT_PRESET,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write the external model's backlog: current email bodies with no valid prediction, deduplicated and batched."""
    feed = read_table(spark, data_dir, "email_feed")
    calls = read_table(spark, data_dir, "email_logits")
    output_dir = output_dir or new_run_dir(spark, "backlog")
    return write_backlog(
        read_mail(spark, data_dir), feed, calls, output_dir, preset, batch_size
    )


SCORING_BACKLOG_SQL = f"""
WITH versions AS (
    SELECT DISTINCT email_id, email_body
    FROM (SELECT email_id, email_body, delivery_id FROM email_feed
          UNION ALL SELECT email_id, email_body, NULL FROM emails)
    QUALIFY delivery_id IS NOT DISTINCT FROM max(delivery_id) OVER (PARTITION BY email_id)),
texts AS (SELECT email_id AS id, left({READABLE_BODY}, 2000) AS model_body FROM versions WHERE email_body IS NOT NULL)
SELECT min(id) AS email_id, model_body, count(*) AS n_emails,
       (row_number() OVER (ORDER BY min(id)) - 1) // 8 AS batch_no
FROM texts
WHERE model_body NOT IN (SELECT model_body FROM ({MODEL_BODIES_SQL}) JOIN ({ZERO_SHOT_SCORES_SQL}) USING (email_id))
GROUP BY model_body"""
