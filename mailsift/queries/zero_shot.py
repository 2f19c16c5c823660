"""Queries for zero-shot scoring, external model predictions, and hybrid rule/model labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.labels import LABELS
from mailsift.models.calibration import calibrate_logits
from mailsift.models.scorers import EntailmentScorer, shared_word_logits
from mailsift.operators import hybrid, scoring, zero_shot
from mailsift.operators.prototypes import score_against_prototypes
from mailsift.plans.resumable_scoring import score_resumably
from mailsift.queries.rules import labelled_sql, read_labelled
from mailsift.queries.sql import LABEL_LIST
from mailsift.queries.text import MODEL_BODIES_SQL, prepare_model_bodies
from mailsift.sources.tables import read_mail, read_table
from mailsift.sources.workspace import new_run_dir

ENTAILMENT_MODEL_SETTING = "spark.mailsift.entailmentModel"
EMBEDDING_DIMENSIONS = 64
PRESET_WEIGHTS = {"best": 2.0, "balanced": 2.0, "fast": 1.0}

# Maps each source to its (email table, model call table).
_TABLES = {
    "real": ("emails", "email_logits"),
    "synthetic": ("synthetic_emails", "synthetic_logits"),
}


def _read_descriptions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return scoring.candidate_descriptions(
        read_table(spark, data_dir, "candidate_labels")
    )


def zero_shot_inference(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each email's label, confidence and scores from a pretrained entailment model.

    The model is loaded from `model_dir`, falling back to the spark.mailsift.entailmentModel setting.
    The library has no bundled or default model, so a ValueError is raised if neither is set.
    """
    model_dir = model_dir or spark.conf.get(ENTAILMENT_MODEL_SETTING, None)
    if not model_dir:
        raise ValueError(
            f"zero-shot inference needs a model: name its folder in {ENTAILMENT_MODEL_SETTING}"
        )
    hypotheses = scoring.as_hypotheses(_read_descriptions(spark, data_dir))
    label_scores = F.arrays_zip(
        collection_literal(list(hypotheses)).alias("label"),
        F.col("all_scores").alias("score"),
    )
    return scoring.with_scores(
        prepare_model_bodies(spark, data_dir), hypotheses, EntailmentScorer(model_dir)
    ).select(
        "email_id",
        F.col("model_label").alias("label"),
        F.col("model_confidence").alias("confidence"),
        label_scores.alias("all_scores"),
    )


def score_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: scoring.Scorer = shared_word_logits,
    batch_size: int = scoring.BATCH_SIZE,
) -> DataFrame:
    """Score all emails in batches with a slow `scorer`. Rerunning with the same `output_dir` resumes the job."""
    table_dir = f"{output_dir or new_run_dir(spark, 'score')}/scores"
    descriptions = _read_descriptions(spark, data_dir)
    return score_resumably(
        read_mail(spark, data_dir), descriptions, scorer, table_dir, batch_size
    )


def _long_words_sql(expression: str) -> str:
    return (
        f"[lower(word) FOR word IN regexp_extract_all({expression}, '[A-Za-z]{{5,}}')]"
    )


SHARED_WORD_SCORES_SQL = f"""
WITH logits AS (
    SELECT email_id, candidate.label,
           len(list_intersect({_long_words_sql('model_body')}, {_long_words_sql('candidate.description')})) AS logit
    FROM (SELECT *, unnest((SELECT list(candidate_labels) FROM candidate_labels)) AS candidate
          FROM ({MODEL_BODIES_SQL})))
SELECT email_id, first(label ORDER BY logit DESC, label) AS label, max(p) AS confidence,
       list(p ORDER BY label) AS all_scores
FROM (SELECT *, round_even(exp(logit) / sum(exp(logit)) OVER (PARTITION BY email_id), 4) AS p FROM logits)
GROUP BY email_id"""


def label_prototype_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid embedding against each label's prototype (mean embedding)."""
    scored = score_against_prototypes(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DIMENSIONS
    )
    return scored.select("vec_id", "predicted_label", "confidence", "all_scores")


PROTOTYPE_SCORES_SQL = """
WITH cells AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64
          AND len([v FOR v IN embedding IF v <> 0]) > 0),
prototypes AS (SELECT label AS prototype, axis, avg(x) AS mean FROM cells WHERE label IS NOT NULL GROUP BY ALL),
cosines AS (
    SELECT vec_id, prototype, list_cosine_similarity(list(x ORDER BY axis), list(mean ORDER BY axis)) AS cosine
    FROM cells JOIN prototypes USING (axis)
    GROUP BY vec_id, prototype HAVING sum(mean * mean) > 0)
SELECT vec_id, first(prototype ORDER BY cosine DESC, prototype) AS predicted_label, max(p) AS confidence,
       list(p ORDER BY prototype) AS all_scores
FROM (SELECT *, round_even(exp(cosine) / sum(exp(cosine)) OVER (PARTITION BY vec_id), 4) AS p FROM cosines)
GROUP BY vec_id"""


def zero_shot_scores(
    spark: SparkSession, data_dir: str, preset: str = zero_shot.DEFAULT_PRESET
) -> DataFrame:
    """Return the label, confidence and probabilities from each email's latest valid external model call."""
    return zero_shot.model_answers(read_table(spark, data_dir, "email_logits"), preset)


def valid_calls_sql(table: str, preset: str) -> str:
    """Build SQL for a preset's distinct valid calls, with logits, softmax `p`, `model_label` and `model_confidence`."""
    return f"""
    SELECT DISTINCT call_id, email_id, scored_at, logits, [x / list_sum(odds) FOR x IN odds] AS p,
           {LABEL_LIST}[list_position(logits, list_max(logits))] AS model_label,
           round_even(list_max(p), 4) AS model_confidence
    FROM (SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS odds
          FROM (SELECT *, {preset}_logits AS logits FROM {table})
          WHERE len(logits) = 6 AND len([x FOR x IN logits IF isfinite(x)]) = 6)"""


def latest_calls_sql(table: str, preset: str) -> str:
    """Build SQL that selects the latest call per email from `valid_calls_sql`."""
    return f"FROM ({valid_calls_sql(table, preset)}) QUALIFY call_id = max(call_id) OVER (PARTITION BY email_id)"


ZERO_SHOT_SCORES_SQL = f"""
SELECT email_id, model_label, model_confidence,
       {', '.join(f'round_even(p[{index}], 4) AS p_{label}' for index, label in enumerate(LABELS, start=1))}
FROM ({latest_calls_sql('email_logits', 'balanced')})"""


def soft_vote(
    spark: SparkSession,
    data_dir: str,
    weights: dict[str, float] | None = PRESET_WEIGHTS,
) -> DataFrame:
    """Label each email by soft voting across the three presets, weighted equally if `weights` is None."""
    return zero_shot.soft_vote(read_table(spark, data_dir, "email_logits"), weights)


_WEIGHTED_VOTES_SQL = " UNION ALL ".join(
    f"SELECT email_id, {weight} AS weight, unnest({LABEL_LIST}) AS label, unnest(p) AS share "
    f"FROM ({latest_calls_sql('email_logits', preset)})"
    for preset, weight in PRESET_WEIGHTS.items()
)
SOFT_VOTE_SQL = f"""
SELECT email_id, n_voters, min(label) AS label, arg_min(vote, label) AS probability
FROM (SELECT email_id, label, count(*)::INT AS n_voters, sum(weight * share) / sum(weight) AS vote
      FROM ({_WEIGHTED_VOTES_SQL}) GROUP BY email_id, label
      QUALIFY vote >= max(vote) OVER (PARTITION BY email_id) - 1e-12)
GROUP BY email_id, n_voters"""


def sigmoid_calibration(
    spark: SparkSession, data_dir: str, preset: str = zero_shot.DEFAULT_PRESET
) -> DataFrame:
    """Fit a sigmoid per label on synthetic emails to map the external model's logits to probabilities."""
    latest_logits = zero_shot.latest_logits(
        read_table(spark, data_dir, "synthetic_logits"), [preset]
    )
    scored = read_mail(spark, data_dir, "synthetic_emails").join(
        latest_logits.toDF("email_id", "logits"), "email_id"
    )
    return calibrate_logits(scored, LABELS)


def read_hybrid(spark: SparkSession, data_dir: str, source: str = "real") -> DataFrame:
    """Read real or synthetic emails with a non-null body and add their rule, model and final labels."""
    emails_table, calls_table = _TABLES[source]
    predictions = zero_shot.model_answers(read_table(spark, data_dir, calls_table))
    return hybrid.with_hybrid_labels(
        read_labelled(spark, data_dir, emails_table), predictions
    )


def _hybrid_sql(source: str, preset: str = "balanced", threshold: float = 0.65) -> str:
    emails_table, calls_table = _TABLES[source]
    return f"""(
    SELECT *, if(model_confidence >= {threshold} OR model_label = rule_label, model_label, rule_label) AS final_label,
           coalesce(final_label <> model_label, false) AS fell_back
    FROM {labelled_sql(emails_table)} LEFT JOIN ({latest_calls_sql(calls_table, preset)}) USING (email_id))"""


def hybrid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the model's label if it has high confidence or matches the rules; otherwise fall back to the rule label."""
    return read_hybrid(spark, data_dir).select("email_id", *hybrid.HYBRID_COLUMNS)


HYBRID_LABELS_SQL = (
    f"SELECT email_id, {', '.join(hybrid.HYBRID_COLUMNS)} FROM {_hybrid_sql('real')}"
)


def zero_shot_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule agreement, fallback counts and a miscalibration flag for each source and preset."""

    def compute_source_agreement(source: str) -> DataFrame:
        emails_table, calls_table = _TABLES[source]
        metrics = hybrid.agreement_by_preset(
            read_labelled(spark, data_dir, emails_table),
            read_table(spark, data_dir, calls_table),
        )
        return metrics.select(F.lit(source).alias("source"), "*")

    return compute_source_agreement("real").unionByName(
        compute_source_agreement("synthetic")
    )


ZERO_SHOT_AGREEMENT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{preset}' AS preset, count(model_label) AS n_scored,
           count(*) FILTER (model_label = rule_label) AS n_agree, count(*) FILTER (fell_back) AS n_fallback,
           n_agree / nullif(n_scored, 0) AS agreement, agreement < 0.70 AS miscalibrated
    FROM {_hybrid_sql(source, preset)}"""
    for source in _TABLES
    for preset in zero_shot.PRESETS
)


def hybrid_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fallback counts and accuracy on synthetic emails across a range of confidence thresholds."""
    return hybrid.threshold_sweep(read_hybrid(spark, data_dir, "synthetic"))


THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""
    SELECT {threshold_pct} AS threshold_pct, count(*) AS n_emails, count(*) FILTER (fell_back) AS n_fallback,
           count(*) FILTER (final_label = true_label) AS n_correct, n_correct / nullif(n_emails, 0) AS accuracy
    FROM {_hybrid_sql('synthetic', threshold=threshold_pct / 100)}"""
    for threshold_pct in range(40, 100, 5)
)


def evaluate_labelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rule, zero-shot and hybrid labels against the ground-truth labels of synthetic emails."""
    return hybrid.compare_labelers(read_hybrid(spark, data_dir, "synthetic"))


LABELER_EVALUATION_SQL = f"""
WITH verdicts AS (
    SELECT true_label, unnest(['rules', 'zero_shot', 'hybrid']) AS labeler,
           unnest([rule_label, model_label, final_label]) AS verdict
    FROM {_hybrid_sql('synthetic')} WHERE model_label IS NOT NULL)
SELECT labeler, label, count(*) FILTER (true_label = label) AS n_true, count(*) FILTER (verdict = label) AS n_predicted,
       count(*) FILTER (true_label = label AND verdict = label) AS n_correct,
       avg((verdict = true_label)::INT) AS accuracy
FROM (SELECT DISTINCT labeler, unnest([true_label, verdict]) AS label FROM verdicts) JOIN verdicts USING (labeler)
GROUP BY labeler, label"""
