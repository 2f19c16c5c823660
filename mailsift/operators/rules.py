"""Rule-based labeling: score every message against a table of weighted phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import rules
from mailsift.functions.phrases import contains_any, find_entries
from mailsift.functions.text import search_text
from mailsift.operators.frames import collect_bounded, filter_without_pushdown

# Size limits for the phrase list, which is embedded in the query plan and sent to every executor.
MAX_PHRASES = 500_000
MAX_PHRASE_BYTES = 32 * 1024 * 1024

_HIT_FIELDS = ("phrase_id", "label", "tier", "phrase", "weight")
_HIT_TYPE = "struct<phrase_id: bigint, label: string, tier: string, phrase: string, weight: double>"


def collect_phrase_entries(phrases: DataFrame) -> list[dict]:
    """Collect all phrases to the driver, raising if they exceed `MAX_PHRASES` or `MAX_PHRASE_BYTES`."""
    entries = [
        row.asDict()
        for row in collect_bounded(
            phrases.select(*_HIT_FIELDS), MAX_PHRASES, "rule phrases"
        )
    ]
    if sum(len(entry["phrase"].encode()) for entry in entries) > MAX_PHRASE_BYTES:
        raise ValueError(f"the rule phrases hold more than {MAX_PHRASE_BYTES} bytes")
    return entries


def phrase_hits(text: Column, phrases: DataFrame) -> Column:
    """Return an array of the `phrases` rows that occur in `text`, sorted by phrase_id."""
    return F.sort_array(find_entries(text, collect_phrase_entries(phrases), _HIT_TYPE))


def with_phrase_hits(emails: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add `search_text` and its `hits`. Uses only a projection regardless of phrase count, and supports streaming."""
    text_df = emails.withColumn(
        "search_text", search_text(F.col("subject"), F.col("email_body"))
    )
    return text_df.withColumn("hits", phrase_hits(F.col("search_text"), phrases))


def with_rule_scores(emails: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add `rule_scores`: one score per label, in the order of `LABELS`."""
    scores = F.col("rule_scores")
    return (
        with_phrase_hits(emails, phrases)
        .withColumn("rule_scores", rules.compute_phrase_scores(F.col("hits")))
        .withColumn(
            "rule_scores",
            rules.add_bonuses(scores, F.col("subject"), F.col("search_text")),
        )
        .drop("search_text", "hits")
    )


def _with_label_and_confidence(scored_df: DataFrame) -> DataFrame:
    scores = F.col("rule_scores")
    label_columns = {
        "rule_label": rules.rule_label(scores),
        "rule_confidence": rules.rule_confidence(scores),
    }
    return scored_df.withColumns(label_columns)


def with_rule_labels(emails: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add `rule_label` and `rule_confidence`."""
    return _with_label_and_confidence(with_rule_scores(emails, phrases)).drop(
        "rule_scores"
    )


def doubtful_labels(
    emails: DataFrame, phrases: DataFrame, below: float = rules.LOW_CONFIDENCE
) -> DataFrame:
    """Return messages with low rule confidence, adding the `runner_up` label and the score `margin` over it."""
    scores = F.col("rule_scores")
    low_confidence_df = filter_without_pushdown(
        _with_label_and_confidence(with_rule_scores(emails, phrases)),
        F.col("rule_confidence") < below,
    )
    return low_confidence_df.withColumns(
        {
            "runner_up": rules.runner_up(scores, F.col("rule_label")),
            "margin": rules.margin(scores),
        }
    ).drop("rule_scores")


def with_signals(emails: DataFrame) -> DataFrame:
    """Add a boolean flag per group of signal phrases, and the number of flags set as `n_signals`."""
    flags = {
        name: contains_any(F.col("search_text"), phrases)
        for name, phrases in rules.SIGNAL_PHRASES.items()
    }
    return (
        emails.withColumn(
            "search_text", search_text(F.col("subject"), F.col("email_body"))
        )
        .withColumns(flags)
        .withColumn("n_signals", sum(F.col(name).cast("int") for name in flags))
        .drop("search_text")
    )


def hits_per_list(emails: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count matched phrases as `n_phrases` for each message, label and tier with a hit, without a shuffle."""
    list_keys = F.transform(
        "hits",
        lambda hit: F.struct(hit["label"].alias("label"), hit["tier"].alias("tier")),
    )
    hit_counts = F.transform(
        F.array_distinct("lists"),
        lambda key: key.withField(
            "n_phrases", F.size(F.filter("lists", lambda other: other == key))
        ),
    )
    return (
        with_phrase_hits(emails, phrases)
        .withColumn("lists", list_keys)
        .select("email_id", F.inline(hit_counts))
    )


def phrase_quality(
    real: DataFrame, labelled: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Return each phrase's hit counts on `real` and `labelled` emails, and its precision on `labelled`."""
    combined_df = real.select(
        "subject", "email_body", F.lit(True).alias("is_real")
    ).unionByName(
        labelled.select(
            "subject", "email_body", F.lit(False).alias("is_real"), "true_label"
        ),
        allowMissingColumns=True,
    )
    counts_df = (
        with_phrase_hits(combined_df, phrases)
        .select("is_real", "true_label", F.inline_outer("hits"))
        .groupBy("phrase_id")
        .agg(
            F.count_if("is_real").alias("n_real"),
            F.count_if(~F.col("is_real")).alias("n_synthetic"),
            F.count_if(F.col("true_label") == F.col("label")).alias("n_correct"),
        )
    )
    return (
        phrases.select("phrase_id", "label", "phrase")
        .join(counts_df, "phrase_id", "left")
        .fillna(0, ["n_real", "n_synthetic", "n_correct"])
        .withColumn("hit_precision", F.try_divide("n_correct", "n_synthetic"))
    )
