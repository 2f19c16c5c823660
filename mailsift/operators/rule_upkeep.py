"""Phrase list maintenance: analyze the impact of a revision and suggest new phrases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.functions.text import search_text
from mailsift.labels import LABELS
from mailsift.operators.frames import filter_without_pushdown
from mailsift.operators.rules import (
    collect_phrase_entries,
    with_phrase_hits,
    with_rule_labels,
)

SUGGESTIONS_PER_LABEL = 20
MIN_MISSED = 2
MIN_LABEL_PCT = 70

_TRIGRAM_PATTERN = "(?<![a-z])(?=([a-z]++ [a-z]++ [a-z]++))"


def diff_phrase_lists(old_phrases: DataFrame, new_phrases: DataFrame) -> DataFrame:
    """Return the entries of either list whose (label, phrase, weight) count differs between the two lists."""
    key_cols = ["label", "phrase", "weight"]
    combined = old_phrases.withColumn("side", F.lit(-1)).unionByName(
        new_phrases.withColumn("side", F.lit(1))
    )
    return combined.join(
        combined.groupBy(*key_cols)
        .agg(F.sum("side").alias("gain"))
        .filter("gain <> 0"),
        key_cols,
        "left_semi",
    )


def label_changes(
    emails: DataFrame, old_phrases: DataFrame, new_phrases: DataFrame
) -> DataFrame:
    """Return emails whose label or confidence changes under the new list, with the `revised_phrases` they contain.

    Only emails containing a revised phrase can change, so only those are scored against both lists.
    """
    matched = filter_without_pushdown(
        with_phrase_hits(emails, diff_phrase_lists(old_phrases, new_phrases)),
        F.size("hits") > 0,
    )
    labelled = matched.withColumn(
        "revised_phrases", F.sort_array(F.array_distinct("hits.phrase"))
    )
    for version, phrases in (("old", old_phrases), ("new", new_phrases)):
        renames = {
            "rule_label": f"{version}_label",
            "rule_confidence": f"{version}_confidence",
        }
        labelled = with_rule_labels(labelled, phrases).withColumnsRenamed(renames)
    has_changed = (F.col("old_label") != F.col("new_label")) | (
        F.col("old_confidence") != F.col("new_confidence")
    )
    return filter_without_pushdown(labelled, has_changed).select(
        "email_id",
        "old_label",
        "old_confidence",
        "new_label",
        "new_confidence",
        "revised_phrases",
    )


def suggest_phrases(
    labelled: DataFrame, phrases: DataFrame, top_n: int = SUGGESTIONS_PER_LABEL
) -> DataFrame:
    """Return the `top_n` most frequent trigrams per label among emails that the rules misclassified.

    `labelled` holds rule-labelled emails whose `model_label` is treated as ground truth. At least `MIN_LABEL_PCT`
    percent of a trigram's emails must have the label, and it must not overlap an existing phrase for that label.
    """
    text = search_text(F.col("subject"), F.col("email_body"))
    trigrams = labelled.select(
        "model_label",
        (F.col("rule_label") != F.col("model_label")).alias("is_missed"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(_TRIGRAM_PATTERN), 1)).alias(
            "phrases"
        ),
    )
    candidates = (
        trigrams.select(
            F.explode("phrases").alias("phrase"),
            F.col("model_label").alias("label"),
            "is_missed",
        )
        .groupBy("phrase", "label")
        .agg(F.count("*").alias("n_label"), F.count_if("is_missed").alias("n_missed"))
        .withColumn("n_emails", F.sum("n_label").over(Window.partitionBy("phrase")))
        .filter(
            (F.col("n_missed") >= MIN_MISSED)
            & (100 * F.col("n_label") >= MIN_LABEL_PCT * F.col("n_emails"))
        )
    )
    entries = collect_phrase_entries(phrases)
    phrase = F.col("phrase")
    phrases_by_label = {
        label: [entry["phrase"] for entry in entries if entry["label"] == label]
        for label in LABELS
    }
    existing_phrases = collection_literal(
        phrases_by_label, "map<string, array<string>>"
    )[F.col("label")]
    suggestions = candidates.filter(
        ~F.exists(existing_phrases, lambda x: x.contains(phrase) | phrase.contains(x))
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("n_missed"), "phrase")
    )
    ranked = suggestions.select(
        "label", rank.alias("phrase_rank"), "phrase", "n_emails", "n_label", "n_missed"
    )
    return ranked.filter(F.col("phrase_rank") <= top_n)
