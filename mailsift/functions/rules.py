"""Rule-based classification: score each label from phrase matches, then derive a label and confidence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal, let
from mailsift.functions.phrases import contains_any
from mailsift.functions.probability import array_sum, select_by_max_score
from mailsift.labels import DEFAULT_LABEL, LABELS

# Subject keywords that indicate each label, and the score bonus for a match.
SUBJECT_HINTS = {
    "rejection": (("status update", "application update", "follow-up"), 2.0),
    "interview": (("interview", "phone screen", "screening"), 3.0),
    "action_required": (
        ("action required", "assessment", "complete", "next steps", "action needed"),
        3.0,
    ),
}

# Emails with none of these keywords get a bonus for the "unrelated" label.
JOB_WORDS = ("application", "applied", "position", "role", "candidate", "resume", "job")
OFF_TOPIC_BONUS = 2.0

# (minimum margin over the second-best label, confidence) pairs.
CONFIDENCE_BY_MARGIN = ((5.0, 0.95), (3.0, 0.85), (1.5, 0.70), (0.0, 0.55))
NO_SIGNAL_CONFIDENCE = 0.30
LOW_CONFIDENCE = 0.6

# Indicator phrases for four email types. An email that matches more than one type is ambiguous.
SIGNAL_PHRASES = {
    "has_receipt": ("received your application", "thank you for applying"),
    "has_assessment": ("assessment", "complete the"),
    "has_interview": ("interview", "schedule"),
    "has_rejection": ("unfortunately", "regret", "not moving"),
}


def compute_phrase_scores(phrase_matches: Column) -> Column:
    """Sum the weights of `phrase_matches` per label, in `LABELS` order."""

    def sum_label_weights(matches: Column, label: Column) -> Column:
        label_matches = F.filter(matches, lambda match: match["label"] == label)
        return array_sum(label_matches["weight"])

    return let(
        phrase_matches,
        lambda matches: F.transform(
            collection_literal(LABELS), lambda label: sum_label_weights(matches, label)
        ),
    )


def add_bonuses(scores: Column, subject: Column, text: Column) -> Column:
    """Add the bonuses for subject keywords and off-topic `text` to `scores`."""
    subject_lower = F.lower(subject)
    bonuses = {
        label: (contains_any(subject_lower, keywords), bonus)
        for label, (keywords, bonus) in SUBJECT_HINTS.items()
    }
    bonuses["unrelated"] = (~contains_any(text, JOB_WORDS), OFF_TOPIC_BONUS)

    totals = {label: scores[position] for position, label in enumerate(LABELS)}
    for label, (condition, bonus) in bonuses.items():
        if label == "rejection":
            # "Status update" is neutral on its own, so only boost a rejection score that is already positive.
            condition = (totals[label] > 0) & condition
        totals[label] += F.when(condition, bonus).otherwise(0.0)
    return F.array(*totals.values())


def margin(scores: Column) -> Column:
    """Return the difference between the top two scores, which is 0 for a tie."""
    sorted_scores = F.sort_array(scores, asc=False)
    return sorted_scores[0] - sorted_scores[1]


def rule_label(scores: Column) -> Column:
    """Return the highest-scoring label, or the default label if the top score is zero."""
    return F.when(F.array_max(scores) == 0, DEFAULT_LABEL).otherwise(
        select_by_max_score(collection_literal(LABELS), scores)
    )


def rule_confidence(scores: Column) -> Column:
    """Return the confidence of the rule label based on its score margin."""
    score_margin = margin(scores)
    confidence = F.when(F.array_max(scores) == 0, NO_SIGNAL_CONFIDENCE)
    for min_margin, value in CONFIDENCE_BY_MARGIN:
        confidence = confidence.when(score_margin >= min_margin, value)
    return confidence


def runner_up(scores: Column, top_label: Column) -> Column:
    """Return the highest-scoring label other than `top_label`, or null if its score is zero."""
    labels = collection_literal(LABELS)
    other_scores = F.zip_with(
        labels, scores, lambda label, score: F.when(label != top_label, score)
    )
    return F.when(
        F.array_max(other_scores) != 0, select_by_max_score(labels, other_scores)
    )
