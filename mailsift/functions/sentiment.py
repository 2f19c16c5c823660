"""Lexicon-based sentiment scoring, tuned for recruiting emails."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.phrases import count_present
from mailsift.functions.probability import rounded

# The sentiment lexicon. Entries match as substrings of the cleaned body.
POSITIVE_TERMS = (
    "congratulations",
    "pleased",
    "delighted",
    "excited",
    "thrilled",
    "welcome",
    "offer",
    "accepted",
    "selected",
    "progressing",
    "impressed",
    "excellent",
    "outstanding",
    "successful",
    "advancing",
    "opportunity",
    "great",
    "happy",
    "wonderful",
    "fantastic",
    "looking forward",
    "promising",
    "strong",
    "qualified",
    "fit",
    "moved forward",
    "shortlisted",
    "finalist",
)
NEGATIVE_TERMS = (
    "unfortunately",
    "regret",
    "rejected",
    "declined",
    "unsuccessful",
    "unable",
    "sorry",
    "not selected",
    "not moving",
    "decided not",
    "not proceed",
    "not advance",
    "not a fit",
    "not be moving",
    "competitive",
    "difficult decision",
    "other candidates",
    "will not",
    "cannot",
    "no longer",
    "closed",
    "filled",
    "not eligible",
    "not qualified",
)
NEUTRAL_TERMS = (
    "received",
    "submitted",
    "review",
    "process",
    "application",
    "status",
    "update",
    "pending",
    "evaluation",
    "consideration",
)

# Lexicon entries that signal strong sentiment and are counted twice.
EMPHATIC_TERMS = (
    "looking forward",
    "not selected",
    "not moving",
    "decided not",
    "not proceed",
    "not a fit",
    "not be moving",
    "difficult decision",
    "other candidates",
)

# A compound score within this distance of zero is neutral.
NEUTRAL_BAND = 0.15


def count_sentiment_terms(clean_body: Column) -> dict[str, Column]:
    """Count the lexicon entries in the text, returning the n_positive, n_negative and n_neutral columns."""
    lexicons = {
        "n_positive": POSITIVE_TERMS,
        "n_negative": NEGATIVE_TERMS,
        "n_neutral": NEUTRAL_TERMS,
    }
    return {
        name: count_present(
            clean_body,
            entries + tuple(entry for entry in entries if entry in EMPHATIC_TERMS),
        )
        for name, entries in lexicons.items()
    }


def classify_polarity(score: Column, threshold: float) -> Column:
    """Classify `score` as "positive" or "negative", or "neutral" if it is within `threshold` of zero."""
    return (
        F.when(score > threshold, "positive")
        .when(score < -threshold, "negative")
        .otherwise("neutral")
    )


def compute_sentiment_scores(
    positive: Column, negative: Column, neutral: Column
) -> dict[str, Column]:
    """Compute sentiment proportions, a compound score in [-1, 1] and a label from the three term counts."""
    total = F.greatest(positive + negative + neutral, F.lit(1))
    compound = (positive - negative) / F.greatest(positive + negative, F.lit(1))
    return {
        "sentiment_positive": rounded(positive / total),
        "sentiment_negative": rounded(negative / total),
        "sentiment_neutral": rounded(neutral / total),
        "sentiment_compound": rounded(compound),
        "sentiment_label": classify_polarity(compound, NEUTRAL_BAND),
    }
