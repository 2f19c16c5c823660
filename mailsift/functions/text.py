"""Text cleaning and tokenization for email bodies.

Every regex runs in linear time, so a quoted thread or a token thousands of characters long
cannot stall a task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.patterns import (
    ASCII_ALNUM_CHARS,
    NON_SPACE,
    SPACE,
    SPACE_CHARS,
    WORD,
)

MODEL_BODY_LIMIT = 2000

# Common English words that carry no information about an email's content.
STOP_WORDS = tuple("""
    a an the and or but in on at to for of with by from is are was were be been being have has had
    do does did will would could should may might shall can this that these those i you he she it we
    they me him her us them my your his its our their what which who whom when where why how all
    each every both few more most other some such no not only same so than too very just if about up
    out then here there am as also
    """.split())

# Matches a tag and the preceding text. Anchoring to the end of the previous match (\G) stops the
# search at the first unclosed "<" instead of retrying from every later one.
_TEXT_AND_TAG = r"\G((?:[^<]++|<>)*+)<[^>]++>"
_ENTITY = f"&#?{WORD}++;"
_URL = rf"(?:https?://|www\.){NON_SPACE}++"
# Matches a whole whitespace-delimited token of the form local@domain.tld.
_EMAIL_TOKEN = rf"(?<!{NON_SPACE}){NON_SPACE}[^{SPACE_CHARS}@]*+@{NON_SPACE}[^{SPACE_CHARS}.]*+\.{NON_SPACE}++"
_DISALLOWED_CHAR = f"""[^{ASCII_ALNUM_CHARS}.,!?;:'"-]"""


def _collapse_separators(text: Column, separator: str) -> Column:
    """Collapse each run of `separator` characters to one space and trim, without rewriting single spaces."""
    return F.trim(F.regexp_replace(text, f"{separator}(?:{separator}++|(?<! ))", " "))


def strip_html(text: Column) -> Column:
    """Replace HTML tags and entities with spaces. Entities are not decoded; script and style content is kept."""
    without_tags = F.when(
        text.contains(">"), F.regexp_replace(text, _TEXT_AND_TAG, "$1 ")
    ).otherwise(text)
    return F.regexp_replace(without_tags, _ENTITY, " ")


def remove_urls(text: Column) -> Column:
    """Replace URLs starting with http://, https:// or www. with spaces."""
    return F.regexp_replace(text, _URL, " ")


def remove_email_addresses(text: Column, raw: Column | None = None) -> Column:
    """Replace email addresses and any adjacent punctuation with spaces.

    Rows without an "@" skip the regex. Pass the `raw` column that `text` was derived from to
    run that check on it and avoid evaluating `text` twice.
    """
    has_at_sign = (text if raw is None else raw).contains("@")
    return F.when(has_at_sign, F.regexp_replace(text, _EMAIL_TOKEN, " ")).otherwise(
        text
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse Unicode whitespace to single spaces and trim both ends."""
    return _collapse_separators(text, SPACE)


def clean_body(body: Column) -> Column:
    """Return lowercase ASCII text without HTML, URLs or email addresses, for sentiment, summaries and features."""
    text = remove_email_addresses(remove_urls(strip_html(body)), raw=body)
    return F.coalesce(F.lower(_collapse_separators(text, _DISALLOWED_CHAR)), F.lit(""))


def strip_markup_and_urls(body: Column) -> Column:
    """Remove HTML and URLs from the full body, preserving case, accents and email addresses."""
    return F.coalesce(normalize_whitespace(remove_urls(strip_html(body))), F.lit(""))


def model_body(body: Column, limit: int = MODEL_BODY_LIMIT) -> Column:
    """Remove HTML and URLs, then truncate to `limit` characters for language model input."""
    return F.substring(strip_markup_and_urls(body), 1, limit)


def search_text(subject: Column, body: Column) -> Column:
    """Concatenate and lowercase the subject and raw body for phrase rule matching."""
    return F.lower(F.concat(F.coalesce(subject, F.lit("")), F.lit(" "), body))


def word_tokens(text: Column) -> Column:
    """Tokenize `text` into lowercase words of two or more ASCII letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\b[a-z]{2,}+\b"), 0)


def remove_stopwords(tokens: Column) -> Column:
    """Remove stop words from `tokens`, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*STOP_WORDS))
