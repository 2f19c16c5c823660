"""Extract job titles, contact names and contact email addresses from the raw body."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.expressions import let
from mailsift.functions.patterns import (
    SPACE,
    SPACE_CHARS,
    WORD_CHARS,
    negative_lookbehind,
)
from mailsift.functions.phrases import contains_any

# Case-insensitive (prefix, suffix) patterns around a job title, most reliable first.
ROLE_CONTEXT_PATTERNS = (
    (
        r"appl(?:ied|ying|ication)\s+(?:for|to)\s+(?:the\s+)?",
        "(?:position|role|opening|job|opportunity)",
    ),
    (r"interest in (?:the\s+)?", "(?:position|role|opening)"),
    ("for the ", r"(?:position|role)\s+at"),
)
ROLE_LENGTH_RANGE = (4, 79)

_NAME = f"([A-Z][a-z]++{SPACE}++[A-Z][a-z]++)"

# Case-sensitive (keywords, separator) pairs that precede a contact's name.
NAME_PREFIX_PATTERNS = (
    (("recruiter", "hiring manager", "contact"), f"{SPACE}*+(?:is|:){SPACE}*+"),
    (("reach out to", "contact"), f"{SPACE}++"),
    (
        ("sincerely", "regards", "best", "cheers"),
        rf",?[{SPACE_CHARS}&&[^\n]]*+\n{SPACE}*+",
    ),
)
NAME_LENGTH_RANGE = (4, 39)

# Address substrings that indicate an unmonitored mailbox.
NO_REPLY_MARKERS = (
    "noreply",
    "no-reply",
    "donotreply",
    "mailer",
    "notification",
    "auto",
)

# Anchor matches to the start of a run of local-part characters or the end of the previous match (\G).
# Retrying at every position in a long run would take quadratic time without finding more matches.
_LOCAL_PART_CHAR = f"[{WORD_CHARS}.+-]"
_EMAIL_ADDRESS = rf"(?:\G|{negative_lookbehind(_LOCAL_PART_CHAR)}){_LOCAL_PART_CHAR}++@[{WORD_CHARS}-]++\.[{WORD_CHARS}.]++"


def _keep_if_length_between(text: Column, length_range: tuple[int, int]) -> Column:
    return let(
        text, lambda value: F.when(F.length(value).between(*length_range), value)
    )


def _build_role_pattern(prefix: str, suffix: str) -> str:
    # A short title can reach the minimum length by backtracking into the preceding whitespace. Only a
    # blank title needs more than four characters, so capping it avoids quadratic time on long whitespace runs.
    whitespace = rf"(?:(?=\s++{suffix})\s+|\s+(?!\s{{5}}))"
    pattern = (
        "(?iu)" + prefix.replace(r"\s+", whitespace) + r"([^\n]{5,80}?)\s++" + suffix
    )
    return pattern.replace(r"\s", SPACE)


def job_role(body: Column) -> Column:
    """Return the job title from the first context pattern whose match has a valid length, or null."""

    def extract_title(prefix: str, suffix: str) -> Column:
        raw_title = F.regexp_extract(body, _build_role_pattern(prefix, suffix), 1)
        trimmed = F.regexp_replace(raw_title, rf"\A{SPACE}+|{SPACE}+\z", "")
        return _keep_if_length_between(
            F.btrim(trimmed, F.lit(".,;:'\"")), ROLE_LENGTH_RANGE
        )

    return F.coalesce(
        *(extract_title(prefix, suffix) for prefix, suffix in ROLE_CONTEXT_PATTERNS)
    )


def contact_person(body: Column) -> Column:
    """Return the recruiter's or signer's name from the first prefix pattern with a valid match, or null."""

    def extract_name(keywords: tuple[str, ...], separator: str) -> Column:
        name = F.regexp_extract(body, f"(?:{'|'.join(keywords)}){separator}{_NAME}", 1)
        return F.when(
            contains_any(body, keywords),
            _keep_if_length_between(name, NAME_LENGTH_RANGE),
        )

    return F.coalesce(
        *(
            extract_name(keywords, separator)
            for keywords, separator in NAME_PREFIX_PATTERNS
        )
    )


def contact_email(body: Column) -> Column:
    """Return the first email address without a no-reply marker, falling back to the first address, or null."""

    def select_preferred(addresses: Column) -> Column:
        monitored_addresses = F.filter(
            addresses, lambda address: ~contains_any(F.lower(address), NO_REPLY_MARKERS)
        )
        return F.coalesce(F.get(monitored_addresses, 0), F.get(addresses, 0))

    return F.when(
        body.contains("@"),
        let(F.regexp_extract_all(body, F.lit(_EMAIL_ADDRESS), 0), select_preferred),
    )
