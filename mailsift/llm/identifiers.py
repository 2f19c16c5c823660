"""Recognize structured strings that look random to a tokenizer: digests, addresses and identifiers.

An identifier consists of punctuation-delimited segments, each a number, an abbreviation or a sequence of
words: TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256, x86_64-pc-linux-gnu-gcc-12, getElementsByTagName.
Segments that match none of these patterns are returned for a more thorough downstream check.
"""

import re

_IDENTIFIER_PATTERNS = {
    "digest": r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))",
    "integrity value": r"(?:md5|sha1|sha256|sha384|sha512)[-:].*",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "link": r"(?:[a-z]+://|www\.).*",
    "mail address": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
}
_SEGMENT_PATTERNS = {
    "too short to tell": r"..?",
    "number, time or size": r"[0-9]+(?:[Tx][0-9]+)?Z?",
    "lower-case abbreviation": r"[0-9]*[a-z]{1,6}(?:[0-9]+[a-z]{0,2}[0-9]?)?",
    "upper-case abbreviation": r"[0-9]*[A-Z]{1,6}(?:v?[0-9]+[A-Z]{0,2}[0-9]?)?",
    "alphabet": r"(?i:.*(?:abcdefgh|stuvwxyz).*)",
}

_KNOWN_IDENTIFIER = re.compile("|".join(_IDENTIFIER_PATTERNS.values()))
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_SEGMENT = re.compile(r"[A-Za-z0-9]+")
_KNOWN_SEGMENT = re.compile("|".join(_SEGMENT_PATTERNS.values()))
_WORDS = re.compile(r"(?:[A-Z]++|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)(?:[0-9]+[A-Za-z]?)?")
_CONSONANT_RUN = re.compile(r"[b-df-hj-np-tv-xz]{4}", re.IGNORECASE)


def find_unrecognized_segments(text: str) -> list[str]:
    """Return the distinct alphanumeric segments of an ASCII string that match no known pattern, in order."""
    if _KNOWN_IDENTIFIER.fullmatch(text):
        return []
    segments = dict.fromkeys(_SEGMENT.findall(_UUID.sub("-", text)))
    return [segment for segment in segments if not _is_recognized(segment)]


def _is_recognized(segment: str) -> bool:
    is_word_like = _WORDS.fullmatch(segment) and not _CONSONANT_RUN.search(segment)
    return bool(
        is_word_like
        or _KNOWN_SEGMENT.fullmatch(segment)
        or _KNOWN_IDENTIFIER.fullmatch(segment)
    )
