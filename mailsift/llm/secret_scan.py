"""Credential detection and redaction.

Regexes detect secrets in known formats. Others are detected by token efficiency: a BPE vocabulary
averages about four characters per token on natural language or code, but has no merges for random
strings, which split into tokens of one or two characters. Digests and many identifiers also tokenize
poorly, so segments recognized by `mailsift.llm.identifiers` are removed before counting tokens.
"""

import base64
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.execution import (
    map_texts,
    apply_text_udf,
    broadcast_with_worker_cache,
)
from mailsift.llm.identifiers import find_unrecognized_segments
from mailsift.llm.spans import replace_spans, merge_spans
from mailsift.llm.vocabularies import read_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 1.8
MIN_RANDOM_LENGTH = 20
PLACEHOLDER = "[REDACTED]"

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Keys use the base64 alphabet. Passwords may contain any punctuation and are delimited by whitespace.
_KEY_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}={{0,2}}"
_PASSWORD_PATTERN = rf"[!-~]{{{MIN_RANDOM_LENGTH},}}"
_MIN_UNRECOGNIZED_IN_KEY = 14
# Avoid false positives: code and formulas also tokenize poorly, but they repeat characters or lack a character class.
_PASSWORD_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[!#$%&*<>?@^|~]")
]
_MIN_PASSWORD_DISTINCT_RATIO = 0.7

# Pre-tokenization regex used by byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_TOKENIZE_CHUNK_CHARS = 1024


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row, returning `keep_columns` and `secrets`, an array of (kind, start, end) with code point offsets.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Findings are
    sorted by start, then in `SECRET_KINDS` order. A "random" string has at least `MIN_RANDOM_LENGTH`
    characters and averages at most `max_chars_per_token` once known digests and identifiers are removed.
    It is reported as a key unless it is contained in other findings, or as a password with punctuation
    unless it overlaps another finding.

    Null or empty text yields no secrets. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input yields empty output. Long texts are scanned in full, in linear time. No shuffle is required.
    """
    get_scanner = _broadcast_scanner(
        docs.sparkSession, vocabulary_path, max_chars_per_token
    )
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return map_texts(
        docs, lambda texts: {"secrets": get_scanner().scan(texts)}, schema, keep_columns
    )


def redact_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `PLACEHOLDER`, preserving all rows and columns of `docs`.

    Overlapping findings share one placeholder, and `length_column`, if present, is set to the new length.
    Rows without secrets, including those with null or empty text, are unchanged. Long texts are redacted
    in full, null ids and duplicate rows are preserved, and empty input yields empty output.
    """
    get_scanner = _broadcast_scanner(
        docs.sparkSession, vocabulary_path, max_chars_per_token
    )

    def redact_batch(texts: pa.Array) -> list[str | None]:
        spans_by_row = (
            merge_spans(finding[1:] for finding in findings)
            for findings in get_scanner().scan(texts)
        )
        return [
            replace_spans(text.as_py(), spans, PLACEHOLDER) if spans else None
            for text, spans in zip(texts, spans_by_row)
        ]

    redacted_df = docs.select(
        F.struct("*").alias("row"),
        apply_text_udf(redact_batch, "string").alias("redacted"),
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if length_column in docs.columns:
        row = row.withField(
            length_column, F.coalesce(F.length("redacted"), F.col("row")[length_column])
        )
    return redacted_df.select(row.alias("row")).select("row.*")


class _SecretScanner:
    def __init__(self, vocabulary: bytes, max_chars_per_token: float):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "secrets", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._max_chars_per_token = max_chars_per_token

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        findings_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            for row_idx, matches in _iter_matches(texts, pattern):
                findings_by_row[row_idx] += [
                    (kind, *match.span())
                    for match in matches
                    if len(match[group]) >= min_length
                ]
        random_string_rules = (_KEY_PATTERN, _is_contained, self._is_key), (
            _PASSWORD_PATTERN,
            _overlaps_any,
            self._is_password,
        )
        for pattern, is_already_detected, is_secret in random_string_rules:
            for row_idx, matches in _iter_matches(texts, pattern):
                detected_spans = merge_spans(
                    finding[1:] for finding in findings_by_row[row_idx]
                )
                new_matches = (
                    match
                    for match in matches
                    if not is_already_detected(match.span(), detected_spans)
                )
                findings_by_row[row_idx] += [
                    ("random", *match.span())
                    for match in new_matches
                    if is_secret(match[0])
                ]
        return [
            sorted(findings, key=lambda finding: finding[1])
            for findings in findings_by_row
        ]

    def _is_key(self, candidate: str) -> bool:
        unrecognized = "".join(find_unrecognized_segments(candidate))
        return len(unrecognized) >= _MIN_UNRECOGNIZED_IN_KEY and self._tokenizes_badly(
            unrecognized
        )

    def _is_password(self, candidate: str) -> bool:
        has_enough_distinct_chars = len(
            set(candidate)
        ) >= _MIN_PASSWORD_DISTINCT_RATIO * len(candidate)
        if not (
            has_enough_distinct_chars
            and all(char_class.search(candidate) for char_class in _PASSWORD_CLASSES)
        ):
            return False
        unrecognized = "".join(find_unrecognized_segments(candidate))
        return (
            bool(unrecognized)
            and self._tokenizes_badly(unrecognized)
            and self._tokenizes_badly(candidate)
        )

    def _tokenizes_badly(self, text: str) -> bool:
        # BPE merging is quadratic in the length of an unbroken run of letters, so tokenize long strings in chunks.
        chunks = (
            text[start : start + _TOKENIZE_CHUNK_CHARS]
            for start in range(0, len(text), _TOKENIZE_CHUNK_CHARS)
        )
        return len(text) <= self._max_chars_per_token * sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def _broadcast_scanner(
    spark: SparkSession, path: str | None, max_chars_per_token: float
) -> Callable[[], _SecretScanner]:
    vocabulary = read_vocabulary(path, DEFAULT_VOCABULARY)
    return broadcast_with_worker_cache(
        spark, vocabulary, lambda data: _SecretScanner(data, max_chars_per_token)
    )


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row index, matches). Arrow's regex engine filters out most texts first, much faster than `re` would."""
    regex = re.compile(pattern, re.ASCII)
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        yield row_idx, regex.finditer(texts[row_idx].as_py())


def _is_contained(span: tuple[int, int], merged: list[tuple[int, int]]) -> bool:
    idx = bisect_right(merged, span[0], key=lambda other: other[0])
    return idx > 0 and merged[idx - 1][1] >= span[1]


def _overlaps_any(span: tuple[int, int], merged: list[tuple[int, int]]) -> bool:
    idx = bisect_right(merged, span[1] - 1, key=lambda other: other[0])
    return idx > 0 and merged[idx - 1][1] > span[0]
