"""Literal phrase matching. Phrases match as substrings, ignoring word boundaries."""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions import patterns
from mailsift.functions.expressions import collection_literal, let

_PREFIX_LENGTH = 12


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Return whether `text` contains any of `phrases`."""
    return let(
        text,
        lambda value: F.exists(
            collection_literal(phrases), lambda phrase: F.contains(value, phrase)
        ),
    )


def count_present(text: Column, phrases: Sequence[str]) -> Column:
    """Count the entries of `phrases` found in `text`. Repeated occurrences of an entry count once."""
    # Spark searches bytes about twice as fast as strings, and the results are identical for UTF-8.
    binary_phrases = collection_literal(phrases).cast("array<binary>")
    return let(
        text.cast("binary"),
        lambda value: F.size(
            F.filter(binary_phrases, lambda phrase: F.contains(value, phrase))
        ),
    )


def find_entries(text: Column, entries: Sequence[dict], entry_type: str) -> Column:
    """Return the `entries` whose "phrase" field occurs in `text`, as an array of `entry_type` structs.

    To avoid scanning the text once per phrase, each phrase is indexed by a short key: the characters
    after its first space or, for a single word, its leading characters. One scan per key type finds
    the keys in the text, and only their candidate phrases are checked in full. The cost per text is
    nearly independent of the number of phrases.
    """
    multi_word_entries = []
    single_word_entries = []
    empty_entries = []
    for entry in entries:
        suffix = entry["phrase"].partition(" ")[2]
        if entry["phrase"]:
            (multi_word_entries if suffix else single_word_entries).append(
                ((suffix or entry["phrase"])[:_PREFIX_LENGTH], entry)
            )
        else:
            empty_entries.append(entry)

    def match_entries(value: Column) -> Column:
        scans = (
            _find_candidate_entries(value, delimiter, keyed_entries, entry_type)
            for delimiter, keyed_entries in [
                (" ", multi_word_entries),
                ("", single_word_entries),
            ]
            if keyed_entries
        )
        candidates = F.concat(
            collection_literal(empty_entries, f"array<{entry_type}>"), *scans
        )
        return F.filter(candidates, lambda entry: F.contains(value, entry["phrase"]))

    return let(text, match_entries)


def _find_candidate_entries(
    text: Column,
    delimiter: str,
    keyed_entries: Sequence[tuple[str, dict]],
    entry_type: str,
) -> Column:
    """Return the entries whose index key appears directly after `delimiter` in `text`."""
    keys = {key for key, _ in keyed_entries}
    # Map lookups in Spark are linear scans, so the index is a hash table of small maps.
    buckets = [defaultdict(list) for _ in keys]
    for key, entry in keyed_entries:
        # A scan matches one key per position, so use the shortest key that is a prefix of this one.
        shortest_key = next(
            (key[:end] for end in range(1, len(key)) if key[:end] in keys), key
        )
        buckets[zlib.crc32(shortest_key.encode()) % len(buckets)][shortest_key].append(
            entry
        )

    index = collection_literal(buckets, f"array<map<string, array<{entry_type}>>>")
    pattern = f"{delimiter}(?=({_build_trie_regex(key for bucket in buckets for key in bucket)}))"
    matched_keys = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))
    return F.flatten(
        F.transform(
            matched_keys,
            lambda key: index[F.crc32(key.cast("binary")) % len(buckets)][key],
        )
    )


def _build_trie_regex(texts: Iterable[str]) -> str:
    """Build a regex for any of `texts` that checks shared prefixes once. No text may be a prefix of another."""
    sorted_texts = sorted(texts)
    if not sorted_texts:
        return "(?!)"
    if len(sorted_texts) == 1:
        return patterns.escape_regex(sorted_texts[0])
    branches = [
        patterns.escape_regex(first_char)
        + _build_trie_regex(text[1:] for text in group)
        for first_char, group in groupby(sorted_texts, key=lambda text: text[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
