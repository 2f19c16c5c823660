"""Content-defined chunking of paragraphs into short leaves, with boundaries unaffected by edits elsewhere.

Leaves end at sentence boundaries and, within a sentence, at strict local minima of a rolling hash over the
code points. Repetitive text has no such minima and is split at a fixed length instead.
"""

import re
from itertools import chain, pairwise

import numpy as np

from mailsift.llm.words import sliding_window_reduce

MAX_LEAF_LENGTH = 128
HASH_WINDOW_SIZE = 6
HASH_FACTOR = 0x9E3779B1
# A boundary's hash is smaller than this many hashes on either side, so leaves are about twice this length.
LOCAL_MIN_RADIUS = 16

_SENTENCE = re.compile(r"(?=.)[^.!?。]*[.!?。]*\s*")
# A boundary depends on this many code points on either side.
_MARGIN = LOCAL_MIN_RADIUS + HASH_WINDOW_SIZE // 2
_HASHED_AT_ONCE = 1 << 20


def split_into_leaves(paragraphs: list[str]) -> tuple[list[str], list[int]]:
    """Return a flat list of leaves and each paragraph's end offset in it. An empty paragraph yields one leaf."""
    sentences = [_SENTENCE.findall(paragraph) or [""] for paragraph in paragraphs]
    text = "".join(paragraphs)
    sentence_offsets = np.cumsum([0, *map(len, chain.from_iterable(sentences))])

    boundaries = _find_hash_minima(text)
    # Drop boundaries near either end of a sentence, so that its splits depend only on its own text.
    boundaries = boundaries[
        sentence_offsets[
            np.searchsorted(sentence_offsets, boundaries - _MARGIN, "right")
        ]
        >= boundaries + _MARGIN
    ]
    split_points = np.sort(np.concatenate([sentence_offsets, boundaries]))
    oversized_leaves = np.flatnonzero(np.diff(split_points) > MAX_LEAF_LENGTH)
    fixed_length_splits = (
        np.arange(
            split_points[leaf] + MAX_LEAF_LENGTH,
            split_points[leaf + 1],
            MAX_LEAF_LENGTH,
        )
        for leaf in oversized_leaves
    )
    boundaries = np.sort(np.concatenate([boundaries, *fixed_length_splits]))

    leaves = [
        text[start:end]
        for start, end in pairwise(
            np.sort(np.concatenate([sentence_offsets, boundaries])).tolist()
        )
    ]
    cumulative_sentences = np.cumsum(list(map(len, sentences)))
    return (
        leaves,
        (
            cumulative_sentences
            + np.searchsorted(boundaries, sentence_offsets[cumulative_sentences])
        ).tolist(),
    )


def _find_hash_minima(text: str) -> np.ndarray:
    """Return the positions where the centered rolling hash is a strict minimum within `LOCAL_MIN_RADIUS`."""
    positions = [np.empty(0, np.int64)]
    for start in range(0, len(text) - 2 * _MARGIN + 1, _HASHED_AT_ONCE):
        code_points = np.frombuffer(
            text[start : start + _HASHED_AT_ONCE + 2 * _MARGIN - 1].encode("utf-32-le"),
            "<u4",
        )
        hashes = np.zeros(len(code_points) - HASH_WINDOW_SIZE + 1, np.uint32)
        for offset in range(HASH_WINDOW_SIZE):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= np.uint32(HASH_FACTOR)
        window_minima = sliding_window_reduce(hashes, LOCAL_MIN_RADIUS, np.minimum)
        is_minimum = hashes[LOCAL_MIN_RADIUS:-LOCAL_MIN_RADIUS] < np.minimum(
            window_minima[: -LOCAL_MIN_RADIUS - 1],
            window_minima[LOCAL_MIN_RADIUS + 1 :],
        )
        positions.append(start + _MARGIN + np.flatnonzero(is_minimum))
    return np.concatenate(positions)
