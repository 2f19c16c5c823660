"""Word shingling and MinHash LSH banding for a chunk of texts."""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailsift.llm.words import lengths_to_offsets, mix_hash64, word_hashes


class Banding(NamedTuple):
    """LSH parameters for a MinHash signature of `bands` bands with `rows` hashes each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the most rows per band that still achieve `recall` at `threshold`, to minimize false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            band_miss_prob = 1 - threshold**rows
            return Banding(
                (
                    math.ceil(math.log(1 - recall, band_miss_prob))
                    if band_miss_prob
                    else 1
                ),
                rows,
            )
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_words` words.

    A shorter or empty text yields a single shingle containing all of its words.
    """
    words, offsets = word_hashes(texts)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_words), 0)
    n_windows = len(padded) - shingle_words + 1
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(shingle_words):
        hashes = mix_hash64(hashes + padded[offset : offset + n_windows])
    shingle_sets = []
    for start, end in pairwise(
        (offsets + shingle_words * np.arange(len(offsets))).tolist()
    ):
        shingles = np.sort(hashes[start : max(start + 1, end - 2 * shingle_words + 1)])
        shingle_sets.append(
            shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        )
    return shingle_sets


def compute_band_hashes(shingle_sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return 64-bit hashes with one row per set and one column per band. Each hash includes its band index."""
    shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    starts = lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])[:-1]
    # The shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64).reshape(
        banding
    )
    multipliers = mix_hash64(mix_hash64(seeds)).astype(np.uint32) | np.uint32(1)
    band_hashes = []
    for band_index, band_multipliers in enumerate(multipliers):
        band_hash = np.full(len(shingle_sets), band_index + 1, np.uint64)
        for multiplier in band_multipliers:
            band_hash = mix_hash64(band_hash) + np.minimum.reduceat(
                shingles * multiplier, starts
            )
        band_hashes.append(band_hash)
    return np.stack(band_hashes, axis=1).view(np.int64)


def find_majority_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def compute_intersection_sizes(
    left: Sequence[np.ndarray],
    right: Sequence[np.ndarray],
    column_batch_size: int = 4096,
) -> np.ndarray:
    """Return the exact intersection size for every (left, right) pair of sets."""
    shingle_sets = [*left, *right]
    sizes = np.zeros((len(left), len(right)), np.int64)
    shingles = np.concatenate(shingle_sets)
    if not len(shingles):
        return sizes
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    shingle_ids = np.cumsum(np.concatenate([[False], shingles[1:] != shingles[:-1]]))
    # Only shingles present on both sides contribute. Each becomes a column of an incidence matrix.
    left_counts = np.bincount(shingle_ids, set_indices < len(left))
    is_shared = (left_counts > 0) & (left_counts < np.bincount(shingle_ids))
    column_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    set_indices = set_indices[is_shared[shingle_ids]]

    n_columns = int(is_shared.sum())
    for first_column in range(0, n_columns, column_batch_size):
        start, end = np.searchsorted(
            column_indices, [first_column, first_column + column_batch_size]
        )
        incidence = np.zeros(
            (len(shingle_sets), min(column_batch_size, n_columns - first_column)),
            np.float32,
        )
        incidence[set_indices[start:end], column_indices[start:end] - first_column] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
