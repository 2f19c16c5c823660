"""Suffix array construction and longest previous factors (LPF) for a single block of bytes."""

import numpy as np


def longest_previous_factors(
    data: np.ndarray, is_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return, for each start position, the length of its longest match with an earlier start, capped at `depth`.

    `is_start` and the result have one entry per position with at least `depth` bytes remaining. The result
    is 0 where `is_start` is false. The earlier suffix with the longest common prefix is the nearest one in
    suffix order, so only the previous and next smaller positions need to be compared.
    """
    order, ranks = sort_suffixes(data, depth)
    suffixes = order[is_start[order]].astype(np.int32)
    factors = np.zeros(len(is_start), np.int32)
    for scan_order in (suffixes, suffixes[::-1].copy()):
        previous_smaller = find_previous_smaller(scan_order)
        matched = np.flatnonzero(previous_smaller >= 0)
        later = scan_order[matched]
        earlier = scan_order[previous_smaller[matched]]
        factors[later] = np.maximum(
            factors[later], _common_prefix_lengths(data, ranks, later, earlier, depth)
        )
    return factors


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of at least `depth` bytes by their first `depth` bytes, returning the order and dense ranks.

    Uses prefix doubling, combining more than two ranks per step when they fit in one sort key.
    """
    position_bits = len(data).bit_length()
    ranks, width = data.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        next_width = min(depth, width * max(2, (63 - position_bits) // rank_bits))
        count = len(data) - next_width + 1
        keys = ranks[:count].copy()
        for offset in range(width, next_width, width):
            keys <<= rank_bits
            keys |= ranks[min(offset, next_width - width) :][:count]
        order, keys = _sort_with_indices(keys, position_bits)
        ranks = np.zeros(count, np.int64)
        width = next_width
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        if width == depth:
            return order, ranks


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if there is none.

    `values` must be distinct and non-negative. Distant matches are found by exponential then binary search.
    """
    # minima[i] is the minimum of the `width` values before index i, or -1 if there are fewer.
    minima = np.concatenate([[-1], values[:-1]], dtype=values.dtype)
    width = 1
    unresolved = np.flatnonzero(minima > values)
    levels = []
    while len(unresolved):
        levels.append((width, minima, unresolved))
        minima = np.concatenate(
            [minima[:width], np.minimum(minima[width:], minima[:-width])]
        )
        unresolved = unresolved[minima[unresolved] > values[unresolved]]
        width = 2 * width
    indices = np.arange(len(values))
    for width, minima, unresolved in reversed(levels):
        indices[unresolved] -= width * (
            minima[indices[unresolved]] > values[unresolved]
        )
    return indices - 1


def _sort_with_indices(
    keys: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Packing indices into the keys is several times faster than argsort."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << position_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << position_bits) - 1), packed >> position_bits


def _common_prefix_lengths(
    data: np.ndarray, ranks: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix pair's common prefix length, up to `depth`. Unequal pairs are compared 8 bytes at a time."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
    )
    lengths = np.full(len(left), depth, np.int32)
    pairs = np.flatnonzero(ranks[left] != ranks[right])
    offset = 0
    while len(pairs):
        difference = (
            uint64_view[left[pairs] + offset] ^ uint64_view[right[pairs] + offset]
        )
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        lengths[pairs] = equal_bytes.astype(np.int32) + offset
        pairs, offset = pairs[difference == 0], offset + 8
    return lengths
