"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each with a small search radius, such that any two close fingerprints
are within that radius in at least one segment. Each segment has a lookup table. A search enumerates the
Hamming ball around the segment value, fetches candidates from the table, and verifies the full distance.

Tables are sharded by the segment's leading bits, so the ball is enumerated in two steps: flipping the leading
bits routes a block of fingerprints to neighbouring shards, and flipping the rest gives the keys to look up
there. Skewed shards are split into blocks that are compared pairwise, so no task holds more than two at a time.
"""

import math
from functools import cache, partial
from itertools import accumulate, combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.llm.components import find_local_components
from mailsift.llm.execution import map_chunks, checkpoint_and_clean_shuffles
from mailsift.llm.hot_keys import salted_join

BITS = 64
BLOCK_SIZE = 1 << 15
# Beyond this distance, unrelated fingerprints collide so often that indexing no longer helps.
MAX_DISTANCE = 16

_SHARD_KEY = ["segment", "shard"]
_BLOCK_KEY = [*_SHARD_KEY, "part"]
# One probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
# Target maximum fingerprints per shard, low enough that a shard skewed by near-duplicates still fits in one block.
_SHARD_SIZE = 1024
# Bounds the number of candidate pairs a task holds in memory at once.
_PIECE_SIZE = 1024


class Segment(NamedTuple):
    """A range of `width` bits at offset `start`, searched within `radius`. The top `shard_bits` are the shard ID."""

    start: int
    width: int
    radius: int
    shard_bits: int

    @property
    def key_bits(self) -> int:
        """Number of bits in the lookup key within a shard."""
        return self.width - self.shard_bits

    def shard(self, fingerprint: Column) -> Column:
        """Return the shard ID of a fingerprint."""
        return F.shiftrightunsigned(fingerprint, self.start + self.key_bits).bitwiseAND(
            (1 << self.shard_bits) - 1
        )

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's lookup key within its shard."""
        return fingerprints >> np.uint64(self.start) & np.uint64(
            (1 << self.key_bits) - 1
        )


def plan_segments(
    max_distance: int, n_fingerprints: int, block_size: int = BLOCK_SIZE
) -> list[Segment]:
    """Choose the segments that minimize probe and verification cost. Larger inputs get fewer, wider segments.

    Every plan has full recall, because exceeding all the radii takes more than `max_distance` bit flips.
    """
    shard_bits = (2 * n_fingerprints // min(block_size, _SHARD_SIZE)).bit_length()

    def build_segments(count: int) -> list[Segment]:
        widths, radii = (
            _split_evenly(total, count) for total in (BITS, max_distance + 1 - count)
        )
        starts = accumulate(widths, initial=0)
        return [
            Segment(*segment, min(shard_bits, segment[1]))
            for segment in zip(starts, widths, radii)
        ]

    def estimate_cost(segment: Segment) -> float:
        n_probes = sum(
            math.comb(segment.width, n_flips) for n_flips in range(segment.radius + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**segment.width)

    return min(
        map(build_segments, range(1, max_distance // 2 + 2)),
        key=lambda segments: sum(map(estimate_cost, segments)),
    )


def find_spanning_links(
    fingerprints_df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (`node`, `root`) edges that form the same connected components as all pairs within `max_distance`.

    `fingerprints_df` must be materialized and have a unique, non-null bigint `fingerprint` column.
    `block_size` does not affect the resulting components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must lie between 0 and {MAX_DISTANCE} bits, not {max_distance}"
        )
    segments = plan_segments(max_distance, fingerprints_df.count(), block_size)
    shards = F.posexplode(
        F.array(*(segment.shard(F.col("fingerprint")) for segment in segments))
    )
    entries_df = fingerprints_df.select("fingerprint", shards.alias(*_SHARD_KEY))
    skewed_shards_df = checkpoint_and_clean_shuffles(
        entries_df.groupBy(*_SHARD_KEY).count().filter(F.col("count") > block_size)
    )
    n_parts = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))
    blocks_df = checkpoint_and_clean_shuffles(
        salted_join(
            entries_df,
            skewed_shards_df,
            _SHARD_KEY,
            F.col("count"),
            ["fingerprint"],
            "left",
        )
        .groupBy(*_SHARD_KEY, F.pmod(F.xxhash64("fingerprint"), n_parts).alias("part"))
        .agg(F.collect_list("fingerprint").alias("table"))
    )

    # Distance is symmetric, so for each pair of blocks only the earlier one probes the later one.
    probes_df = blocks_df.toDF("segment", "own_shard", "own_part", "probes")
    shard_masks = [
        hamming_ball(segment.shard_bits, segment.radius).tolist()
        for segment in segments
    ]
    target_shards_df = (
        probes_df.drop("probes")
        .withColumn(
            "flips",
            F.explode(
                collection_literal(shard_masks, "array<array<bigint>>")[
                    F.col("segment")
                ]
            ),
        )
        .withColumn("shard", F.col("own_shard").bitwiseXOR(F.col("flips")))
        .filter(F.col("shard") >= F.col("own_shard"))
        .join(skewed_shards_df, _SHARD_KEY, "left")
    )
    first_part = F.when(F.col("flips") == 0, F.col("own_part")).otherwise(0)
    tiles_df = (
        target_shards_df.join(probes_df, ["segment", "own_shard", "own_part"])
        .withColumn("part", F.explode(F.sequence(first_part, n_parts - 1)))
        .join(blocks_df.hint("merge"), _BLOCK_KEY)
        .select("segment", "flips", "probes", "table")
    )
    return map_chunks(
        tiles_df,
        partial(_link_tiles, segments=segments, max_distance=max_distance),
        "node bigint, root bigint",
    )


def hamming_ball(width: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius` of the lowest `width` bits."""
    bits = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(flips)
            for count in range(radius + 1)
            for flips in combinations(bits, count)
        ],
        np.uint64,
    )


def _split_evenly(total: int, count: int) -> list[int]:
    return [total // count + (i < total % count) for i in range(count)]


def _link_tiles(
    tiles: pa.RecordBatch, segments: list[Segment], max_distance: int
) -> dict:
    """Return a spanning forest of the verified pairs in each tile (a pair of blocks)."""
    get_masks = cache(hamming_ball)
    nodes = []
    roots = []
    for segment_index, flips, *blocks in zip(*tiles.columns):
        segment = segments[segment_index.as_py()]
        probes, table = (block.values.to_numpy().view(np.uint64) for block in blocks)
        masks = get_masks(segment.key_bits, segment.radius - flips.as_py().bit_count())
        fingerprints = np.concatenate([probes, table]).view(np.int64)
        component_roots = fingerprints[
            _find_block_components(probes, table, segment, masks, max_distance)
        ]
        nodes.append(fingerprints[component_roots != fingerprints])
        roots.append(component_roots[component_roots != fingerprints])
    return {"node": np.concatenate(nodes), "root": np.concatenate(roots)}


def _find_block_components(
    probes: np.ndarray,
    table: np.ndarray,
    segment: Segment,
    masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Label each entry of `probes` followed by `table` with the lowest index in its connected component.

    Large blocks are compared in chunks. Near-duplicates quickly merge into one large component, and
    lookups between its members can then be skipped.
    """
    fingerprints = np.concatenate([probes, table])
    keys = segment.keys(fingerprints)
    indices = np.arange(len(fingerprints))
    chunks = (
        np.array_split(side, -(-len(side) // _PIECE_SIZE))
        for side in np.split(indices, [len(probes)])
    )
    labels = indices
    in_largest = np.zeros(len(fingerprints), bool)
    for probe_rows, table_rows in product(
        *([chunk[np.argsort(keys[chunk])] for chunk in side] for side in chunks)
    ):
        searches = (probe_rows[~in_largest[probe_rows]], table_rows), (
            table_rows[~in_largest[table_rows]],
            probe_rows[in_largest[probe_rows]],
        )
        src, dst = np.concatenate(
            [_fetch(keys, masks, *search) for search in searches], axis=1
        )
        is_match = (
            np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= max_distance
        )
        src = labels[src[is_match]]
        dst = labels[dst[is_match]]
        if (needs_merge := src != dst).any():
            labels = find_local_components(indices, src[needs_merge], dst[needs_merge])[
                labels
            ]
            in_largest = labels == np.bincount(labels).argmax()
    return labels


def _fetch(
    keys: np.ndarray, masks: np.ndarray, asking: np.ndarray, listed: np.ndarray
) -> np.ndarray:
    """Pair each `asking` row with every `listed` row in its key's Hamming ball. `listed` must be sorted by key."""
    probe_keys = np.bitwise_xor.outer(keys[asking], masks).ravel()
    low, high = (
        np.searchsorted(keys[listed], probe_keys, side) for side in ("left", "right")
    )
    probe_indices = np.repeat(np.arange(len(probe_keys)), high - low)
    match_indices = (
        np.arange(len(probe_indices)) + (high - np.cumsum(high - low))[probe_indices]
    )
    return np.stack([asking[probe_indices // len(masks)], listed[match_indices]])
