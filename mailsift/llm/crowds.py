"""Exact similarity join within dense groups: similar texts, such as form letters, too numerous to compare pairwise.

Each member is encoded as the symmetric difference between its shingles and the group's centroid. This is lossless,
because two sets differ exactly where their differences do. For a threshold t, a member A with difference D has
excess (1 + t) |D| - (1 - t) |A|, and two members are linked if and only if

    the sum of their excesses <= 2 (1 + t) x the number of shingles that their differences share.

This overlap is accumulated in steps, and a link is counted at the first step that satisfies the inequality:

1. Zero overlap. These links follow from set sizes alone, which fully resolves a tightly clustered group.
2. Common shingles, which occur in many members' differences, all in one step.
3. Rare shingles, in descending order of frequency. Only the few members that contain them are compared.

A prefix filter skips a member at any step where even a full overlap of its shingles so far would be too small.
Members with identical profiles at a step are compared through one representative. The remaining candidates are
compared pairwise, using the short differences rather than the texts.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.components import find_local_components
from mailsift.llm.execution import map_chunks, materialize_as_parquet
from mailsift.llm.hot_keys import salted_join
from mailsift.llm.minhash import (
    find_majority_shingles,
    compute_intersection_sizes,
    build_shingle_sets,
)
from mailsift.llm.tiles import assign_partitions, build_tiles, iter_tile_indices

LINK_SCHEMA = "node bigint, root bigint, n_links bigint"

_BY_SIZE, _COMMON, _RARE = range(3)
# A shingle is rare if it is in the difference of at most one in this many members.
_RARITY_FACTOR = 64
_STEP_KEY = ["crowd", "step", "holders"]
_PROFILE_KEY = [*_STEP_KEY, "excess", "earlier", "added"]
# Fixed weight added to each member's shingle count. It bounds the members per partition, and so the pairs per tile.
_MEMBER_WEIGHT = 32
_PAIR_BLOCK_SIZE = 1024
_TEXTS_PER_SALT = 256


def find_dense_group_links(
    members: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    shingles_per_partition: int,
) -> DataFrame:
    """Return `LINK_SCHEMA` rows that preserve the connectivity and total counts of the links within each dense group.

    `members` is a materialized table of `node`, its `text`, the number of `copies` it represents, its single group
    (`crowd`), and the approximate group size `n`. The centroid is the majority shingles of the members sampled by
    `is_voter`, which must fit in one task. Any set is a valid centroid: the sample, `n` and
    `shingles_per_partition` do not affect the result.
    """
    differences = _compute_differences(members, threshold, shingle_words)
    gain = 2 * (threshold.denominator + threshold.numerator)
    member_steps = materialize_as_parquet(
        _steps(differences, gain).withColumn(
            "looks", F.unhex(F.md5(F.to_json(F.struct(*_PROFILE_KEY))))
        )
    )
    profile_aggs = (
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("n_alike"),
    )
    profiles = materialize_as_parquet(
        member_steps.groupBy("looks", *_PROFILE_KEY).agg(*profile_aggs)
    )

    weight = F.size("earlier") + F.size("added") + _MEMBER_WEIGHT
    is_linked_by_size = (F.col("step") != _BY_SIZE) & (F.col("excess") <= 0)
    partitioned = assign_partitions(
        profiles.drop("looks"),
        _STEP_KEY,
        weight,
        F.when(is_linked_by_size, 0),
        shingles_per_partition,
    )
    tiles = build_tiles(
        partitioned, _STEP_KEY, ["copies", "excess", "earlier", "added"]
    )
    links = materialize_as_parquet(
        map_chunks(
            tiles,
            partial(_link_tiles, gain=gain),
            f"{LINK_SCHEMA}, step bigint, holders bigint",
        )
    )
    forest_edges = links.select("node", "root", F.lit(0).alias("n_links"))
    return _propagate_links(links, profiles, member_steps, gain).unionByName(
        forest_edges
    )


def _compute_differences(
    members: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Compute each member's `difference` from its group's centroid, and its `excess` scaled to an integer."""

    def compute_centroids(chunk: pa.RecordBatch) -> dict:
        centroids = [
            find_majority_shingles(
                build_shingle_sets(texts.values, shingle_words)
            ).tobytes()
            for texts in chunk["texts"]
        ]
        return {
            "crowd": chunk["crowd"],
            "n_members": chunk["n_members"],
            "centre": centroids,
        }

    def diff_against_centroids(chunk: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
        centroids = (
            np.frombuffer(centroid, np.uint64)
            for centroid in chunk["centre"].to_pylist()
        )
        differences = [
            np.setxor1d(*pair, assume_unique=True).view(np.int64)
            for pair in zip(shingle_sets, centroids)
        ]
        den = threshold.denominator
        num = threshold.numerator
        excess = [
            (den + num) * len(diff) - (den - num) * len(shingles)
            for shingles, diff in zip(shingle_sets, differences)
        ]
        diff_cols = {"excess": excess, "difference": differences}
        return {
            name: chunk[name] for name in ("crowd", "n", "node", "copies")
        } | diff_cols

    # A group with no sampled members uses the empty text as its centroid.
    sample_texts = F.collect_list(F.when(F.col("is_voter"), F.col("text")))
    texts = F.when(F.size(sample_texts) > 0, sample_texts).otherwise(F.array(F.lit("")))
    group_samples = members.groupBy("crowd").agg(
        texts.alias("texts"), F.count("*").alias("n_members")
    )
    centroids = materialize_as_parquet(
        map_chunks(
            group_samples,
            compute_centroids,
            "crowd bigint, n_members bigint, centre binary",
        )
    )
    with_centroids = salted_join(
        members,
        centroids,
        ["crowd"],
        F.col("n_members"),
        ["node"],
        rows_per_salt=_TEXTS_PER_SALT,
    )
    schema = "crowd bigint, n bigint, node bigint, copies bigint, excess bigint, difference array<bigint>"
    return materialize_as_parquet(
        map_chunks(with_centroids, diff_against_centroids, schema)
    )


def _steps(differences: DataFrame, gain: int) -> DataFrame:
    """Return a row per member and step that may yield a link, with the shingles `added` there and in `earlier` steps.

    Rare shingles that occur in exactly the same members share a step, and `holders` is a hash of those members.
    """
    excess = F.col("excess")
    group_size = F.col("n")
    doc_freq = F.col("n_holders")
    postings = differences.select(
        "crowd",
        "n",
        "node",
        "copies",
        "excess",
        F.explode("difference").alias("shingle"),
    )
    posting_aggs = F.count("*").alias("n_holders"), F.bit_xor(F.xxhash64("node")).alias(
        "holders"
    )
    excess_bounds = F.min(excess).alias("least"), F.max(excess).alias("most")
    is_rare = doc_freq * _RARITY_FACTOR <= group_size
    step = F.when(is_rare, _RARE + group_size - doc_freq).otherwise(_COMMON)
    shingle_stats = postings.groupBy("crowd", "n", "shingle").agg(
        *posting_aggs, *excess_bounds
    )
    shared_shingles = shingle_stats.filter((doc_freq > 1) & (F.col("most") > 0))
    shared_shingles = materialize_as_parquet(
        shared_shingles.withColumns(
            {"step": step, "holders": F.when(is_rare, F.col("holders")).otherwise(0)}
        )
    )

    prefix_window = (
        Window.partitionBy("node")
        .orderBy("step", "holders")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_bounds = F.min("least").alias("least"), F.max("most").alias("most")
    shingle_steps = (
        salted_join(
            postings.drop("n"),
            shared_shingles.drop("n"),
            ["crowd", "shingle"],
            doc_freq,
            ["node"],
        )
        .repartition("node")
        .groupBy("node", "copies", "excess", *_STEP_KEY)
        .agg(F.sort_array(F.collect_list("shingle")).alias("added"), *candidate_bounds)
        .withColumn("earlier", F.flatten(F.collect_list("added").over(prefix_window)))
        .filter(excess + F.col("most") > 0)
        .filter(F.size("earlier") + F.size("added") >= (excess + F.col("least")) / gain)
    )
    empty_array = F.array().cast("array<bigint>")
    size_step_cols = {
        "step": F.lit(_BY_SIZE),
        "holders": F.lit(0),
        "earlier": empty_array,
        "added": empty_array,
    }
    columns = ["node", "copies", *_PROFILE_KEY]
    return shingle_steps.select(columns).union(
        differences.withColumns(size_step_cols).select(columns)
    )


def _link_tiles(tiles: pa.RecordBatch, gain: int) -> dict:
    """Return, per tile and member linked at its step, the smallest reachable node and the number of linked copies."""
    members = tiles["members"].flatten()
    node, copies, excess = (
        members.field(name).to_numpy() for name in ("node", "copies", "excess")
    )
    earlier, added = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("earlier", "added")
    )
    tile_indices = tiles["members"].value_parent_indices().to_numpy()
    step, holders = (
        tiles[name].to_numpy()[tile_indices] for name in ("step", "holders")
    )

    n_links = np.zeros(len(node), np.int64)
    forest_edges = [np.empty((2, 0), np.int64)]
    for left, right in (
        block_pair
        for sides in iter_tile_indices(tiles)
        for block_pair in _iter_block_pairs(*sides)
    ):
        deficit = np.add.outer(
            excess[left], excess[right]
        ) - gain * compute_intersection_sizes(earlier[left], earlier[right])
        is_link = (deficit > 0) | (step[left[0]] == _BY_SIZE)
        is_link &= deficit <= gain * compute_intersection_sizes(
            added[left], added[right]
        )
        src, dst = np.nonzero(np.triu(is_link, 1) if left is right else is_link)
        if len(src):
            n_links[left] += np.bincount(src, copies[right][dst], len(left)).astype(
                np.int64
            )
            n_links[right] += np.bincount(dst, copies[left][src], len(right)).astype(
                np.int64
            )
            row_indices = np.concatenate([left, right])
            forest_edges.append(
                np.stack(
                    [
                        row_indices,
                        find_local_components(row_indices, src, len(left) + dst),
                    ]
                )
            )
    root = find_local_components(node, *np.concatenate(forest_edges, axis=1))
    output_cols = {
        "node": node,
        "root": root,
        "n_links": n_links,
        "step": step,
        "holders": holders,
    }
    return {name: values[n_links > 0] for name, values in output_cols.items()}


def _iter_block_pairs(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def split_blocks(indices: np.ndarray) -> list[np.ndarray]:
        return [
            indices[start : start + _PAIR_BLOCK_SIZE]
            for start in range(0, len(indices), _PAIR_BLOCK_SIZE)
        ]

    return (
        combinations_with_replacement(split_blocks(left), 2)
        if left is right
        else product(split_blocks(left), split_blocks(right))
    )


def _propagate_links(
    links: DataFrame, profiles: DataFrame, member_steps: DataFrame, gain: int
) -> DataFrame:
    """Propagate each representative's links to all members with its profile, and add the links among those members."""
    deficit = 2 * F.col("excess") - gain * F.size("earlier").cast("bigint")
    are_linked = ((deficit > 0) | (F.col("step") == _BY_SIZE)) & (
        deficit <= gain * F.size("added").cast("bigint")
    )
    link_aggs = F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    cross_profile_links = links.groupBy("node", "step", "holders").agg(*link_aggs)
    totals = profiles.join(
        cross_profile_links, ["node", "step", "holders"], "left"
    ).select(
        "looks",
        "n_alike",
        F.coalesce("root", "node").alias("root"),
        are_linked.alias("are_linked"),
        (
            F.zeroifnull("n_links") + F.when(are_linked, F.col("copies")).otherwise(0)
        ).alias("total"),
    )
    linked_profiles = materialize_as_parquet(totals.filter(F.col("total") > 0))
    member_links = salted_join(
        member_steps.select("looks", "node", "copies"),
        linked_profiles,
        ["looks"],
        F.col("n_alike"),
        ["node"],
    )
    own_copies = F.when(F.col("are_linked"), F.col("copies")).otherwise(0)
    return member_links.select(
        "node", "root", (F.col("total") - own_copies).alias("n_links")
    )
