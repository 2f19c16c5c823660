"""Tiled pairwise comparison within groups, keeping task size bounded regardless of group size.

A large group is split into partitions, and each pair of partitions forms a tile. Members of the same
cluster (the `clan` column) need no comparison, so the partitions of a group's largest cluster are paired
only with the partitions of the remaining members.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.execution import materialize_as_parquet
from mailsift.llm.hot_keys import salted_join
from mailsift.llm.words import lengths_to_offsets


def node_partition_id(n_partitions: Column) -> Column:
    """Return the zero-based hash partition id of each `node`."""
    return F.pmod(F.xxhash64("node"), n_partitions)


def assign_partitions(
    members: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    cluster: Column,
    capacity: int,
) -> DataFrame:
    """Return the members that need comparing, with their partition `part` and its number of pairings, `n_met`.

    `members` is read twice and must have one row per `node` in each group. `cluster` may be null.
    Each partition has a total weight of about `capacity`, and member weights are capped at that value.
    """
    total_weight = F.sum(F.least(weight, F.lit(capacity))).alias("load")
    cluster_sizes = members.groupBy(*group_cols, cluster.alias("clan")).agg(
        F.count("*").alias("n_members"), total_weight
    )
    cluster_weight = F.when(F.col("clan").isNotNull(), F.col("load")).otherwise(0)
    group_sizes = cluster_sizes.groupBy(*group_cols).agg(
        F.sum("n_members").alias("n_members"),
        F.max_by("clan", cluster_weight).alias("inner_clan"),
        F.when(F.sum("load") > capacity, F.ceil(F.max(cluster_weight) / capacity))
        .otherwise(0)
        .alias("inner"),
        F.ceil((F.sum("load") - F.max(cluster_weight)) / capacity).alias("outer"),
    )
    n_members = F.col("n_members")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    with_sizes = salted_join(
        members,
        materialize_as_parquet(group_sizes.filter((n_members > 1) & (n_outer > 0))),
        group_cols,
        n_members,
        ["node"],
    )
    in_largest_cluster = (cluster == F.col("inner_clan")) & (n_inner > 0)
    partition_id = F.when(
        in_largest_cluster, n_outer + node_partition_id(n_inner)
    ).otherwise(node_partition_id(n_outer))
    n_pairings = F.when(in_largest_cluster, n_outer).otherwise(n_outer + n_inner)
    return with_sizes.select(
        *members.columns, partition_id.alias("part"), n_pairings.alias("n_met")
    )


def build_tiles(
    partitioned: DataFrame, group_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per tile: group key, partition ids `low` and `high`, and `members` with `node` and `fields`."""
    replicated = partitioned.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1))
    )
    tile_key = [
        *group_cols,
        F.least("part", "met").alias("low"),
        F.greatest("part", "met").alias("high"),
    ]
    return replicated.groupBy(*tile_key).agg(
        F.collect_list(F.struct("node", "part", *fields)).alias("members")
    )


def iter_tile_indices(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each tile, the indices of its two partitions in the batch's flattened `members`.

    Runs inside a task. When a partition is paired with itself, both sides are the same array.
    """
    partition_ids = tiles["members"].flatten().field("part").to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(tiles["members"]).to_numpy())
    for (start, end), low, high in zip(
        pairwise(offsets), tiles["low"].to_pylist(), tiles["high"].to_pylist()
    ):
        left = start + np.flatnonzero(partition_ids[start:end] == low)
        yield left, (
            left
            if low == high
            else start + np.flatnonzero(partition_ids[start:end] == high)
        )
