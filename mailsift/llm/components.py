"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.execution import materialize_as_parquet
from mailsift.llm.hot_keys import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two integer columns. Each step is a per-node minimum and a salted join, so no task collects
    a node's neighbours, and the number of steps is logarithmic in the component size.
    """
    src, dst = edges.columns
    links = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = links.filter(F.col("node") != F.col("root"))
    while True:
        links = materialize_as_parquet(_small_star(links))
        endpoints = _aggregate_endpoints(links)
        # Converged once every component is a star: a node that has a root has no other link.
        if (
            endpoints.filter(
                F.col("least").isNotNull() & (F.col("n_links") > 1)
            ).count()
            == 0
        ):
            return links
        links = _large_star(links, endpoints)


def find_local_components(
    node_ids: np.ndarray, src_indices: np.ndarray, dst_indices: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each row's component, computed within a task. Edges are pairs of row indices."""
    order = np.argsort(node_ids)
    labels = np.argsort(order)
    while (labels[src_indices] != labels[dst_indices]).any():
        min_labels = np.minimum(labels[src_indices], labels[dst_indices])
        for indices in (src_indices, dst_indices):
            np.minimum.at(labels, order[labels[indices]], min_labels)
        labels = labels[order[labels]]
    return node_ids[order[labels]]


def _aggregate_endpoints(links: DataFrame) -> DataFrame:
    """Return each endpoint (`end`) with its degree (`n_links`) and its smallest root (`least`), if it has one."""
    endpoints = (
        links.select("node", "root")
        .union(links.select("root", F.lit(None)))
        .toDF("end", "root")
    )
    return materialize_as_parquet(
        endpoints.groupBy("end").agg(
            F.min("root").alias("least"), F.count("*").alias("n_links")
        )
    )


def _large_star(links: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = salted_join(
        links,
        endpoints.withColumnRenamed("end", "root"),
        ["root"],
        F.col("n_links"),
        ["node"],
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = materialize_as_parquet(
        links.groupBy("node").agg(
            F.min("root").alias("least"), F.count("*").alias("n_links")
        )
    )
    joined = salted_join(links, min_roots, ["node"], F.col("n_links"), ["root"])
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()
