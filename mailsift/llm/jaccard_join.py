"""Jaccard similarity self-join on word shingles, using MinHash LSH.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never compared.
2. Nodes are shuffled by band hash. Each bucket with two or more nodes is identified by its leader, the
   minimum node id. Near-duplicates share many buckets but few leaders, so a text is shuffled once per
   leader instead of once per band. A Bloom filter drops texts with no bucket collisions before the shuffle.
3. Each candidate pair is verified on its full shingle sets, under the leader of its first matching band,
   in a tile of bounded size. A tile emits link counts and a spanning forest instead of individual pairs.
4. The forests are merged into clusters (connected components).

Comparing all pairs in an oversized bucket would be quadratic, so buckets that overlap heavily with it form a
dense group (the `crowd` column). `mailsift.llm.crowds` finds the exact links within each group, reading
each text once. Step 3 only handles pairs that do not share a dense group.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.bloom import BloomFilter
from mailsift.llm.components import connected_components, find_local_components
from mailsift.llm.crowds import LINK_SCHEMA, find_dense_group_links
from mailsift.llm.documents import DOC_KEY, key_columns, select_keyed_documents
from mailsift.llm.execution import (
    map_chunks,
    map_texts,
    checkpoint_and_clean_shuffles,
    materialize_as_parquet,
)
from mailsift.llm.hot_keys import salted_join
from mailsift.llm.minhash import (
    Banding,
    compute_band_hashes,
    choose_banding,
    compute_intersection_sizes,
    build_shingle_sets,
)
from mailsift.llm.tiles import (
    node_partition_id,
    assign_partitions,
    build_tiles,
    iter_tile_indices,
)
from mailsift.operators.frames import deduplicate_by_key

THRESHOLD = 0.8
SHINGLE_WORDS = 5
RECALL = 0.9999
MAX_HASHES = 128
PART_SHINGLES = 1 << 20

# Fixed overhead added to each member's shingle count. Bounds the members per partition, and thus the pairs per tile.
_MEMBER_WEIGHT = 1024
_NO_LEADER = -1
# A leader joins the dense group of the largest oversized bucket containing at least this fraction of its members.
_TIED_SHARE = 1 / 16


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Link and cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. There are no false positives. A pair
    exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    `part_shingles` controls the size of tiles and dense groups; it never causes a link found by LSH to be lost.

    Returns one row per input row: `doc_id`; `class_id`, the minimum id in the document's cluster; `n_links`,
    the number of other documents linked to it, including exact duplicates; and `kept`, true for the first
    document in each cluster.

    Texts with fewer than `shingle_words` words only match texts with the same words, and null, empty and blank
    texts form one cluster. Null ids sort last. Rows with the same id and text count as one document and all
    receive its result. Other columns are ignored, and empty input yields empty output. Texts are not truncated.
    """
    join = _JaccardJoin(docs, threshold, shingle_words, recall, part_shingles)
    links = join.links()
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clusters = join.classes(links).join(link_counts, "node", "left")
    n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    is_kept = (_document_struct() == F.col("first")).alias("kept")
    per_digest = materialize_as_parquet(
        clusters.select("digest", "copies", "first", n_links)
    )
    per_row = salted_join(join.signed, per_digest, ["digest"], F.col("copies"), DOC_KEY)
    return per_row.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per cluster, chosen from the rows that `find_near_duplicates` marks as `kept`.

    All columns are preserved. Edge cases are clustered as in that function, and empty input yields empty output.
    """
    join = _JaccardJoin(docs, threshold, shingle_words, recall, part_shingles)
    representatives = join.classes(join.links()).filter(
        F.col("document") == F.col("first")
    )
    kept_keys = materialize_as_parquet(
        representatives.select("document.*").select(*DOC_KEY)
    )
    duplicate_filter = BloomFilter.of_keys(
        materialize_as_parquet(join.signed.select(*DOC_KEY).exceptAll(kept_keys))
    )
    rows = docs.select(F.struct("*").alias("row"), *key_columns())
    deduplicated = deduplicate_by_key(
        duplicate_filter.passed(rows).join(kept_keys, list(DOC_KEY), "left_semi"),
        DOC_KEY,
    )
    return duplicate_filter.ruled_out(rows).unionByName(deduplicated).select("row.*")


class _JaccardJoin:
    """Materialized tables for one corpus: row signatures (`signed`), nodes, and LSH candidate nodes."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        recall: float,
        part_shingles: int,
    ):
        banding = choose_banding(threshold, recall, MAX_HASHES)
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._part_shingles = part_shingles
        documents = select_keyed_documents(docs)

        signature_fn = partial(
            _compute_signatures, shingle_words=shingle_words, banding=banding
        )
        schema = "digest binary, size int, bands array<bigint>"
        self.signed = materialize_as_parquet(
            map_texts(documents, signature_fn, schema, ["doc_id", *DOC_KEY]),
            compact=False,
        )
        signature_cols = (F.first(name).alias(name) for name in ("size", "bands"))
        by_digest = self.signed.dropDuplicates(DOC_KEY).groupBy("digest")
        nodes = by_digest.agg(
            F.min(_document_struct()).alias("document"),
            F.count("*").alias("copies"),
            *signature_cols
        )
        self._nodes = materialize_as_parquet(
            nodes.withColumn("node", F.monotonically_increasing_id()), compact=False
        )
        self._candidates = _candidates(self._nodes, banding, part_shingles)
        texts = deduplicate_by_key(
            BloomFilter.of_keys(self._candidates.select(*DOC_KEY)).passed(documents),
            DOC_KEY,
        )
        self._texts = texts.select(*DOC_KEY, F.make_valid_utf8("text").alias("text"))

    def links(self) -> DataFrame:
        """Return materialized `LINK_SCHEMA` rows that preserve the graph's connectivity and sum to its link counts."""
        is_oversized = F.col("largest.parts") > 1
        if self._candidates.filter(is_oversized).isEmpty():
            return self._verify(
                self._candidates.withColumn("crowd", F.lit(None).cast("bigint"))
            )

        leader_groups = _assign_dense_groups(
            _explode_by_leader(self._candidates), is_oversized
        )
        assigned = self._candidates.withColumn("leader", F.col("largest.leader"))
        assigned = salted_join(
            assigned, leader_groups, ["leader"], F.col("n_members"), ["node"], "left"
        )
        assigned = materialize_as_parquet(
            assigned.drop("leader", "n_members").withColumn(
                "crowd", F.col("home.bucket")
            )
        )
        is_voter = (F.col("largest") == F.col("home")) & (
            node_partition_id(F.col("home.parts")) == 0
        )
        dense_candidates = assigned.dropna(subset="crowd").join(
            self._texts, list(DOC_KEY)
        )
        members = checkpoint_and_clean_shuffles(
            dense_candidates.select(
                "crowd", "home.n", "node", "copies", is_voter.alias("is_voter"), "text"
            )
        )
        threshold = Fraction(self._threshold).limit_denominator()
        intra_group_links = materialize_as_parquet(
            find_dense_group_links(
                members, threshold, self._shingle_words, self._part_shingles
            )
        )
        return intra_group_links.unionByName(self._verify(assigned))

    def classes(self, links: DataFrame) -> DataFrame:
        """Return every node with the `first` document of its cluster."""
        components = connected_components(links.select("node", "root"))
        with_roots = self._nodes.drop("size", "bands").join(components, "node", "left")
        clustered = materialize_as_parquet(
            with_roots.withColumn("root", F.coalesce("root", "node"))
        )
        representatives = materialize_as_parquet(
            clustered.groupBy("root").agg(
                F.min("document").alias("first"), F.count("*").alias("n_nodes")
            )
        )
        return salted_join(
            clustered, representatives, ["root"], F.col("n_nodes"), ["node"]
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Verify each leader's candidate pairs and return the links, skipping pairs in the same dense group."""
        partitioned = assign_partitions(
            _explode_by_leader(candidates),
            ["leader"],
            F.col("weight"),
            F.col("crowd"),
            self._part_shingles,
        )
        tiles = build_tiles(
            partitioned.join(self._texts, list(DOC_KEY)),
            ["leader"],
            ["crowd", "copies", "leaders", "text"],
        )
        verify_fn = partial(
            _verify, threshold=self._threshold, shingle_words=self._shingle_words
        )
        return materialize_as_parquet(map_chunks(tiles, verify_fn, LINK_SCHEMA))


def _document_struct() -> Column:
    return F.struct(*DOC_KEY, "doc_id")


def _compute_signatures(texts: pa.Array, shingle_words: int, banding: Banding) -> dict:
    shingle_sets = build_shingle_sets(texts, shingle_words)
    return {
        "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
        "size": [len(shingle_set) for shingle_set in shingle_sets],
        "bands": list(compute_band_hashes(shingle_sets, banding)),
    }


def _candidates(nodes: DataFrame, banding: Banding, part_shingles: int) -> DataFrame:
    """Return nodes that share a bucket, with their `largest` shared bucket and per-band bucket `leaders`."""
    nodes = nodes.withColumn(
        "weight", F.least(F.col("size") + _MEMBER_WEIGHT, F.lit(part_shingles))
    )
    buckets = nodes.select(
        "node", "weight", F.posexplode("bands").alias("band", "bucket")
    )
    size_cols = F.ceil(F.sum("weight") / part_shingles).alias("parts"), F.count(
        "*"
    ).alias("n")
    shared_buckets = materialize_as_parquet(
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), *size_cols)
        .filter(F.col("n") > 1)
    )
    prefiltered = BloomFilter.of_keys(shared_buckets.select("bucket")).passed(buckets)
    leader_by_band = F.map_from_entries(
        F.collect_list(F.struct("band", "leader"))
    ).alias("by_band")
    largest_bucket = F.max(F.struct("parts", "n", "leader", "bucket")).alias("largest")
    node_leaders = (
        salted_join(prefiltered, shared_buckets, ["bucket"], F.col("n"), ["node"])
        .groupBy("node")
        .agg(leader_by_band, largest_bucket)
    )
    leaders = F.array(
        *(
            F.coalesce(F.col("by_band")[band], F.lit(_NO_LEADER))
            for band in range(banding.bands)
        )
    )
    columns = (
        "node",
        "document.*",
        "copies",
        "weight",
        "largest",
        leaders.alias("leaders"),
    )
    return materialize_as_parquet(nodes.join(node_leaders, "node").select(*columns))


def _explode_by_leader(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and distinct `leader`."""
    return candidates.withColumn(
        "leader", F.explode(F.array_distinct(F.array_remove("leaders", _NO_LEADER)))
    )


def _assign_dense_groups(members: DataFrame, is_oversized: Column) -> DataFrame:
    """Map each eligible leader to `home`, the oversized bucket that identifies its dense group.

    The grouping does not affect the resulting links. This heuristic keeps variants of a text together, since their
    largest bucket overlaps all their other buckets, without merging two groups when a few texts quote both.
    """
    overlaps = members.groupBy(
        "leader", F.when(is_oversized, F.col("largest")).alias("home")
    ).count()
    overlaps = overlaps.withColumn(
        "n_members", F.sum("count").over(Window.partitionBy("leader"))
    )
    eligible = overlaps.filter(
        F.col("home").isNotNull() & (F.col("count") >= _TIED_SHARE * F.col("n_members"))
    )
    return materialize_as_parquet(
        eligible.groupBy("leader", "n_members").agg(F.max("home").alias("home"))
    )


def _verify(tiles: pa.RecordBatch, threshold: float, shingle_words: int) -> dict:
    """Return the component root (minimum node id) and linked document count for each linked node in each tile.

    Pairs in the same dense group are skipped.
    """
    members = tiles["members"].flatten()
    node_ids, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
    group_ids = (
        members.field("crowd").dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    leaders = members.field("leaders").flatten().to_numpy().reshape(len(members), -1)
    shingle_sets = build_shingle_sets(members.field("text"), shingle_words)

    pairs = [np.empty((2, 0), np.int64)]
    for (left, right), leader in zip(
        iter_tile_indices(tiles), tiles["leader"].to_pylist()
    ):
        is_candidate = _first_shared_leaders(leaders[left], leaders[right]) == leader
        is_candidate &= np.not_equal.outer(group_ids[left], group_ids[right]) | (
            group_ids[right] < 0
        )
        if left is right:
            is_candidate = np.triu(is_candidate, 1)
        if is_candidate.any():
            left_matches, right_matches = np.nonzero(
                is_candidate & _are_similar(shingle_sets, left, right, threshold)
            )
            pairs.append(np.stack([left[left_matches], right[right_matches]]))

    src, dst = np.concatenate(pairs, axis=1)
    n_links = np.bincount(src, copies[dst], len(node_ids)) + np.bincount(
        dst, copies[src], len(node_ids)
    )
    roots = find_local_components(node_ids, src, dst)
    is_linked = n_links > 0
    return {
        "node": node_ids[is_linked],
        "root": roots[is_linked],
        "n_links": n_links[is_linked].astype(np.int64),
    }


def _first_shared_leaders(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the bucket leader of the first matching band for each (left, right) pair."""
    band_matches = (left[:, None, :] == right[None, :, :]) & (right != _NO_LEADER)
    return np.where(
        band_matches.any(axis=2),
        np.take_along_axis(left, band_matches.argmax(axis=2), axis=1),
        _NO_LEADER,
    )


def _are_similar(
    shingle_sets: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    left_sets = [shingle_sets[row] for row in left]
    right_sets = [shingle_sets[row] for row in right]
    intersection_sizes = compute_intersection_sizes(left_sets, right_sets)
    return (
        intersection_sizes
        / (
            np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
            - intersection_sizes
        )
        >= threshold
    )
