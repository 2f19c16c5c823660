"""Tests for SimHash and its multi-index search against an all-pairs comparison. All test data is synthetic."""

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mailsift.llm import hamming
from mailsift.llm.simhash import find_components, group_fingerprints, simhash_documents
from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def all_pairs_components(fingerprints: dict, max_distance: int = 4) -> dict:
    ids = sorted(fingerprints, key=lambda doc_id: (doc_id is None, doc_id))
    values = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    components = {}
    for root, doc_id in enumerate(ids):
        stack = [root]
        while stack:
            if ids[node := stack.pop()] not in components:
                components[ids[node]] = doc_id
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[node]) <= max_distance
                ).tolist()
    return components


def collect_components(spark, fingerprints: list[int], *args) -> dict:
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed)), "doc_id bigint, fingerprint bigint"
    )
    return dict(
        group_fingerprints(fingerprints_df, *args)
        .select("doc_id", "component_id")
        .collect()
    )


def flip_random_bits(
    rng: random.Random, value: int, n_bits: int, positions=range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


def make_boundary_pairs(distance: int) -> list[int]:
    """Return a flat list of fingerprint pairs that differ in `distance` or `distance + 1` bits, scattered or clustered."""
    rng, values = random.Random(distance), []
    for i in range(600):
        start = rng.randrange(52)
        positions = range(start, start + 12) if i % 3 == 0 else range(64)
        values += [
            base := rng.getrandbits(64),
            flip_random_bits(rng, base, distance + i % 2, positions),
        ]
    return values


def test_edge_cases_and_near_duplicates_match_reference_fingerprints_and_components(
    spark,
):
    base = generate_text(9, 600).split()
    edited = [
        " ".join([*base[:pos], "X", *base[pos + pos % 9 :]])
        for pos in range(0, 600, 10)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(["a B c", "A b\tc d", "a b c d e", "a a a a a a b", *edited], 100),
    ]
    actual = index_by_id(find_components(documents(spark, rows, clashing=True)), rows)

    expected = {doc_id: reference_simhash(text) for doc_id, text in rows}
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == expected
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == all_pairs_components(expected)
    assert len({row.component_id for row in actual.values()}) < len(
        set(expected.values())
    )


@pytest.mark.parametrize("size", [1, 4])
def test_shingles_span_chunk_boundaries_in_long_text(spark, size):
    rows = list(
        enumerate(
            [
                ("w" * 300_000 + " ") * 3,
                " " * 600_000 + "a b" + " " * 300_000 + "c d e",
                "x" * 300_000,
            ]
        )
    )
    fingerprints_df = simhash_documents(documents(spark, rows), size)
    assert [row.fingerprint % 2**64 for row in fingerprints_df.collect()] == [
        reference_simhash(text, size) for _, text in rows
    ]
    assert "Exchange" not in get_physical_plan(fingerprints_df)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprints_df = simhash_documents(documents(spark, [(1, " Grüße\nAUS Köln")]))
    assert fingerprints_df.select(
        F.col("fingerprint") == F.xxhash64(F.lit("grüße aus köln"))
    ).first()[0]


@pytest.mark.parametrize(
    "distance, block_size", [(4, 1024), (4, 8), (0, 64), (1, 64), (7, 64)]
)
def test_links_only_pairs_within_max_distance(spark, distance, block_size):
    values = make_boundary_pairs(distance)
    assert collect_components(
        spark, values, distance, block_size
    ) == all_pairs_components(dict(enumerate(values)), distance)


def test_two_segment_plan_for_large_corpus_matches_reference(spark, monkeypatch):
    wide_segments = [
        segment._replace(shard_bits=5) for segment in hamming.plan_segments(4, 10**11)
    ]
    assert [(segment.width, segment.radius) for segment in wide_segments] == [
        (32, 2),
        (32, 1),
    ]
    monkeypatch.setattr(hamming, "plan_segments", lambda *_: wide_segments)
    assert collect_components(spark, make_boundary_pairs(4)) == all_pairs_components(
        dict(enumerate(make_boundary_pairs(4)))
    )


def test_splits_skewed_shard_into_blocks_and_links_transitively(spark, monkeypatch):
    rng, block_sizes = random.Random(2), []
    values = [
        flip_random_bits(rng, 2**64 - 1, rng.randint(4, 14), range(34))
        for _ in range(1500)
    ] + [0]
    for _ in range(40):
        values.append(flip_random_bits(rng, values[-1], 4))

    def spy_map_chunks(tiles, *args, map_chunks=hamming.map_chunks):
        block_sizes.extend(
            tiles.selectExpr("max(size(probes))", "max(size(table))").first()
        )
        return map_chunks(tiles, *args)

    monkeypatch.setattr(hamming, "map_chunks", spy_map_chunks)
    assert collect_components(spark, values, 4, 100) == all_pairs_components(
        dict(enumerate(values))
    )
    assert max(block_sizes) < 150


def test_large_block_prunes_most_matches_and_preserves_components(monkeypatch):
    rng, match_counts = random.Random(3), []
    values = list(
        dict.fromkeys(
            flip_random_bits(rng, 0, rng.randint(1, 9), range(20, 50))
            for _ in range(6000)
        )
    )
    block = np.array(values, np.uint64)
    segment = hamming.Segment(start=0, width=20, radius=1, shard_bits=0)

    def spy_fetch(*args, fetch=hamming._fetch):
        match_counts.append((fetched := fetch(*args)).shape[1])
        return fetched

    monkeypatch.setattr(hamming, "_fetch", spy_fetch)
    monkeypatch.setattr(hamming, "_PIECE_SIZE", 200)
    labels = hamming._find_block_components(
        block, block, segment, hamming.hamming_ball(20, 1), 4
    )
    assert dict(enumerate(labels[: len(block)])) == all_pairs_components(
        dict(enumerate(values))
    )
    assert len(set(labels)) > 100 and sum(match_counts) < len(block) ** 2 / 3


@pytest.mark.parametrize("n_fingerprints", [0, 10**3, 10**7, 10**9, 10**12])
def test_segment_plans_cover_all_bits_and_satisfy_pigeonhole_bound(n_fingerprints):
    for distance in range(hamming.MAX_DISTANCE + 1):
        segments = hamming.plan_segments(distance, n_fingerprints)
        assert [
            bit for start, width, *_ in segments for bit in range(start, start + width)
        ] == list(range(64))
        assert sum(segment.radius + 1 for segment in segments) == distance + 1
    assert len(set(hamming.hamming_ball(20, 2))) == 1 + 20 + math.comb(20, 2)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_single_null_row(spark, rows):
    assert find_components(documents(spark, rows)).collect() == [(None, 0, None)] * len(
        rows
    )
