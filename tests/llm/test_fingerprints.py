"""Tests for Merkle tree fingerprints. All test data is synthetic."""

import random
import re
from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from mailsift.llm import leaves
from mailsift.llm.fingerprints import (
    compare_trees,
    compare_versions,
    fingerprint_documents,
    build_merkle_tree,
)
from mailsift.llm.leaves import (
    HASH_FACTOR,
    HASH_WINDOW_SIZE,
    MAX_LEAF_LENGTH,
    LOCAL_MIN_RADIUS,
    split_into_leaves,
)
from mailsift.llm.neighbours import with_next_text
from tests.llm.corpora import index_by_id, documents, make_edge_case_rows, generate_text


def reference_leaves(text: str) -> list[str]:
    chunks = []
    for sentence in (
        part
        for line in text.split("\n")
        for part in re.findall(r"[^.!?。]*[.!?。]*\s*", line)
    ):
        windows = (
            sentence[i : i + HASH_WINDOW_SIZE]
            for i in range(len(sentence) - HASH_WINDOW_SIZE + 1)
        )
        hashes = [
            reduce(lambda acc, c: (acc + ord(c)) * HASH_FACTOR % 2**32, window, 0)
            for window in windows
        ]
        boundaries = [
            i + HASH_WINDOW_SIZE // 2
            for i in range(LOCAL_MIN_RADIUS, len(hashes) - LOCAL_MIN_RADIUS)
            if hashes[i]
            < min(
                hashes[i - LOCAL_MIN_RADIUS : i]
                + hashes[i + 1 : i + 1 + LOCAL_MIN_RADIUS]
            )
        ]
        for start, end in pairwise([0, *boundaries, len(sentence)]):
            chunks += (
                sentence[i : min(i + MAX_LEAF_LENGTH, end)]
                for i in range(start, end, MAX_LEAF_LENGTH)
            )
    return chunks


def reference_similarity(before: str, after: str) -> float:
    if before == after:
        return 1
    shared_chars = len(
        "".join(
            (
                Counter(reference_leaves(before)) & Counter(reference_leaves(after))
            ).elements()
        )
    )
    return min(2 * shared_chars, len(before + after) - 1) / len(before + after)


def compare_text_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "before string, after string").coalesce(2)
    return [
        row[0]
        for row in pairs_df.select(
            compare_trees(*(build_merkle_tree(F.col(c)) for c in pairs_df.columns))
        ).collect()
    ]


def test_root_hashes_match_iff_texts_match(spark):
    rows = [
        *make_edge_case_rows(),
        (60, "a\nb"),
        (61, "a\n\nb"),
        (62, "b\na"),
        (63, "ab"),
        (64, "a\nb\n"),
    ]
    actual = index_by_id(
        fingerprint_documents(documents(spark, rows, clashing=True)), rows
    )
    pairs = {(text or "", actual[doc_id].fingerprint) for doc_id, text in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_edit_spans_use_code_point_offsets(spark):
    replaced, moved, duplicated, emptied, null = compare_text_pairs(
        spark,
        [
            ("😀é\nold\nend", "😀é\nnew 1\nnew 2\nend"),
            ("a\nb", "b\na"),
            ("x", "x\nx"),
            ("text", ""),
            (None, ""),
        ],
    )
    assert replaced == (False, pytest.approx(2 * 5 / 28), [(3, 6)], [(3, 14)])
    assert moved == (False, pytest.approx(4 / 6), [], [])
    assert (duplicated.removed, len(duplicated.added)) == ([], 1)
    assert (emptied.likeness, emptied.removed) == (0, [(0, 4)])
    assert null == (True, 1, [], [])


def test_locates_edit_within_paragraph(spark):
    (diff,) = compare_text_pairs(
        spark, [("Title\nOne. Two! Three? Four.", "Title\nOne. Zwei! Three? Four.")]
    )
    assert (diff.removed, diff.added) == ([(11, 16)], [(11, 17)])


def test_leaves_match_reference_and_respect_max_length(monkeypatch):
    monkeypatch.setattr(leaves, "_HASHED_AT_ONCE", 50)
    sentences = " ".join(
        generate_text(seed, seed, words_per_line=99) + "." for seed in range(60)
    )
    for text in [
        sentences,
        generate_text(1, 2000, words_per_line=300),
        "😀é " * 400,
        "z" * 1000,
    ]:
        actual, line_ends = split_into_leaves(text.split("\n"))
        assert actual == reference_leaves(text)
        assert max(map(len, actual)) <= MAX_LEAF_LENGTH
        assert [
            "".join(actual[start:end]) for start, end in pairwise([0, *line_ends])
        ] == text.split("\n")


def test_locates_edit_in_long_unpunctuated_text(spark):
    text = generate_text(8, 20_000, words_per_line=20_000)
    offsets = range(1000, len(text), 9000)
    for offset, diff in zip(
        offsets,
        compare_text_pairs(
            spark, [(text, f"{text[:i]}EDIT{text[i + 1 :]}") for i in offsets]
        ),
    ):
        assert any(start <= offset < end for start, end in diff.removed)
        assert sum(end - start for start, end in diff.removed) <= 3 * MAX_LEAF_LENGTH


def test_reordered_sentences_have_similarity_below_one(spark):
    (diff,) = compare_text_pairs(spark, [("One. Two. Three. ", "Two. One. Three. ")])
    assert diff == (False, pytest.approx(33 / 34), [], [])


def test_version_similarity_matches_reference(spark):
    unpunctuated = [
        (100 + seed, generate_text(seed, 170 + 9 * seed, words_per_line=9999))
        for seed in range(10, 70)
    ]
    rows = sorted(
        make_edge_case_rows() + unpunctuated, key=lambda row: (row[0] is None, row[0])
    )
    edited_col = F.concat(
        F.left("text", (F.length("text") * 0.75).cast("int")), F.lit(" and a new end")
    )
    versions_df = with_next_text(documents(spark, rows, clashing=True)).withColumn(
        "edited_text", edited_col
    )
    result_df = compare_versions(versions_df, ["edited", "next"]).orderBy(
        F.asc_nulls_last("doc_id"), F.desc("near_next")
    )

    texts = [text or "" for _, text in rows]
    for row, text, next_text in zip(
        result_df.collect(), texts, texts[1:] + texts[:1], strict=True
    ):
        edited_text = text[: len(text) * 3 // 4] + " and a new end"
        assert (row.n_chars, row.next_sha256) == (
            len(text),
            sha256(next_text.encode()).hexdigest(),
        )
        assert (row.near_edited, row.near_next) == (
            reference_similarity(text, edited_text),
            reference_similarity(text, next_text),
        )
        assert (row.fingerprint == row.next_fingerprint) == (text == next_text)
        assert row.near_edited > 0.5 or len(text) < 1000


def test_compare_versions_handles_empty_input_and_null_version(spark):
    assert (
        compare_versions(with_next_text(documents(spark, [])), ["next"]).collect() == []
    )
    versions_df = documents(spark, [(1, ""), (2, "gone")]).withColumn(
        "new_text", F.lit(None)
    )
    assert compare_versions(versions_df, ["new"]).select(
        "near_new", "new_spans"
    ).collect() == [(1, []), (0, [(0, 4)])]


def test_null_tree_is_treated_as_empty_text(spark):
    trees_df = fingerprint_documents(documents(spark, [(1, "Gone.")]))
    null_tree = F.when(F.col("doc_id") != 1, F.col("tree"))
    assert trees_df.select(compare_trees(F.col("tree"), null_tree)).first()[0] == (
        False,
        0,
        [(0, 5)],
        [],
    )


def test_tree_diff_matches_brute_force_paragraph_diff(spark):
    rng, pairs = random.Random(5), []
    for seed in range(40):
        before = generate_text(seed, 900).split("\n") + ["", "footer", "footer"]
        after = [line for line in before if rng.random() < 0.95]
        after.insert(rng.randrange(len(after)), "inserted")
        pairs.append(("\n".join(before), "\n".join(after)))

    for (before, after), diff in zip(
        pairs, compare_text_pairs(spark, pairs), strict=True
    ):
        old = Counter(before.split("\n"))
        new = Counter(after.split("\n"))
        assert (
            Counter(
                line
                for start, end in diff.removed
                for line in before[start:end].split("\n")
            )
            == old - new
        )
        assert (
            Counter(
                line
                for start, end in diff.added
                for line in after[start:end].split("\n")
            )
            == new - old
        )
        assert diff.likeness == pytest.approx(
            2 * len("".join((old & new).elements())) / len(before + after)
        )


def test_stored_trees_are_comparable_and_insertion_changes_one_section(spark, tmp_path):
    text = generate_text(7, 12_000)
    fingerprint_documents(
        documents(spark, [(1, text), (2, "a new start\n" + text)])
    ).write.parquet(f"{tmp_path}/trees")
    trees_df = spark.read.parquet(f"{tmp_path}/trees").agg(
        F.min_by("tree", "doc_id"), F.max_by("tree", "doc_id")
    )
    before, after, diff = (
        trees_df.toDF("a", "b")
        .select("*", compare_trees(F.col("a"), F.col("b")))
        .first()
    )

    assert len(before.sections.digests) > 50
    assert len(set(after.sections.digests) - set(before.sections.digests)) == 1
    assert (diff.removed, diff.added) == ([], [(0, 11)])
