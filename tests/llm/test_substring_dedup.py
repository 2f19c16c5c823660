"""Tests for substring deduplication and suffix arrays against brute force. All test data is synthetic."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from mailsift.llm import substring_dedup
from mailsift.llm.substring_dedup import remove_repeated_substrings
from mailsift.llm.suffix_arrays import (
    longest_previous_factors,
    find_previous_smaller,
    sort_suffixes,
)
from tests.llm.corpora import (
    index_by_id,
    documents,
    deduplicate_and_sort_docs,
    make_edge_case_rows,
    generate_text,
)


def assert_matches_brute_force(result_df, rows, min_length):
    actual, seen = index_by_id(result_df, rows), set()
    for doc_id, text in deduplicate_and_sort_docs(rows):
        content, removed = text.encode(), set()
        for start in range(len(content) - min_length + 1):
            if (window := content[start : start + min_length]) in seen:
                removed.update(range(start, start + min_length))
            seen.add(window)
        row = actual[doc_id]
        assert [offset for span in row.spans for offset in range(*span)] == sorted(
            removed
        )
        assert all(span.end not in removed for span in row.spans)
        assert row.kept == bytes(
            byte for offset, byte in enumerate(content) if offset not in removed
        )
        assert row.n_bytes == len(content)


@pytest.mark.parametrize("depth", [1, 7, 8, 23, 100])
def test_longest_previous_factors_match_brute_force(depth):
    rng = random.Random(depth)
    text = b"".join(rng.choices([b"\0", b"\xff", b"ab" * 30, b"a" * 40, b"abc"], k=25))
    is_start = np.array([rng.random() < 0.8 for _ in range(len(text) - depth + 1)])
    windows = {start: text[start : start + depth] for start in np.flatnonzero(is_start)}
    expected = np.zeros(len(is_start), int)
    for start, window in windows.items():
        prefix_lengths = (
            len(commonprefix([window, windows[other]]))
            for other in windows
            if other < start
        )
        expected[start] = max(prefix_lengths, default=0)
    assert (
        longest_previous_factors(
            np.frombuffer(text, np.uint8), is_start, depth
        ).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "values",
    [[0], range(300), [*range(1, 300), 0], random.Random(1).sample(range(500), 500)],
)
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert find_previous_smaller(np.array(values)).tolist() == expected


def test_sorts_block_too_large_for_packed_keys():
    data = np.random.default_rng(1).integers(1, 256, 2_300_000, dtype=np.uint8)
    order, _ = sort_suffixes(data, 10)
    windows = (
        np.lib.stride_tricks.sliding_window_view(data, 10)[order].view("S10").ravel()
    )
    assert len(order) == len(data) - 9 and (windows[:-1] <= windows[1:]).all()


def test_edge_cases_and_repeats_near_min_length_match_brute_force(spark):
    unique = "".join(random.Random(1).choices("0123456789", k=400))
    rows = make_edge_case_rows() + [
        (100, unique),
        (101, f"<{unique[:99]}>"),
        (102, f"<{unique[:100]}>"),
        (103, "x" * 60 + unique[150:200]),
        (104, unique[200:250] + "y" * 60),
        (105, unique[:100] + unique[300:]),
        (106, "é" + unique[100:220] + "é"),
        (107, "©" + unique[100:220] + "è"),
        (108, generate_text(2, 60_000)[55_000:70_000]),
    ]
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, rows, clashing=True)), rows, 100
    )


def test_splits_frequent_passage_across_blocks_without_missing_duplicates(
    spark, monkeypatch
):
    rng = random.Random(2)
    passage = generate_text(9, 25)

    def make_near_duplicate() -> str:
        offset = rng.randrange(len(passage))
        return (
            generate_text(rng.randrange(40), 4)
            + passage[:offset]
            + rng.choice("XY")
            + passage[offset:]
        )

    max_block_sizes = []

    def spy_with_content(*args, with_content=substring_dedup._with_content):
        blocks_df = with_content(*args)
        sizes = (
            blocks_df.selectExpr("block", "length(content) AS size")
            .groupBy("block")
            .sum("size")
            .collect()
        )
        max_block_sizes.append(max((size for _, size in sizes), default=0))
        return blocks_df

    monkeypatch.setattr(substring_dedup, "_with_content", spy_with_content)
    rows = [
        (doc_id, make_near_duplicate() if doc_id % 3 else passage)
        for doc_id in range(600)
    ]
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, rows), 20, block_bytes=2000),
        rows,
        20,
    )
    assert len(max_block_sizes) > 1 and max(max_block_sizes) < 5 * 2000


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    result = remove_repeated_substrings(
        documents(spark, [(1, "abcdeX"), (1, "Yabcde")]), 5
    ).collect()
    assert sorted(len(row.kept) for row in result) == [1, 6]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
