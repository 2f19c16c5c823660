"""Tests for line deduplication against a set-based reference implementation. All test data is synthetic."""

import random

import pytest

from mailsift.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    index_by_id,
    documents,
    deduplicate_and_sort_docs,
    make_edge_case_rows,
    get_physical_plan,
)


def find_covered_lines(rows, window) -> dict:
    seen, covered = set(), {}
    for doc_id, text in deduplicate_and_sort_docs(rows):
        trimmed = (line.strip(" \t\r\x0b\x0c") for line in text.split("\n"))
        non_blank = [(line_no, line) for line_no, line in enumerate(trimmed) if line]
        covered[doc_id] = set()
        for start in range(len(non_blank) - window + 1):
            line_numbers, content = zip(*non_blank[start : start + window])
            if content in seen:
                covered[doc_id].update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
    return covered


def test_removes_duplicate_windows_and_merges_overlapping_spans(spark):
    rows = [(2, "x\na\n b \n\nc\nd\ny\na\nb"), (1, "a\nb\nc\nd"), (3, "r\nr\nr\nr\nr")]
    assert sorted(remove_repeated_lines(documents(spark, rows)).collect()) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny\na\nb", 9, 5, [(1, 6)]),
        (3, "r", 5, 4, [(1, 5)]),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_random_and_edge_case_rows_match_reference(spark, window):
    rng = random.Random(window)
    choices = [*"abcdefg", "", " ", "a\r", "é 😀"]
    rows = make_edge_case_rows() + [
        (100 + n, "\n".join(rng.choices(choices, k=rng.randrange(14))))
        for n in range(150)
    ]
    result_df = remove_repeated_lines(documents(spark, rows, clashing=True), window)
    actual = index_by_id(result_df, rows)
    covered = find_covered_lines(rows, window)

    for doc_id, text in rows:
        lines, row = text.split("\n") if text else [], actual[doc_id]
        assert row.text == "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in covered[doc_id]
        )
        assert (row.n_lines, row.n_removed) == (len(lines), len(covered[doc_id]))
        assert [line_no for span in row.spans for line_no in range(*span)] == sorted(
            covered[doc_id]
        )
        assert all(span.end not in covered[doc_id] for span in row.spans)
    assert "Python" not in get_physical_plan(result_df)


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc")])
    ).collect()
    assert sorted(row.n_removed for row in result) == [0, 3]
    assert max(result, key=lambda row: row.n_removed).text in ("x", "y")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
