"""Tests that approximate profiles stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np

from mailsift.operators.sketches import frequent_terms
from mailsift.queries import sketches
from mailsift.queries.features import TERM_COUNTS_SQL
from mailsift.queries.rules import labelled_sql
from mailsift.queries.text import READABLE_BODY
from tests.helpers import create_dataframe, run_sql, sorted_rows


def assert_frequent_terms(
    actual_rows, exact_counts: dict[str, int], inverse_support: int
):
    total = sum(exact_counts.values())
    estimates = {row.term: row.est_count for row in actual_rows}
    assert {row.total_count for row in actual_rows} == {total}
    assert estimates.keys() >= {
        term for term, count in exact_counts.items() if count >= total / inverse_support
    }
    for term, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[term])
            <= total / inverse_support / 2
            <= exact_counts[term]
        )


def test_frequent_terms_are_within_error_bounds(spark, odd_dir):
    counts = dict(
        sorted_rows(
            run_sql(
                odd_dir,
                f"SELECT term, sum(tf)::BIGINT FROM ({TERM_COUNTS_SQL}) GROUP BY term",
            )
        )
    )
    assert_frequent_terms(
        sketches.approx_frequent_terms(spark, odd_dir).collect(), counts, 10_000
    )


def test_frequent_terms_are_within_error_bounds_after_repeated_sketch_overflow(spark):
    words = np.random.default_rng(0).zipf(1.1, (2000, 40)) + 10
    bodies = [list(map(str, row)) for row in words]
    counts = Counter(
        term
        for body in bodies
        for term in body + list(map(" ".join, zip(body, body[1:])))
    )
    documents_df = create_dataframe(
        spark, clean_body=list(map(" ".join, bodies))
    ).repartition(70)

    assert len(counts) > 50 * 6 * 200
    assert_frequent_terms(
        frequent_terms(documents_df, one_in=200).collect(), counts, 200
    )


def test_distinct_counts_are_within_error_bounds(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        f"""SELECT coalesce(rule_label, 'all'), count(DISTINCT email_id), count(DISTINCT term),
                   count(DISTINCT nullif(sender, '')), count(DISTINCT nullif(company, ''))
            FROM {labelled_sql('emails')} LEFT JOIN ({TERM_COUNTS_SQL}) USING (email_id)
            GROUP BY ROLLUP (rule_label)""",
    )
    estimates_df = sketches.approx_distinct_by_label(spark, odd_dir)
    for actual, expected in zip(
        sorted_rows(estimates_df), sorted_rows(exact), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_length_quantiles_are_within_error_bounds(spark, odd_dir):
    lengths_by_label = defaultdict(list)
    exact = run_sql(
        odd_dir,
        f"SELECT rule_label, length({READABLE_BODY}) FROM {labelled_sql('emails')}",
    )
    for label, length in sorted_rows(exact):
        lengths_by_label[label].append(length)

    rows = sketches.approx_body_length_quantiles(spark, odd_dir).collect()
    assert {row.rule_label for row in rows} == lengths_by_label.keys()
    for row in rows:
        sorted_lengths = lengths_by_label[row.rule_label]
        assert (row.n_emails, row.n_cut) == (
            len(sorted_lengths),
            sum(length > 2000 for length in sorted_lengths),
        )
        rank_tolerance = 0.001 * len(sorted_lengths) + 1
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            first_rank = bisect_left(sorted_lengths, value) + 1
            last_rank = bisect_right(sorted_lengths, value)
            assert first_rank <= last_rank
            assert (
                first_rank - rank_tolerance
                <= quantile * len(sorted_lengths)
                <= last_rank + rank_tolerance
            )


def test_profiles_handle_empty_input(spark, empty_dir):
    assert sketches.approx_frequent_terms(spark, empty_dir).collect() == []
    assert sketches.approx_body_length_quantiles(spark, empty_dir).collect() == []
    assert sketches.approx_distinct_by_label(spark, empty_dir).collect() == [
        ("all", 0, 0, 0, 0)
    ]
