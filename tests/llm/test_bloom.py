"""Tests for the Bloom filter and the Bloom-filtered left join."""

import pytest

from mailsift.llm.bloom import MAX_FILTER_BYTES, BloomFilter, bloom_left_join


@pytest.mark.parametrize(
    "max_filter_bytes, pages, most_others",
    [(MAX_FILTER_BYTES, 417, 0.01), (4096, 32, 0.65)],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_filter_bytes, pages, most_others
):
    df = spark.range(60_000)
    bloom = BloomFilter.of_keys(df.filter("id < 20000"), max_filter_bytes)
    passed_ids, rejected_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom.passed, bloom.ruled_out)
    )

    assert bloom.pages.count() == pages
    assert sorted(passed_ids + rejected_ids) == list(range(60_000))
    assert min(rejected_ids) >= 20_000
    assert len(passed_ids) - 20_000 <= most_others * 40_000


def test_null_key_matches_and_empty_filter_rejects_all_rows(spark):
    df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (1, "b")], "id bigint, other string"
    )
    assert BloomFilter.of_keys(df.filter("id IS NULL").select("id")).passed(
        df
    ).collect() == [(None, "a")]
    assert (
        BloomFilter.of_keys(df.select("id").limit(0)).ruled_out(df).collect()
        == df.collect()
    )


def test_bloom_left_join_matches_regular_left_join(spark):
    left_df = spark.range(6000).selectExpr("nullif(id % 5000, 7) AS id", "id AS place")
    right_df = spark.range(0, 9000, 2).selectExpr("id", "-id AS finding")
    actual = bloom_left_join(left_df, right_df, ["id"])
    expected = left_df.join(right_df, "id", "left")
    assert actual.orderBy("place").collect() == expected.orderBy("place").collect()
