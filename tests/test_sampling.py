"""Tests for stratified folds and oversampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailsift.operators import sampling
from mailsift.queries import training
from tests.helpers import create_dataframe, sorted_rows

SIZES = {"hot": 1503, "warm": 26, "exact": 25, "rare": 7, "single": 1, "": 2}


@pytest.fixture
def rows(spark):
    labels = [label for label, size in SIZES.items() for _ in range(size)]
    return create_dataframe(
        spark, email_id=[5 * i - 100 for i in range(len(labels))], label=labels
    )


def fold_size_range(folds) -> int:
    sizes = [Counter(folds)[fold] for fold in range(sampling.FOLDS)]
    assert sum(sizes) == len(folds)
    return max(sizes) - min(sizes)


def test_bucketed_rank_matches_global_sort(rows):
    ordered = rows.orderBy(
        "label", F.shiftrightunsigned(F.xxhash64("email_id", F.lit(sampling.SEED)), 1)
    ).collect()
    ranked_df = sampling.with_shuffled_rank(rows, "label").select("rank", "email_id")
    assert sorted_rows(ranked_df) == [
        (rank, row.email_id) for rank, row in enumerate(ordered)
    ]


def test_folds_are_balanced_per_label_and_overall(rows):
    assignments = sampling.with_stratified_folds(rows, "label").collect()
    assert fold_size_range([row.fold for row in assignments]) <= 1
    assert all(
        fold_size_range([row.fold for row in assignments if row.label == label]) <= 1
        for label in SIZES
    )


def test_folds_depend_on_seed_but_not_row_order_or_partitioning(spark, rows):
    assignments = sorted_rows(sampling.with_stratified_folds(rows, "label"))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 100)
    reordered_df = session.createDataFrame(
        rows.orderBy(F.desc("email_id")).toArrow()
    ).repartition(3)

    assert (
        sorted_rows(sampling.with_stratified_folds(reordered_df, "label"))
        == assignments
    )
    assert (
        sorted_rows(sampling.with_stratified_folds(rows, "label", seed=1))
        != assignments
    )


@pytest.mark.parametrize("min_rows", [0, 25, 50])
def test_oversamples_only_labels_below_min_rows(rows, min_rows):
    sampler = sampling.Oversampler(rows, "label", min_rows)
    oversampled = sampler.oversampled().collect()
    copy_counts = sampler.copy_counts().collect()

    expected = {label: max(size, min_rows) for label, size in SIZES.items()}
    assert Counter(row.label for row in oversampled) == expected
    assert {row.label: row.stratum_rows for row in copy_counts} == expected
    assert len(copy_counts) == sum(SIZES.values())
    assert {row.email_id: row.n_copies for row in copy_counts} == Counter(
        row.email_id for row in oversampled
    )


def test_oversampling_draws_from_multiple_rows_deterministically(rows):
    copies = sorted_rows(sampling.Oversampler(rows, "label").extra_rows())
    assert len({email_id for email_id, label, _ in copies if label == "rare"}) > 3
    assert (
        sorted_rows(sampling.Oversampler(rows.repartition(5), "label").extra_rows())
        == copies
    )


def test_rejects_high_cardinality_stratification_column(spark):
    df = spark.range(sampling.MAX_STRATA + 1).select(
        F.col("id").alias("email_id"), F.col("id").cast("string")
    )
    with pytest.raises(ValueError, match="strata"):
        sampling.Oversampler(df, "id")


def test_fold_and_oversampling_queries_cover_every_email(spark, odd_dir, tmp_path):
    assignments = training.stratified_folds(spark, odd_dir).collect()
    copy_counts = training.oversample_minority(spark, odd_dir, str(tmp_path)).collect()
    label_counts = Counter(row.rule_label for row in assignments)

    assert fold_size_range([row.fold for row in assignments]) <= 1
    assert sorted(row[:2] for row in assignments) == sorted(
        row[:2] for row in copy_counts
    )
    assert all(
        row.label_rows == max(label_counts[row.rule_label], 25) for row in copy_counts
    )
    written_df = spark.read.parquet(str(tmp_path / "oversampled"))
    assert (
        written_df.count()
        == sum(row.n_copies for row in copy_counts)
        > len(copy_counts)
    )
