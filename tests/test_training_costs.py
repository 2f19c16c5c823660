"""Tests for the compute, memory and network costs of training and scoring. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, TaskContext
from pyspark.sql import functions as F

from mailsift.models.blocks import Blocks, FeatureMatrix
from mailsift.models.classifier import materialize_corpus
from mailsift.models.linear import Multinomial, OneVersusRest, fit_linear
from mailsift.models.voting import Ensemble, Voter, with_predictions
from mailsift.operators.tfidf import Vocabulary

VOCABULARY = Vocabulary(("bad", "good", "news"), (1.0, 2.0, 3.0))


def mail(spark, n_rows: int, repeats: int = 1, partitions: int = 1):
    row_id = F.col("id")
    return spark.range(n_rows, numPartitions=partitions).withColumns(
        {
            "row_key": row_id,
            "clean_body": F.repeat(
                F.when(row_id % 2 == 0, "bad news ").otherwise("good news "), repeats
            ),
            "label_idx": (row_id % 2).cast("int"),
            "splits": F.lit(1).cast("bigint"),
            "inner_fold": (row_id % 3).cast("int"),
        }
    )


def pack_blocks(df) -> Blocks:
    return Blocks.pack(df, 3, np.float32, VOCABULARY.vectors)


def test_long_texts_are_scored_in_chunks_by_their_assigned_ensemble(spark):
    assert (
        max(map(len, VOCABULARY.vectors(pa.array(["good news " * 20_000] * 40)))) == 10
    )

    ensembles = [
        Ensemble(("no", "yes"), (Voter("only", 1.0, False, sign * np.eye(2, 4)),))
        for sign in (1, -1, 1)
    ]
    predictions_df = with_predictions(
        mail(spark, 40, 20_000), VOCABULARY, ensembles, F.col("inner_fold")
    )
    expected = [
        (row_id, ("no", "yes")[(row_id + row_id % 3) % 2]) for row_id in range(40)
    ]
    assert predictions_df.select("id", "prediction").collect() == expected


def test_blocks_of_long_texts_have_fewer_rows(spark):
    assert pack_blocks(mail(spark, 40, 20_000)).total(
        lambda block, _: (1, len(block.label)), None
    ) == (2, 40)


@pytest.mark.parametrize(
    "shares",
    [1 / np.arange(1, 801) ** 0.5, 0.005, 1, 0],
    ids=["text", "rare", "full", "empty"],
)
def test_feature_matrix_products_match_dense_reference(shares):
    rng = np.random.default_rng(2)
    dense = rng.random((700, 800)) * (rng.random((700, 800)) < shares)
    columns, rows = np.nonzero(dense.T)
    right = rng.random((800, 4))
    left = rng.random((700, 4))
    features = FeatureMatrix(
        rows, columns, dense[rows, columns].astype(np.float32), dense.shape
    )

    np.testing.assert_allclose(features @ right, dense @ right, rtol=1e-4)
    np.testing.assert_allclose(
        features.transposed_times(left), dense.T @ left, rtol=1e-4
    )
    assert features.nbytes <= 6 * len(rows) + 6 * 700 + 8 * 800


def test_training_skips_held_out_rows_without_changing_coefficients(spark):
    svm = OneVersusRest(0, 1, 0, 1.0)
    centres = dict.fromkeys(
        [svm, Multinomial(0, (0, 1), (1.0, 1.0)), OneVersusRest(0, 2, 1, 2.0)],
        np.zeros(3),
    )
    noisy_label = ((F.col("id") % 2 == 0) | (F.col("id") % 9 == 1)) & (
        F.col("id") % 5 != 0
    )
    scanned_row_counts, coefficients = [], []
    for partitions in (1, 2):
        train_df = mail(spark, 3000, partitions=partitions).withColumn(
            "label_idx", noisy_label.cast("int")
        )
        with pack_blocks(train_df) as blocks:
            scanned_row_counts += blocks.total(
                lambda block, model: (model.trains_on(block).any() * len(block.label),),
                svm,
            )
            coefficients.append(np.vstack(list(fit_linear(blocks, centres).values())))

    assert scanned_row_counts == [2000, 3000]
    np.testing.assert_allclose(*coefficients, atol=1e-3)


@pytest.mark.parametrize("partitions", [5, 40])
def test_driver_collects_one_aggregate_regardless_of_partition_count(
    spark, monkeypatch, partitions
):
    collected = []

    def collect_spy(rdd, original_collect=RDD.collect):
        collected.extend(results := original_collect(rdd))
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    blocks = Blocks(spark.sparkContext.parallelize(range(30), partitions))
    (total,) = blocks.total(lambda value, ones: (value * ones,), np.ones(2, np.float32))
    assert (len(collected), total.dtype, total.tolist()) == (1, np.float32, [435, 435])


def test_materialize_corpus_labels_each_email_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def label_udf(body):
        udf_calls.add(1)
        return body.split()[0]

    corpus_df = mail(spark, 30).select(
        F.lit("real"), "id", "clean_body", label_udf("clean_body")
    )
    materialized_df = materialize_corpus(
        corpus_df.toDF("source", "email_id", "clean_body", "label")
    )
    assert sorted(row.rank for row in materialized_df.collect()) == list(range(30))
    assert udf_calls.value == 30


def test_large_input_is_partitioned_evenly_across_cores_in_few_blocks(spark):
    n_cores = spark.sparkContext.defaultParallelism

    def count_rows_and_blocks(block, _) -> tuple:
        return (
            np.bincount([TaskContext.get().partitionId()], [len(block.label)], n_cores),
            1,
        )

    partition_sizes, n_blocks = pack_blocks(
        mail(spark, 9000 * n_cores, partitions=n_cores + 1)
    ).total(count_rows_and_blocks, None)
    np.testing.assert_allclose(partition_sizes, [9000] * n_cores, rtol=0.1)
    assert n_blocks <= n_cores + 2


def test_large_input_is_packed_in_label_order_within_each_fold(spark):
    def count_out_of_order_labels(block, _) -> tuple:
        return (
            np.count_nonzero(
                (np.diff(block.label) < 0) & (np.diff(block.inner_fold) == 0)
            ),
        )

    assert pack_blocks(mail(spark, 4000 * spark.sparkContext.defaultParallelism)).total(
        count_out_of_order_labels, None
    ) == (0,)
