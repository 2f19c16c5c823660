"""Tests for salted joins on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailsift.llm.hot_keys import salted_join


@pytest.fixture
def unaided(spark):
    """Return a session with AQE and auto-broadcast disabled, so Spark cannot mitigate join skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_key_and_matches_unsalted_join(unaided, how):
    skewed_df = unaided.range(30_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, -1, id div 4), 5) AS key"
    )
    lookup_df = skewed_df.groupBy("key").count().filter("key % 7 <> 0")
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], F.col("count"), ["id"], how, rows_per_salt=100
    )
    unsalted_df = skewed_df.join(lookup_df, "key", how)

    def max_partition_size(df) -> int:
        return max(
            Counter(
                row.task
                for row in df.withColumn("task", F.spark_partition_id()).collect()
            ).values()
        )

    assert salted_df.orderBy("id").collect() == unsalted_df.orderBy("id").collect()
    assert (
        max_partition_size(salted_df) < 2000 < 10_000 <= max_partition_size(unsalted_df)
    )
