"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.execution import materialize_as_parquet

ROWS_PER_SALT = 10_000
# Maximum number of hot keys to broadcast. Any other key has under 1 / MAX_HOT_KEYS of the rows and needs no salting.
MAX_HOT_KEYS = 1 << 14


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    n_rows: Column,
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join `df` to the materialized `lookup_df`, salting hot keys to spread them across tasks.

    `lookup_df` has one row per key, and its `n_rows` column estimates that key's row count in `df`. Rows in `df`
    are salted with a hash of `salt_cols`, and the lookup row is replicated for each salt value.
    """
    spark, join_keys = df.sparkSession, list(join_keys)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.least(F.ceil(n_rows / rows_per_salt), F.lit(4 * n_partitions)).alias(
        "_n_salts"
    )
    hot_keys_df = (
        lookup_df.filter(n_rows > rows_per_salt)
        .orderBy(n_rows.desc())
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, n_salts)
    )
    if hot_keys_df.head() is None:
        return df.join(lookup_df, join_keys, how)
    broadcast_keys_df = F.broadcast(materialize_as_parquet(hot_keys_df, compact=False))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(broadcast_keys_df, join_keys, "left")
            .fillna({"_n_salts": 1})
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )

    salted_df = with_salt(df, F.pmod(F.xxhash64(*salt_cols), "_n_salts"))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def counted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Run an inner `salted_join` when the lookup has no per-key row counts. Reads `df` twice, once to count them."""
    lookup_counts_df = materialize_as_parquet(
        df.groupBy(*join_keys)
        .agg(F.count("*").alias("_n_rows"))
        .join(lookup_df, list(join_keys))
    )
    return salted_join(
        df, lookup_counts_df, join_keys, F.col("_n_rows"), salt_cols
    ).drop("_n_rows")
