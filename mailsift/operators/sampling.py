"""Stratified folds and oversampling.

Sampling is based on a hash of the row key and the seed, so results are deterministic across task
retries and repartitioning. The stratum column must be a non-null string, usually the label. These
operators read their input twice; checkpoint it first if it is expensive to compute.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.expressions import collection_literal
from mailsift.operators.frames import collect_bounded

SEED = 42
FOLDS = 5
MIN_CLASS_ROWS = 25
MAX_STRATA = 512

_BUCKET_BITS = (6, 14)


def with_shuffled_rank(
    df: DataFrame, stratum_col: str, key: str = "email_id", seed: int = SEED
) -> DataFrame:
    """Add a zero-based global `rank`, ordered by stratum and pseudorandomly within each stratum.

    A window partitioned by stratum alone would put the majority class in a single task. Instead, rows
    are bucketed by the leading bits of their hash, numbered per bucket, and offset by the sizes of the
    preceding buckets. The bucket count scales with the shuffle partitions and does not affect the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_bits, max_bits = _BUCKET_BITS
    bits = min(max(num_partitions.bit_length() + 2, min_bits), max_bits)
    key_hash = F.xxhash64(F.col(key), F.lit(seed))
    bucketed_df = df.withColumn(
        "_bucket", F.shiftrightunsigned(key_hash, 64 - bits).cast("int")
    )

    bucket_sizes = collect_bounded(
        bucketed_df.groupBy(stratum_col, "_bucket").count(),
        MAX_STRATA << bits,
        "stratum buckets",
    )
    offsets = defaultdict(lambda: [0] * (1 << bits))
    running_total = 0
    for stratum, bucket, size in sorted(bucket_sizes):
        offsets[stratum][bucket] = running_total
        running_total += size

    offset = collection_literal(offsets, "map<string, array<bigint>>")[
        F.col(stratum_col)
    ][F.col("_bucket")]
    row_number = F.row_number().over(
        Window.partitionBy(stratum_col, "_bucket").orderBy(key_hash, key)
    )
    return bucketed_df.withColumn("rank", offset + row_number - 1).drop("_bucket")


def assign_fold(rank: Column, num_folds: int) -> Column:
    """Assign folds round-robin by rank, so fold sizes differ by at most 1, per stratum and overall."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    return (rank % num_folds).cast("int")


def with_stratified_folds(
    df: DataFrame,
    stratum_col: str,
    num_folds: int = FOLDS,
    key: str = "email_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based `fold` column, preserving the stratum proportions in every fold."""
    return (
        with_shuffled_rank(df, stratum_col, key, seed)
        .withColumn("fold", assign_fold(F.col("rank"), num_folds))
        .drop("rank")
    )


class Oversampler:
    """Oversamples each stratum to at least `min_rows` by sampling its rows with replacement.

    Only strata smaller than `min_rows` are shuffled, which bounds the size of each window partition.
    """

    def __init__(
        self,
        df: DataFrame,
        stratum_col: str,
        min_rows: int = MIN_CLASS_ROWS,
        key: str = "email_id",
        seed: int = SEED,
    ):
        self._rows = df
        self._stratum = stratum_col
        self._min_rows = min_rows
        self._key = key
        self._seed = seed
        self.sizes: dict[str, int] = dict(
            collect_bounded(df.groupBy(stratum_col).count(), MAX_STRATA, "strata")
        )
        self._size = collection_literal(self.sizes, "map<string, bigint>")[
            F.col(stratum_col)
        ]
        self._is_rare = F.col(stratum_col).isin(
            [stratum for stratum, size in self.sizes.items() if size < min_rows]
        )

    def extra_rows(self) -> DataFrame:
        """Return only the added copies. `slot` numbers them per stratum, from its size to `min_rows` - 1."""
        return (
            self._rare_rows()
            .select("*", F.explode("_slots").alias("slot"))
            .drop("_slots")
        )

    def copy_counts(self) -> DataFrame:
        """Return each row once, with `n_copies` (including the original) and `stratum_rows` after oversampling."""
        common_df = self._rows.filter(~self._is_rare).withColumn("n_copies", F.lit(1))
        rare_df = (
            self._rare_rows()
            .withColumn("n_copies", 1 + F.size("_slots"))
            .drop("_slots")
        )
        return common_df.unionByName(rare_df).withColumn(
            "stratum_rows", F.greatest(self._size, F.lit(self._min_rows))
        )

    def oversampled(self) -> DataFrame:
        """Return the original rows plus one row per sampled copy."""
        return self._rows.unionByName(self.extra_rows().drop("slot"))

    def _rare_rows(self) -> DataFrame:
        """Return the rows of undersized strata, each with the `_slots` it was sampled to fill."""
        row_index = (
            F.row_number().over(Window.partitionBy(self._stratum).orderBy(self._key))
            - 1
        )
        assigned_slots = F.filter(
            F.sequence(self._size, F.lit(self._min_rows - 1)),
            lambda slot: F.pmod(
                F.xxhash64(self._stratum, slot, F.lit(self._seed)), self._size
            )
            == F.col("_place"),
        )
        return (
            self._rows.filter(self._is_rare)
            .withColumn("_place", row_index)
            .withColumn("_slots", assigned_slots)
            .drop("_place")
        )
