"""DataFrame utilities shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail fast with a ValueError if `df` is missing any of the given columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"the input has no {' or '.join(missing)} column; it has: {', '.join(df.columns)}"
        )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising an error instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, found more")
    return rows


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a plain `where` below the projection by inlining each column's expression, which
    repeats the text processing for every reference. A generator of zero or one rows is not pushed down.
    """
    return df.select(
        "*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept")
    ).drop("_kept")


def with_projection_barrier(df: DataFrame) -> DataFrame:
    """Prevent the optimizer from collapsing the expressions of `df` into the next projection.

    Spark cannot run a Python UDF once an argument containing lambda functions is inlined into the call.
    """
    return filter_without_pushdown(df, F.lit(True))


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], greatest: str | None = None
) -> DataFrame:
    """Keep the row with the highest value in column `greatest` per key, or an arbitrary row if it is omitted.

    Spark also applies this rank filter map-side, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc(greatest or key_cols[0]))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def task_count(df: DataFrame) -> int:
    """Return the task count for processing the text in `df` after a shuffle: one per split, at least one per core.

    Otherwise AQE coalesces shuffle partitions by byte size, which is a poor proxy for text processing cost.
    """
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
