"""Helpers for running vectorized Python over documents in bounded memory and materializing intermediate results."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from mailsift.functions.batches import CHUNK_BYTES, iter_chunks
from mailsift.functions.expressions import collection_literal
from mailsift.llm.documents import column_named, text_or_empty
from mailsift.operators.frames import require_columns
from mailsift.sources.workspace import checkpoint_dataframe, new_run_dir

# monotonically_increasing_id() stores the row number in this many low bits, with the partition ID above them.
_ROW_BITS = 33


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute` to each chunk of `rows`. It must return a dict of columns matching the DDL schema `fields`."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(compute(chunk), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict],
    fields: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply `compute` to the `text` column, returning `keep_cols` followed by the computed `fields` for each row.

    A computed field replaces a passthrough column of the same name. Invalid UTF-8 is passed to `compute` as U+FFFD.
    """
    require_columns(docs, "text", *keep_cols)
    result_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(result_schema)
    passthrough = {
        f"kept_{i}": name
        for i, name in enumerate(keep_cols)
        if name.lower() not in result_schema.names
    }
    input_df = docs.select(
        F.make_valid_utf8(text_or_empty()).alias("text"),
        *(column_named(name).alias(alias) for alias, name in passthrough.items()),
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            result = pa.RecordBatch.from_pydict(compute(chunk["text"]), arrow_schema)
            yield pa.record_batch(
                chunk.columns[1:] + result.columns, [*passthrough, *arrow_schema.names]
            )

    schema = StructType(
        [StructField(alias, input_df.schema[alias].dataType) for alias in passthrough]
        + result_schema.fields
    )
    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough.values(), *result_schema.names
    )


def make_chunked_udf(
    compute: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `compute` on chunks of its input columns. Other columns are not sent to Python."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = (
            pa.array(compute(*chunk.columns), arrow_type)
            for chunk in iter_chunks([batch])
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return F.arrow_udf(process_batch, spark_type)


def apply_text_udf(compute: Callable[[pa.Array], Sequence], return_type: str) -> Column:
    """Apply `compute` to `text` as a UDF, marked nondeterministic so the optimizer does not duplicate it in filters."""
    return make_chunked_udf(compute, return_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty())
    )


def broadcast_with_worker_cache[D, T](
    spark: SparkSession, data: D, build: Callable[[D], T]
) -> Callable[[], T]:
    """Broadcast `data` and return a getter that tasks can call to obtain `build(data)`.

    The result is built once per Python worker, so anything it caches is shared by all tasks on that worker.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["data"])
        return state["built"]

    return get_or_build


def is_among_most_used(
    df: DataFrame, frequency: Column, size: Column, limit: int
) -> Column:
    """Return a predicate selecting the highest-`frequency` rows whose total `size` fits within `limit`.

    Rows are selected in whole buckets of similar frequency to avoid sorting them. Only bucket totals are collected.
    """
    bucket = F.floor(4 * F.log2(frequency))
    bucket_sizes = sorted(df.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True)
    n_selected = sum(
        total <= limit for total in accumulate(size for _, size in bucket_sizes)
    )
    return bucket >= bucket_sizes[n_selected - 1][0] if n_selected else F.lit(False)


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and delete the shuffle files used to compute it.

    Those files are no longer needed, but Spark would otherwise keep them until its next garbage collection.
    """
    # The shuffle cleanup config is session-wide, so setting it would also affect jobs on other threads.
    spark = df.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql
    cleanup_mode = getattr(getattr(jvm_sql.execution, "RemoveShuffleFiles$"), "MODULE$")
    plan = df._jdf.queryExecution().analyzed()
    return checkpoint_dataframe(
        DataFrame(
            jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, plan, cleanup_mode),
            spark,
        )
    )


def materialize_as_parquet(df: DataFrame, compact: bool = True) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back. Use this in loops and chains of joins.

    Spark knows a Parquet table's actual size, so it reads a small one in few tasks and joins it without a shuffle.
    A checkpoint instead inherits its plan's size estimate, which for a join is the product of both sides. With
    iterative self-joins, the estimate's digit count grows exponentially until planning takes longer than execution.

    Shuffle partitions are sized for text, so tables of IDs and counts would produce many small files. With
    `compact`, the table is repartitioned to one file per core at the cost of an extra shuffle.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "table")
    (
        df.repartition(spark.sparkContext.defaultParallelism) if compact else df
    ).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Return `df`, checkpointed and with a consecutive zero-based `index_col` in row order, and its row count.

    Only the row count of each partition is collected to the driver.
    """
    with_ids_df = checkpoint_and_clean_shuffles(
        df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS)
    row_counts = dict(with_ids_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    row_index = collection_literal(offsets, "array<bigint>")[partition_id] + F.col(
        index_col
    ) % (1 << _ROW_BITS)
    return with_ids_df.withColumn(index_col, row_index), offsets[-1]
