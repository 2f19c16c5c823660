"""Test helpers for comparing results and building small inputs."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from mailsift.sources import storage


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return 0, 0
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return 1, round(value, 7) if isinstance(value, float) else value


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    return type(got) is type(wanted) and got == wanted


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow_table(result).columns)),
        key=_sort_key,
    )


def assert_same_rows(got: DataFrame | pa.Table, wanted: DataFrame | pa.Table) -> None:
    """Assert that both results have the same columns and rows, including duplicates, ignoring row order."""
    got, wanted = _to_arrow_table(got), _to_arrow_table(wanted)
    assert got.column_names == wanted.column_names
    assert got.num_rows == wanted.num_rows
    mismatches = [
        pair
        for pair in zip(sorted_rows(got), sorted_rows(wanted))
        if not _values_equal(*pair)
    ]
    assert not mismatches[:3]


def create_dataframe(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(columns))


def evaluate(spark: SparkSession, expression: Column, **columns: list) -> list:
    """Evaluate `expression` for each row of the given columns."""
    return (
        create_dataframe(spark, **columns)
        .select(expression.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def read_csv(path: Path) -> list[dict]:
    """Read a CSV file, or all CSV files in a directory, using Python's csv module."""
    records = []
    for csv_path in sorted(path.glob("*.csv")) if path.is_dir() else [path]:
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@contextmanager
def stopping(after_marker: bool):
    """Simulate a job failure after a batch is written, just before or just after its commit marker is created."""

    def write_and_fail(spark, path, text, original_write=storage.write_text):
        if after_marker:
            original_write(spark, path, text)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(storage, "write_text", write_and_fail)
        yield
