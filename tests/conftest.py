"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailsift.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to catch unintended conversion of wall-clock timestamps.
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # The recovery tests lose data far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("mailsift-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Data directory with 400 emails."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Data directory with 4,000 emails, enough to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Data directory with `EDGE_CASE_ROWS` appended to the small tables."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Data directory in which every table except candidate_labels is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            table if name == "candidate_labels" else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
