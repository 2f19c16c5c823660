"""Incremental Parquet tables with atomic batch commits.

Each write goes to a new directory and is committed by a marker file. Interrupted writes are
therefore never visible, a batch that is written twice is read only once, and nothing is ever
overwritten or deleted. Each table supports a single writer at a time.

A table can be partitioned by an expression on its key, so that operations on a subset of keys
read only the matching partitions.
"""

import math
import uuid
from collections.abc import Container, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mailsift.operators.frames import collect_bounded, deduplicate_by_key
from mailsift.sources import storage

MAX_PARTITIONS = 1024
IDS_PER_RANGE = 1 << 20

_BATCH_COLUMN = "_batch"
_PARTITION_COLUMN = "table_part"


def partition_by_id_range(key: str) -> Column:
    """Build a range partition expression for increasing IDs. Nearby IDs tend to change together, so colocate them."""
    return F.pmod(
        F.call_function("div", F.col(key), F.lit(IDS_PER_RANGE)), F.lit(MAX_PARTITIONS)
    )


class AppendTable:
    """An append-only table of numbered batches.

    `partition_expr` maps each row to one of at most `MAX_PARTITIONS` integer partition IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._part = partition_expr

    def batches(self) -> dict[int, str]:
        """Return the directory of each committed batch, keyed by batch ID in ascending order."""
        marker_names = storage.list_names(self._spark, f"{self._path}/_finished")
        return {
            int(name.partition("-")[0]): f"{self._path}/{name}" for name in marker_names
        }

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` and commit it as batch `batch_id`."""
        dir_name = f"{batch_id:012d}-{uuid.uuid4().hex}"
        df = df.select(*self._schema.names)
        writer = (
            df.write
            if self._part is None
            else df.withColumn(_PARTITION_COLUMN, self._part).write.partitionBy(
                _PARTITION_COLUMN
            )
        )
        writer.parquet(f"{self._path}/{dir_name}")
        storage.write_text(self._spark, f"{self._path}/_finished/{dir_name}", "")

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partition IDs for the keys in `df`."""
        if self._part is None:
            return {0}
        return {
            partition
            for (partition,) in collect_bounded(
                df.select(self._part).dropna().distinct(), MAX_PARTITIONS, "parts"
            )
        }

    def folders(
        self,
        batch_ids: Container[int] | None = None,
        parts: Container[int] | None = None,
    ) -> list[tuple[int, str]]:
        """List (partition ID, directory) pairs for committed batches, oldest first.

        `batch_ids` and `parts` filter by batch and partition ID; None means no filter.
        """
        partition_dirs = []
        for batch_id, batch_dir in self.batches().items():
            if batch_ids is not None and batch_id not in batch_ids:
                continue
            if self._part is None:
                partition_dirs.append((0, batch_dir))
            else:
                dir_names = (
                    name
                    for name in storage.list_names(self._spark, batch_dir)
                    if name.startswith(_PARTITION_COLUMN)
                )
                partition_dirs += [
                    (int(name.partition("=")[2]), f"{batch_dir}/{name}")
                    for name in dir_names
                ]
        return [
            (partition, path)
            for partition, path in partition_dirs
            if parts is None or partition in parts
        ]

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read the given directories using the table's schema."""
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read(
        self,
        batch_ids: Container[int] | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        """Read committed batches, optionally restricted to `batch_ids` and the partitions in `parts`."""
        return self.read_folders(path for _, path in self.folders(batch_ids, parts))


class UpsertTable:
    """A merge-on-read table with one row per `key`, where rows from later batches replace earlier ones.

    Write cost scales with batch size rather than table size: only changed rows are appended, and readers
    merge them with the latest snapshot of their partition. Every `compact_every` batches, the changed
    partitions are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_expr: Column | None = None,
        compact_every: int = 100,
    ):
        self._key = list(key)
        self._columns = schema.names
        self._compact_every = compact_every
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", schema, partition_expr
        )
        changes_schema = StructType([*schema, StructField(_BATCH_COLUMN, LongType())])
        self._changes = AppendTable(
            spark, f"{path}/changes", changes_schema, partition_expr
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if the table has never been written."""
        return max([*self._snapshots.batches(), *self._changes.batches()], default=None)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partition IDs for the keys in `df`."""
        return self._snapshots.parts_of(df)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must contain at most one row per key. Batch IDs start at 0."""
        if batch_id == 0:
            self._snapshots.write(df, batch_id)
            return
        self._changes.write(
            df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint")), batch_id
        )
        if (
            batch_id % self._compact_every == 0
            and batch_id not in self._snapshots.batches()
        ):
            changed_partitions = {
                partition
                for partition, _ in self._changes.folders(
                    self._since_snapshot(batch_id)
                )
            }
            self._snapshots.write(self.read(parts=changed_partitions), batch_id)

    def read(
        self, as_of: float = math.inf, parts: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally as of batch `as_of` and restricted to the partitions in `parts`."""
        snapshot_dirs = dict(
            self._snapshots.folders(
                {b for b in self._snapshots.batches() if b <= as_of}, parts
            )
        )
        change_dirs = self._changes.folders(self._since_snapshot(as_of), parts)
        changed_partitions = {partition for partition, _ in change_dirs}
        unchanged_snapshots = self._snapshots.read_folders(
            snapshot_dirs[partition]
            for partition in snapshot_dirs.keys() - changed_partitions
        )
        if not change_dirs:
            return unchanged_snapshots
        stale_snapshots = self._snapshots.read_folders(
            snapshot_dirs[partition]
            for partition in snapshot_dirs.keys() & changed_partitions
        )
        changes = self._changes.read_folders(path for _, path in change_dirs)
        latest_changes = deduplicate_by_key(
            changes, self._key, greatest=_BATCH_COLUMN
        ).select(*self._columns)
        return unchanged_snapshots.unionByName(
            stale_snapshots.join(changes, self._key, "left_anti")
        ).unionByName(latest_changes)

    def _since_snapshot(self, as_of: float) -> set[int]:
        """Return the IDs of change batches up to `as_of` that were not yet compacted into a snapshot at that point."""
        snapshot_batch_id = max(
            (batch_id for batch_id in self._snapshots.batches() if batch_id <= as_of),
            default=-1,
        )
        return {
            batch_id
            for batch_id in self._changes.batches()
            if snapshot_batch_id < batch_id <= as_of
        }
