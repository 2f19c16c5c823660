"""Shared infrastructure for streaming jobs.

Each job stores its checkpoint and tables in one directory and resumes from that checkpoint on
restart. Spark replays an incomplete micro-batch with the same batch ID, and the tables read only
one write per batch ID, so no rows are lost or duplicated.

Emails may arrive months late and must still be counted, so no job sets a watermark. State is limited
to keys and small aggregates, and should use the RocksDB state store (see `mailsift.session`).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mailsift.sources.incremental import AppendTable, UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output table."""

    stream: DataFrame
    folder: str
    table: AppendTable | UpsertTable
    write_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing `trigger_options` to `DataStreamWriter.trigger`."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write_batch)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def create_append_job(stream: DataFrame, job_dir: str) -> StreamJob:
    """Create a job that appends every row of `stream` to its output table."""
    table = AppendTable(stream.sparkSession, f"{job_dir}/table", stream.schema)
    return StreamJob(stream, job_dir, table, table.write)


def create_upsert_job(
    aggregate: DataFrame, job_dir: str, key_columns: Sequence[str]
) -> StreamJob:
    """Create a job that upserts a streaming `aggregate`, writing only the rows changed by each batch."""
    table = UpsertTable(
        aggregate.sparkSession, f"{job_dir}/table", aggregate.schema, key_columns
    )
    return StreamJob(aggregate, job_dir, table, table.write, "update")


def deduplicate_stream(stream: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate `stream` by `key_column`, regardless of how far apart duplicates arrive.

    Spark's deduplication shuffles every row by key. Duplicates within each Arrow batch are dropped
    before the shuffle, so that a burst of redeliveries does not skew a single task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key_column], return_index=True)[1])

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key_column]
    )
