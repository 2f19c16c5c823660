"""Reader configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# By default, Spark silently skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes every new file, regardless of age, in size-limited micro-batches."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
