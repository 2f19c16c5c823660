"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Streaming state is never evicted, so store it on disk with RocksDB instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "mailsift", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and resource sizing come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
