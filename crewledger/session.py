"""Build a SparkSession with defaults tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries have no watermark, so their state is unbounded and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Backfills and streaming queries repeatedly run plans with several hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows wide plans down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "crewledger",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. The default settings affect performance only, not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
