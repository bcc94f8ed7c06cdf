"""SparkSession builder tuned for these jobs. Their correctness does not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The chargeback monitor keeps one state row per merchant and month; use RocksDB so state can exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With 400 columns, the default batch of 4096 rows far exceeds the CPU caches.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # With one sketch per measure, Spark would otherwise fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Codegen is slow for 400-column projections, and most of them are shared across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("marginbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
