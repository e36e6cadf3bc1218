"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Required for correctness: days and hours are UTC, and duplicate JSON keys keep the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only, so values already set by the cluster are not overridden.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Readings compress to about ten bytes each, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Readings are over ten times larger in a sort or a hash table, so keep partitions small.
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 << 20),
    # Write each task's few date partitions concurrently to avoid sorting by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Merge session windows locally before each site's events are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep streaming state off-heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's settings to the session and return it. Called by every reader."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
