"""Spark session creation and configuration, tuned for these jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state never expires in these jobs, so store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid preallocating 4 MB of disk per partition, operator and restart regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Streams started inside the block retain the overrides.

    On exit, previous values are restored and previously unset keys are unset again.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. With ``spark-submit``, set ``master`` on the command line instead."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Documents and payloads are expensive to process, so even small partitions justify a task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # A stream would otherwise retain the checkpoints of all previous micro-batches.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **ROCKSDB_STATE_STORE_CONFIG,
        # Recording the Python call site of every column operation doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Iterative and streaming jobs cycle through more generated classes than the default 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName("docfacts").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
