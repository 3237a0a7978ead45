"""Spark session setup for the CLI, and storage settings that apply to any session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# These settings only affect performance, never results.
STORAGE_SETTINGS = {
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Late events are never dropped, so streaming state is unbounded and should be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = {
    **STORAGE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writes report their row counts through listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Reference counts of active ``storage_settings`` contexts, per session and config key.
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def storage_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any ``STORAGE_SETTINGS`` the caller has not set, for the duration of a write or stream startup."""
    with _override_lock:
        keys = [
            key
            for key in STORAGE_SETTINGS
            if (spark, key) in _override_counts or spark.conf.get(key, None) is None
        ]
        for key in keys:
            _override_counts[spark, key] += 1
            spark.conf.set(key, STORAGE_SETTINGS[key])
    try:
        yield
    finally:
        with _override_lock:
            for key in keys:
                _override_counts[spark, key] -= 1
                if not _override_counts[spark, key]:
                    del _override_counts[spark, key]
                    spark.conf.unset(key)
