"""SparkSession creation and tuning for the CLI, tests and notebooks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A feature build generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A reading takes about 3 bytes in Parquet and 10 in a shuffle, but over 100 during a sort.
_SMALL_READINGS_BYTES = 64 << 20
_READINGS_BYTES_PER_PARTITION = 2 << 20
_READINGS_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m",
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("voltframe").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection.

    Contexts are reference-counted and may overlap across threads; the last one to exit unsets the config. An explicitly
    configured value is never overridden.
    """
    with _shuffle_cleanup_lock:
        manages_cleanup = (
            spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if manages_cleanup:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            _shuffle_cleanup_refcounts[spark] += 1
    try:
        yield
    finally:
        if manages_cleanup:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def use_local_defaults(spark: SparkSession) -> None:
    """Tune shuffles, file splits and file listing for local mode. Explicit settings win; no-op on a cluster."""
    if not is_local(spark):
        return
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 512 * 1024,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 1024,
    }
    _set_defaults(spark, defaults)


def tune_partitions_for_readings(spark: SparkSession, table_bytes: int) -> None:
    """Scale the partition count with a large readings table to keep tasks small and avoid sort spills.

    Spark sizes tasks by compressed bytes and never starts a shuffle with more partitions than configured. Jobs return
    lazy DataFrames, so these settings persist for the rest of the session. Explicit task sizes are not overridden.
    """
    if table_bytes <= _SMALL_READINGS_BYTES:
        return
    _set_defaults(spark, _READINGS_TASK_SIZES)
    target_partitions = ceil(table_bytes / _READINGS_BYTES_PER_PARTITION)
    if target_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS, str(target_partitions))


def _set_defaults(spark: SparkSession, defaults: Mapping[str, object]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))
