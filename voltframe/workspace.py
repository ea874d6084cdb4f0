"""Utilities for storing intermediate results and running independent steps concurrently in one session."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from voltframe.files import HadoopFolder
from voltframe.session import is_local

Materializer = Callable[[DataFrame, str], DataFrame]

_MAX_CONCURRENT_STEPS = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which every executor can reach and which outlives them.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="voltframe-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path inside the shared folder."""
    return str(output_dir).rstrip("/") if output_dir else new_temp_path(spark, "output")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to Parquet and read them back, truncating lineage to avoid recomputation on reuse or executor loss."""
    return _write_and_read(rows, new_temp_path(rows.sparkSession, purpose))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path inside the shared folder and delete anything written to it on exit."""
    folder = HadoopFolder(spark, shared_folder(spark))
    try:
        yield f"{folder.path}/{folder.claim(purpose)}"
    finally:
        folder.release_all_but(set())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function whose tables are deleted on exit, so they must not be read after the block."""
    with temporary_folder(spark, "scratch") as folder:
        yield lambda rows, purpose: _write_and_read(
            rows, f"{folder}/{purpose}-{uuid4().hex}"
        )


class SnapshotMaterializer:
    """Materializes loop state, keeping at most two snapshots in storage regardless of the number of iterations."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = HadoopFolder(spark, shared_folder(spark))
        self._purpose = purpose

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write a new snapshot, and only then delete the previous one, since `rows` may depend on it."""
        name = self._folder.claim(self._purpose)
        snapshot = _write_and_read(rows, f"{self._folder.path}/{name}")
        self._folder.release_all_but({name})
        return snapshot


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so executors don't need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
