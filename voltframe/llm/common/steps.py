"""Run long jobs as a sequence of steps whose results are materialized to Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from voltframe.workspace import Materializer, new_temp_path, temporary_folder

_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# A single row may hold a whole text block, so the Parquet writer checks its buffer sizes starting at the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@contextmanager
def stored_steps(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[Materializer]:
    """Like `temporary_tables`, but delete each step's shuffle files as soon as its result is materialized.

    Shuffle cleanup requires a session config, so tables are read back in a separate session, to which `settings` are
    also applied. The caller's session and its other queries are not affected. Use `materialize_to_session` to return a
    result to the caller's session.
    """
    step_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - step_session.conf.getAll.items())
    for key, value in {**inherited_conf, **_STEP_SETTINGS, **(settings or {})}.items():
        step_session.conf.set(key, value)
    with temporary_folder(spark, "steps") as folder:
        yield lambda df, label: _write_and_reload(
            df, f"{folder}/{label}-{uuid4().hex}", step_session
        )


def materialize_to_session(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write `df` to a path that outlives the `stored_steps` context and read it back in the given session."""
    return _write_and_reload(df, new_temp_path(spark, label), spark)


def _write_and_reload(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
