"""Tests that shuffle files are cleaned up once the tables that need them are materialized."""

from __future__ import annotations

import time
from pathlib import Path

from voltframe.features import training
from voltframe.session import releasing_shuffles

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }


def test_materializing_training_rows_cleans_up_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(
        training, "training_rows", lambda _: spark.range(1000).repartition(3, "id")
    )
    initial_files = list_shuffle_files(spark)
    training_df = training.build_materialized_training_rows(None)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - initial_files
    assert len(training_df.collect()) == 1000


def test_overlapping_contexts_restore_session_config(spark):
    session = spark.newSession()
    first_context = releasing_shuffles(session)
    second_context = releasing_shuffles(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    session.conf.set(SHUFFLE_CLEANUP_CONF, "false")
    with releasing_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
