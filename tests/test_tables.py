"""Tests for stored tables and the shared directory: upserts, lookups, crash recovery and cleanup."""

from __future__ import annotations

from pathlib import Path
from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import day, make_dataframe, sum_scan_metric, collect_sorted_rows
from voltframe.files import HadoopFolder, CommitLog
from voltframe.sinks import tables
from voltframe.sinks.tables import Table, month_partition_expr
from voltframe.workspace import materialize, shared_folder, temporary_tables

SCHEMA = "key string, date date, value int"
KEYS = ["key", "date"]
JANUARY = ("a", day(1), 1)
FEBRUARY = ("a", day(40), 2)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    stored_table = Table(spark, tmp_path, month_partition_expr("date"))
    stored_table.overwrite(make_dataframe(spark, SCHEMA, [JANUARY, FEBRUARY]))
    return stored_table


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_upsert_writes_only_changed_rows_and_preserves_reader_snapshots(spark, table):
    snapshot_df = table.read()
    changes = [("a", day(40), 3), ("b", day(2), 4)]
    table.upsert(make_dataframe(spark, SCHEMA, changes), KEYS)
    assert collect_sorted_rows(table.read()) == [JANUARY, *changes]
    assert (
        collect_sorted_rows(
            spark.read.parquet(
                *set(table.read().inputFiles()) - set(snapshot_df.inputFiles())
            )
        )
        == changes
    )
    assert (
        collect_sorted_rows(
            table.lookup(make_dataframe(spark, SCHEMA, [FEBRUARY]).select(*KEYS))
        )
        == changes[:1]
    )
    assert collect_sorted_rows(snapshot_df) == [JANUARY, FEBRUARY]


def test_repeated_upserts_and_deletes_are_compacted(spark, table):
    rng = Random(0)
    expected = {(str(key), day(1)): key for key in range(5000)}
    table.overwrite(
        make_dataframe(
            spark, SCHEMA, [(*key, value) for key, value in expected.items()]
        )
    )
    for value in range(14):
        upsert_key, delete_key = (
            (str(rng.randrange(3)), day(rng.choice([1, 40]))) for _ in range(2)
        )
        table.upsert(
            make_dataframe(spark, SCHEMA, [(*upsert_key, value)]),
            KEYS,
            dropped=make_dataframe(spark, SCHEMA, [(*delete_key, 0)]),
        )
        expected.pop(delete_key, None)
        expected[upsert_key] = value
        assert (
            len({file.partition("/part=")[0] for file in table.read().inputFiles()})
            <= 6
        )
    assert collect_sorted_rows(table.read()) == sorted(
        (*key, value) for key, value in expected.items()
    )


def test_lookup_of_late_records_avoids_full_partition_scan(spark, tmp_path):
    stored_table = Table(spark, tmp_path, month_partition_expr("date"), sort_by=KEYS)
    initial_keys = spark.range(300_000).selectExpr(
        "string(id % 5000) AS key", "DATE '2024-01-01' + int(id DIV 5000) AS date"
    )
    stored_table.overwrite(initial_keys.selectExpr("*", "1 AS value"))
    stored_table.upsert(
        make_dataframe(spark, SCHEMA, [("7", day(9), 2), ("8", day(9), 2)]), KEYS
    )

    late_keys = make_dataframe(
        spark, SCHEMA, [("7", day(9), 0), ("4000", day(20), 0)]
    ).select(*KEYS)
    next_day_keys = spark.range(5000).selectExpr(
        "string(id) AS key", "DATE '2024-03-01' AS date"
    )
    for keys in (late_keys, late_keys.union(next_day_keys)):
        assert collect_sorted_rows(stored_table.lookup(keys)) == [
            ("4000", day(20), 1),
            ("7", day(9), 2),
        ]
        assert (
            0
            < sum_scan_metric(stored_table.lookup(keys), "numOutputRows", tmp_path)
            < 0.06 * 31 * 5000
        )
    full_series_df = stored_table.lookup(late_keys.select("key"))
    assert (
        sum_scan_metric(full_series_df, "numOutputRows", tmp_path) < 0.06 * 300_000
        and full_series_df.count() == 120
    )


@pytest.mark.parametrize("series", [0, 3, 40, 400])
def test_pruning_keeps_all_matching_rows_even_with_unsorted_layer(
    spark, tmp_path, series
):
    rng, expected = Random(series), {}
    for value, sort_by in enumerate([(), KEYS, KEYS]):
        rows = {
            (str(rng.randrange(400)), day(rng.randint(1, 90))): value
            for _ in range(9000)
        }
        stored_table = Table(spark, tmp_path, month_partition_expr("date"), sort_by)
        stored_table.upsert(
            make_dataframe(spark, SCHEMA, [(*key, value) for key in rows]), KEYS
        )
        expected |= rows
    keys = {
        (str(rng.randrange(series)), day(rng.randint(70, 80)))
        for _ in range(9 * series)
    }
    keys |= {
        (str(series_id), day(rng.randint(1, 40))) for series_id in range(series // 8)
    }
    result_df = stored_table.lookup(
        make_dataframe(spark, "key string, date date", keys)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*key, expected[key]) for key in keys & expected.keys()
    )


def test_delete_by_key_and_overwrite_with_empty_dataframe(spark, table):
    table.upsert(
        make_dataframe(spark, SCHEMA, []),
        KEYS,
        dropped=make_dataframe(spark, SCHEMA, [JANUARY]),
    )
    assert collect_sorted_rows(table.read()) == [FEBRUARY]
    table.overwrite(make_dataframe(spark, SCHEMA, []))
    assert (collect_sorted_rows(table.read()), table.read().columns) == (
        [],
        ["key", "date", "value"],
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().selectExpr(
        "key", "date", "IF(value = 2, raise_error('executor lost'), 9) AS value"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert collect_sorted_rows(Table(spark, table.path).read()) == [JANUARY, FEBRUARY]


def test_rerun_recovers_from_crash_before_commit(spark, table, monkeypatch):
    updates_df = make_dataframe(spark, SCHEMA, [("a", day(1), 5)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "add", Mock(side_effect=InterruptedError))
        table.upsert(updates_df, KEYS)
    reopened_table = Table(spark, table.path, month_partition_expr("date"))
    assert collect_sorted_rows(reopened_table.read()) == [JANUARY, FEBRUARY]
    reopened_table.upsert(updates_df, KEYS)
    assert collect_sorted_rows(reopened_table.read()) == [("a", day(1), 5), FEBRUARY]
    assert len(reopened_table.leftovers()) == 1


def test_commit_log_detects_concurrent_writer(spark, tmp_path):
    first_log, second_log = (CommitLog(HadoopFolder(spark, tmp_path)) for _ in range(2))
    first_log.add({"writer": 1})
    with pytest.raises(FileExistsError):
        second_log.add({"writer": 2})
    assert second_log.current() == {"writer": 1}


def test_append_once_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id, row in [(0, JANUARY), (1, FEBRUARY), (1, ("retried", day(9), 9))]:
        Table(spark, tmp_path).append_once(
            make_dataframe(spark, SCHEMA, [row]), batch_id
        )
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [JANUARY, FEBRUARY]


def test_commit_log_layer_count_stays_bounded_across_appends(spark, tmp_path):
    for batch_id in range(20):
        Table(spark, tmp_path).append_once(
            spark.range(500 * batch_id, 500 * batch_id + 500, numPartitions=1), batch_id
        )
    assert len(CommitLog(HadoopFolder(spark, tmp_path)).current()["layers"]) <= 6
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [
        (i,) for i in range(10_000)
    ]


def test_cleanup_removes_only_old_versions_from_current_run(spark, table, monkeypatch):
    unrelated_dir = Path(table.path, "data", "someone-elses")
    unrelated_dir.mkdir()
    preexisting_dirs = {str(directory) for directory in unrelated_dir.parent.iterdir()}
    monkeypatch.setattr(tables, "_RETAINED_VERSIONS", 0)
    reopened_table = Table(spark, table.path)
    for value in range(3):
        reopened_table.overwrite(make_dataframe(spark, SCHEMA, [("a", day(1), value)]))
    assert set(reopened_table.leftovers()) == preexisting_dirs
    assert collect_sorted_rows(table.read()) == [("a", day(1), 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_tables_are_deleted_when_context_exits_with_error(spark):
    retained_df = materialize(spark.range(3), "numbers")
    with pytest.raises(InterruptedError), temporary_tables(spark) as materialize_temp:
        files = [
            Path(urlparse(file).path)
            for file in materialize_temp(spark.range(3), "numbers").inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise InterruptedError
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={"spark.master": "yarn"},
        **{"sparkContext.getCheckpointDir.return_value": None},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
