"""Tests for incremental refreshes with reruns, skipped runs and row deletions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow as pa

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    append_parquet_file,
    read_input,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)
from voltframe.config import DEFAULT_CONFIG
from voltframe.plans import features_sql, prices_sql, refresh
from voltframe.sinks.tables import Table
from voltframe.sources.tables import SCHEMAS


def test_skipped_and_repeated_runs_do_not_drop_or_duplicate_rows(
    spark, odd_dir, tmp_path
):
    initial_prices = run_sql(
        odd_dir,
        "SELECT * FROM prices WHERE fetched_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'",
    )
    initial_config = replace(DEFAULT_CONFIG, run_date=date(2025, 4, 1))
    refresh.refresh_daily_prices(
        spark,
        write_inputs(tmp_path / "spring", prices=initial_prices),
        tmp_path,
        initial_config,
    )

    for expected_changes in ({"inserted", "updated", "unchanged"}, {"unchanged"}):
        refreshed = refresh.refresh_daily_prices(spark, odd_dir, tmp_path).toArrow()
        assert_same_rows(
            refreshed.drop_columns("change"), run_sql(odd_dir, prices_sql.DAILY_PRICES)
        )
        assert set(refreshed["change"].to_pylist()) == expected_changes


def test_late_arriving_file_is_loaded_and_rewrites_only_the_affected_day(
    spark, tmp_path
):
    def append_and_refresh(*readings: tuple[str, str]) -> set[str]:
        rows = [(zone, at(ts), 1.0, at("2024-01-01")) for zone, ts in readings]
        append_parquet_file(
            tmp_path / "inputs/prices.parquet", make_arrow_table("prices", rows)
        )
        changes.append(
            collect_sorted_rows(
                refresh.refresh_daily_prices(
                    spark, f"{tmp_path}/inputs", tmp_path
                ).select("change")
            )
        )
        return set(Table(spark, tmp_path / "daily_prices").read().inputFiles())

    changes = []
    initial_files = append_and_refresh(
        ("A", "2024-01-02T10:00"), ("A", "2024-01-03T10:00"), ("B", "2024-01-02T10:00")
    )
    new_files = append_and_refresh(("A", "2024-01-02T11:00")) - initial_files
    assert changes[-1] == [("unchanged",), ("unchanged",), ("updated",)]
    assert collect_sorted_rows(
        spark.read.parquet(*new_files).select("zone", "date", "periods")
    ) == [("A", date(2024, 1, 2), 2)]


def test_null_revision_for_shared_site_deletes_rows_of_linked_zones(
    spark, odd_dir, tmp_path
):
    tables = {name: read_input(odd_dir, name) for name in SCHEMAS}
    null_revisions = run_sql(
        odd_dir,
        "SELECT * REPLACE (CAST(NULL AS DOUBLE) AS windspeed, TIMESTAMPTZ '2025-11-05 13:00:00+00' AS fetched_at)"
        " FROM (SELECT DISTINCT ON (ts) * FROM weather WHERE site = 'coast')"
        f" WHERE {prices_sql.MARKET_DATE} BETWEEN DATE '2025-10-15' AND DATE '2025-10-18'",
    )
    tables["weather"] = pa.concat_tables(
        [tables["weather"], null_revisions.cast(tables["weather"].schema)]
    )
    revised_dir = write_inputs(tmp_path, **tables)

    expected = run_sql(revised_dir, features_sql.TRAINING_FEATURES)
    assert expected.num_rows < run_sql(odd_dir, features_sql.TRAINING_FEATURES).num_rows
    assert_same_rows(
        refresh.refresh_training_features(spark, revised_dir).drop("is_new"), expected
    )
