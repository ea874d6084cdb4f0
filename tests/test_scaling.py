"""Tests for query plan properties that matter only on large or skewed data."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from tests.support import (
    make_arrow_table,
    at,
    append_parquet_file,
    sum_scan_metric,
    collect_sorted_rows,
    write_inputs,
)
from voltframe.config import DEFAULT_CONFIG
from voltframe.features import neighbours
from voltframe.features.history import FeedHistory
from voltframe.operators import joins
from voltframe.operators.joins import fan_out_join
from voltframe.plans import audits, benchmark, exchange, features, prices, supply
from voltframe.sources.tables import open_inputs, read_table
from voltframe.workspace import materialize


@pytest.fixture
def large(spark):
    """Return a session with auto-broadcast and AQE disabled, so tables plan as large and partitions aren't coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        features.forecast_features,
        prices.align_zones,
        supply.active_outage_counts,
        exchange.consumer_prices,
        audits.price_gaps,
        audits.run_input_counts,
        benchmark.summarize_folds,
    ],
)
def test_plan_avoids_single_partitions_cross_joins_and_python_udfs(
    large, sample_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InArrow",
        plan_of(job(large, sample_dir)),
    )


def test_feature_matrix_scans_large_tables_once_and_broadcasts_only_bounded_tables(
    large, sample_dir, plan_of
):
    plan = plan_of(features.feature_matrix(large, sample_dir))
    assert len(re.findall(r"FileScan parquet \[zone#\d+,ts#", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[site#\d+,ts#", plan)) == 1
    assert all(
        re.search("_day_off|_key#", line)
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_forecast_features_read_materialized_rollups_instead_of_hourly_tables(
    large, sample_dir
):
    files = features.forecast_features(large, sample_dir).inputFiles()
    assert not any(
        file.endswith(("/prices.parquet", "/weather.parquet")) for file in files
    )
    assert (
        len({file.rpartition("/")[0] for file in files if "/price-days-" in file}) == 1
    )


def test_fx_rate_pushes_date_filter_down_to_price_scan(large, sample_dir, plan_of):
    plan = plan_of(exchange.consumer_prices(large, sample_dir), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)


@pytest.mark.parametrize(
    ("stale_days", "steps"), [(0, 1), (100, 2), (500, 3), (9999, 3)]
)
def test_latest_common_date_search_scans_recent_data_first(
    large, tmp_path, monkeypatch, stale_days, steps
):
    noon = at(f"{DEFAULT_CONFIG.run_date}T12:00")
    scan_row_counts = []
    for min_age in range(0, 600, 20):
        zone_ages = [
            (zone, age)
            for age in range(min_age, min_age + 20)
            for zone in "AB"
            if zone == "A" or age >= stale_days
        ]
        readings = [(zone, noon - timedelta(age), age, noon) for zone, age in zone_ages]
        append_parquet_file(
            tmp_path / "prices.parquet", make_arrow_table("prices", readings)
        )
    inputs = open_inputs(
        large,
        write_inputs(
            tmp_path / "rest", zones=[{"zone": "Z", "zone_de": "A", "zone_dk2": "B"}]
        ),
    )
    history = FeedHistory(
        inputs.replacing(prices=read_table(large, tmp_path, "prices")),
        run_date=DEFAULT_CONFIG.run_date,
    )

    def materialize_spy(df, purpose):
        scan_row_counts.append(
            sum_scan_metric(df, "numOutputRows", "prices.parquet")
            if not scan_row_counts
            else None
        )
        return materialize(df, purpose)

    monkeypatch.setattr(neighbours, "materialize", materialize_spy)
    assert collect_sorted_rows(neighbours.get_latest_market_means(history)) == [
        ("A", "B", stale_days, stale_days)
    ] * (stale_days < 600)
    assert len(scan_row_counts) == steps and 0 < scan_row_counts[0] <= 2 * 20


@pytest.mark.parametrize(("dates", "zones"), [(1, 2000), (100, 1000)])
def test_fan_out_join_spreads_skewed_key_across_partitions(large, dates, zones):
    large.conf.set("spark.sql.shuffle.partitions", "64")
    series_df = large.range(dates).selectExpr(
        "'hub' AS site", "date_from_unix_date(int(id)) AS date"
    )
    links_df = large.range(zones).selectExpr("id AS zone", "'hub' AS site")
    partition_counts_df = (
        fan_out_join(series_df, links_df, "site")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == dates * zones
    assert len(partition_sizes) > 32 and max(partition_sizes) < 0.1 * sum(
        partition_sizes
    )


def test_fan_out_join_replicates_only_series_rows_with_skewed_keys(large, monkeypatch):
    join_inputs = []
    monkeypatch.setattr(
        joins,
        "large_join",
        lambda left, right, *_: join_inputs.extend([left, right]) or left,
    )
    series_df = large.range(101).selectExpr("IF(id = 100, 'hub', string(id)) AS site")
    links_df = large.range(260).selectExpr(
        "id AS zone", "IF(id >= 100, 'hub', string(id)) AS site"
    )
    fan_out_join(series_df, links_df, "site")
    assert [df.count() for df in join_inputs] == [260, 100 + 160 // 16]
