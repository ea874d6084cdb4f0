"""Tests for the generic operators against brute-force results and hand-computed examples."""

from __future__ import annotations

from math import nan
from random import Random

import numpy as np
import pytest

from tests.support import at, day, make_dataframe, collect_sorted_rows
from voltframe.operators import dedup, intervals
from voltframe.operators.joins import asof_join, fan_out_join, stack_timelines
from voltframe.operators.regression import fit_least_squares
from voltframe.operators.rollups import aggregate_daily
from voltframe.operators.windows import RowWindow, nth_last_value, aggregate_last_n_rows

EARLY, LATE = at("2024-01-01"), at("2024-01-02")
SERIES_SCHEMA = "key string, date date, value double"


def test_first_row_per_key_keeps_whole_row_and_counts_duplicates(spark):
    versions = [("a", 2, "x"), ("a", 1, None), ("a", 1, None), (None, 0, "y")]
    df = make_dataframe(spark, "key string, rank int, note string", versions)
    assert collect_sorted_rows(
        dedup.first_row_per_key(df, ["key"], ["rank"], "count(*) AS copies")
    ) == [("a", 1, None, 3)]


def test_deduplication_does_not_coalesce_nulls_across_fetches(spark):
    versions = [("a", 1, None, EARLY), ("a", nan, 2, LATE)]
    df = make_dataframe(
        spark, "key string, x double, y double, fetched_at timestamp", versions
    )
    assert collect_sorted_rows(dedup.earliest_fetch(df, ["key"])) == [
        ("a", 1, None, EARLY)
    ]
    assert collect_sorted_rows(dedup.latest_fetch(df, ["key"])) == [
        ("a", None, 2, LATE)
    ]


def test_latest_response_fully_replaces_older_responses(spark):
    rows = [
        ("a", EARLY, EARLY),
        ("a", LATE, EARLY),
        ("a", LATE, LATE),
        ("a", LATE, LATE),
        ("b", EARLY, EARLY),
    ]
    df = make_dataframe(spark, "key string, ts timestamp, fetched_at timestamp", rows)
    assert collect_sorted_rows(dedup.latest_response(df, ["key"])) == [
        ("a", LATE, LATE),
        ("b", EARLY, EARLY),
    ]


def test_aggregate_daily_handles_dst_transitions(spark):
    year_start_epoch = int(at("2023-12-31T23:00").timestamp())
    hourly_df = spark.range(366 * 24).selectExpr(
        "'a' AS key", f"timestamp_seconds({year_start_epoch} + id * 3600) AS ts"
    )
    dst_days_df = aggregate_daily(
        hourly_df, "key", "Europe/Stockholm", "count(*) AS hours"
    ).where("hours != 24")
    assert collect_sorted_rows(dst_days_df) == [("a", day(91), 23), ("a", day(301), 25)]


def test_row_window_ignores_date_gaps(spark):
    rows_with_gaps = [
        ("a", day(1), 10),
        ("a", day(2), 20),
        ("a", day(9), None),
        ("a", day(30), 60),
    ]
    df = make_dataframe(spark, SERIES_SCHEMA, [*rows_with_gaps, ("b", day(3), 1)])
    window = RowWindow("key")
    result_df = df.selectExpr(
        "key",
        "date",
        f"{window.change('value')} AS change",
        f"{window.forward_fill('value')} AS filled",
        f"{window.rolling('avg', 'value', width=3, min_values=2)} AS with_today",
        f"{window.rolling('avg', 'value', width=3, min_values=2, include_current=False)} AS before_today",
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (None, 10, None, None),
        (10, 20, 15, None),
        (None, 20, 15, 15),
        (None, 60, 40, 15),
        (None, 1, None, None),
    ]


def test_aggregate_last_n_rows_does_not_skip_nulls(spark):
    df = make_dataframe(
        spark,
        SERIES_SCHEMA,
        [("a", day(1), 1), ("a", day(2), 4), ("a", day(3), None), ("b", day(1), 7)],
    )
    result_df = aggregate_last_n_rows(
        df, "key", 2, nth_last_value("value"), nth_last_value("value", 2), "avg(value)"
    )
    assert collect_sorted_rows(result_df) == [("a", None, 4, 4), ("b", 7, None, 7)]


def test_asof_join_matches_brute_force(spark):
    rng = Random(1)
    left_rows = [(key, day(rng.randint(1, 40))) for key in "abcd" for _ in range(25)]
    timelines = [
        [
            (key, day(n), rng.choice([None, 1.0 * n]))
            for key in keys
            for n in rng.sample(range(5, 45), 9)
        ]
        for keys in ("abz", "bc")
    ]

    def get_value_as_of(timeline: list[tuple], key: str, as_of_date) -> float | None:
        return max(
            (row for row in timeline if row[0] == key and row[1] <= as_of_date),
            default=[None],
        )[-1]

    right_dfs = (
        make_dataframe(spark, SERIES_SCHEMA.replace("value", name), rows)
        for name, rows in zip("xy", timelines)
    )
    joined_df = asof_join(
        make_dataframe(spark, "key string, date date", left_rows),
        stack_timelines(*right_dfs, key="key"),
        "key",
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, *(get_value_as_of(timeline, *row) for timeline in timelines))
        for row in sorted(left_rows)
    ]


def test_fan_out_join_matches_inner_join(spark):
    series_df = make_dataframe(
        spark,
        SERIES_SCHEMA,
        [(key, day(n), n) for key in ("hub", "own", "unused") for n in range(1, 30)],
    )
    link_rows = [("1", "hub"), ("2", "hub"), ("2", "own"), ("3", None), ("4", "gone")]
    links_df = make_dataframe(spark, "zone string, key string", link_rows)
    assert collect_sorted_rows(
        fan_out_join(series_df, links_df, "key")
    ) == collect_sorted_rows(series_df.join(links_df, "key").drop("key"))


def test_interval_counts_match_brute_force(spark):
    rng = Random(2)
    events = [
        (key, day(rng.randint(1, 40)), day(rng.randint(1, 40)))
        for key in "ab"
        for _ in range(20)
    ]
    events += [
        ("a", day(12), day(30_000)),
        ("a", day(30), day(30)),
        ("a", day(1), day(10)),
    ]
    events_df = make_dataframe(
        spark,
        "key string, start_date date, end_date date",
        [*events, ("a", None, day(20))],
    )
    expected = [
        (
            key,
            date,
            sum(
                event_key == key and start <= date <= end
                for event_key, start, end in events
            ),
        )
        for key in ("a", "b", "idle")
        for date in map(day, range(10, 31))
    ]
    keys_df = make_dataframe(
        spark, "key string", [("a",), ("a",), ("b",), ("idle",), (None,)]
    )
    assert (
        collect_sorted_rows(
            intervals.count_active_per_day(events_df, keys_df, "key", day(10), day(30))
        )
        == expected
    )
    covered_days_df = (
        intervals.explode_covered_days(events_df, "key", day(10), day(30))
        .groupBy("key", "date")
        .count()
    )
    assert collect_sorted_rows(covered_days_df) == [row for row in expected if row[2]]


def test_least_squares_matches_numpy_and_returns_null_for_unidentifiable_coefficients(
    spark,
):
    rng = np.random.default_rng(3)
    u, v = rng.normal(size=(2, 50)) * [[1], [1e4]]
    y = 3 + 2 * u - 0.001 * v + rng.normal(size=50)
    groups = {
        "regular": (u, v),
        "constant": (u, np.full(50, 0.1)),
        "collinear": (u, 1 - 3 * u),
    }
    rows = [
        (key, *values) for key, columns in groups.items() for values in zip(*columns, y)
    ]
    df = make_dataframe(
        spark,
        "key string, u double, v double, y double",
        [*rows, ("regular", None, 1, 1)],
    )
    fits = {
        row.key: row for row in fit_least_squares(df, "key", "y", ["u", "v"]).collect()
    }

    coefficients, rss, *_ = np.linalg.lstsq(np.column_stack([np.ones(50), u, v]), y)
    regular = fits["regular"]
    constant = fits["constant"]
    assert [regular.intercept, *regular.slopes, regular.rmse] == pytest.approx(
        [*coefficients, np.sqrt(rss[0] / 50)]
    )
    assert regular.fitted_rows == 50
    assert [constant.slopes[0], constant.intercept] == pytest.approx(
        np.polyfit(u, y, 1)
    )
    assert constant.slopes[1] is None
    assert tuple(fits["collinear"])[2:] == (None, None, None)
