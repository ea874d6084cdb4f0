"""Tests for selecting the stale zones that can be rebuilt from a lookback window alone."""

from __future__ import annotations

from datetime import date, timedelta

from tests.support import at, make_dataframe
from voltframe.incremental.training import filter_zones_with_full_lookback
from voltframe.sources.tables import Inputs

START = date(2024, 3, 1)


def test_partial_rebuild_requires_full_windows_and_gas_close_within_lookback(spark):
    # Zone -> (day offsets stored before the stale date, day offsets on which its ticker has a closing price).
    cases = {
        "enough": (range(8), [-5, 1]),
        "late close": (range(8), [-5, 2]),
        "close on a day it lacks": (range(1, 9), [-5, 0]),
        "nothing to carry": (range(7), [5]),
        "no closes": (range(7), []),
        "few rows": (range(-9, 6), [0]),
    }
    zone_dates = [
        (zone, START + timedelta(offset))
        for zone, (stored_offsets, _) in cases.items()
        for offset in (*stored_offsets, 10, 11, 12)
    ]
    quotes = [
        (zone, START + timedelta(offset), 1.0, at("2024-04-01"))
        for zone in cases
        for offset in cases[zone][1]
    ]
    zones_df = make_dataframe(
        spark, "zones", [{"zone": zone, "ticker": zone} for zone in cases]
    )
    inputs = Inputs(
        {
            "zones": zones_df,
            "gas_quotes": make_dataframe(spark, "gas_quotes", quotes),
        }.get
    )
    stale_df = zones_df.selectExpr("zone", "DATE '2024-03-11' AS stale_from")
    eligible_df = filter_zones_with_full_lookback(
        spark.createDataFrame(zone_dates, "zone string, date date"),
        inputs,
        stale_df,
        START,
    )
    assert {row.zone for row in eligible_df.collect()} == {
        "enough",
        "nothing to carry",
        "no closes",
    }
