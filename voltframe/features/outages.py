"""Counts of concurrent nuclear outages per area."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from voltframe.operators.intervals import count_active_per_day, active_count_timeline

OUTAGE_COUNT_COLUMN = "nuclear_outage_se3"


def outage_events(notices: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate notices by area, start date and end date, dropping invalid date ranges.

    Notice numbers restart in every document, so they can't serve as a key. If the feed has a real identifier, such as
    the unit name, pass it in `extra_keys` to distinguish outages with the same dates.
    """
    return (
        notices.where("start_date <= end_date")
        .selectExpr("area", "start_date", "end_date", *extra_keys)
        .distinct()
    )


def build_outage_timeline(notices: DataFrame) -> DataFrame:
    """Return each area's active outage count, with one row per date on which it changes."""
    return active_count_timeline(outage_events(notices), "area").withColumnRenamed(
        "active", OUTAGE_COUNT_COLUMN
    )


def compute_daily_outage_counts(
    notices: DataFrame, areas: DataFrame, first: date, last: date
) -> DataFrame:
    """Count active outages for every area in `areas` on every date from `first` to `last`."""
    counts = count_active_per_day(outage_events(notices), areas, "area", first, last)
    return counts.withColumnRenamed("active", OUTAGE_COUNT_COLUMN)
