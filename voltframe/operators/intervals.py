"""Count events over date intervals. Each event has a `start_date` and an `end_date`, both inclusive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from voltframe.functions.literals import literal
from voltframe.functions.times import utc_date
from voltframe.operators.rollups import aggregate
from voltframe.operators.windows import RowWindow


def filter_overlapping(events: DataFrame, first: date, last: date) -> DataFrame:
    """Return the events that overlap the date range by at least one day."""
    return events.where(
        f"start_date <= end_date AND start_date <= {literal(last)} AND end_date >= {literal(first)}"
    )


def explode_covered_days(
    events: DataFrame, key: str, first: date, last: date
) -> DataFrame:
    """Explode each event into one row per `date` it covers within the range."""
    return _clip_to_range(events, key, first, last).selectExpr(
        key, "explode(sequence(start_date, end_date)) AS date"
    )


def active_count_timeline(events: DataFrame, key: str) -> DataFrame:
    """Return the `active` event count at each `date` where it may change, as a timeline for an as-of join.

    Each event produces two rows regardless of its duration, so long-running events add no extra cost.
    """
    return _running_count(
        _to_count_deltas(events.where("start_date <= end_date"), key), key
    )


def count_active_per_day(
    events: DataFrame, keys_df: DataFrame, key: str, first: date, last: date
) -> DataFrame:
    """Count `active` events on every `date` in the range, including zeros, for each series in `keys_df` or `events`."""
    initial_deltas = keys_df.selectExpr(key, f"{literal(first)} AS date", "0 AS change")
    deltas = _to_count_deltas(
        _clip_to_range(events, key, first, last), key
    ).unionByName(initial_deltas)
    counts = _running_count(
        deltas.where(f"{key} IS NOT NULL AND date <= {literal(last)}"), key
    )
    interval_end = (
        f"coalesce(date_sub({RowWindow(key).over('lead(date)')}, 1), {literal(last)})"
    )
    intervals = counts.selectExpr("*", f"{interval_end} AS step_end")
    return intervals.selectExpr(
        key, "explode(sequence(date, step_end)) AS date", "active"
    )


def _clip_to_range(events: DataFrame, key: str, first: date, last: date) -> DataFrame:
    return filter_overlapping(events, first, last).selectExpr(
        key,
        f"greatest(start_date, {literal(first)}) AS start_date",
        f"least(end_date, {literal(last)}) AS end_date",
    )


def _to_count_deltas(events: DataFrame, key: str) -> DataFrame:
    starts = "struct(start_date AS date, 1 AS change)"
    ends = "struct(date_add(end_date, 1) AS date, -1 AS change)"
    return events.selectExpr(key, f"inline(array({starts}, {ends}))")


def _running_count(deltas: DataFrame, key: str) -> DataFrame:
    net_deltas = aggregate(deltas, [key, "date"], "sum(change) AS change")
    return net_deltas.selectExpr(
        key, "date", f"int({RowWindow(key).running('sum(change)')}) AS active"
    )


def with_next_instant(
    events: DataFrame, key: str, ts_col: str, output_col: str
) -> DataFrame:
    """Return each series' distinct timestamps, with the next timestamp in `output_col` (null for the last).

    A series can have any number of timestamps, so the window is partitioned by UTC day to limit skew. A second window
    over the days supplies the successor of each day's last timestamp.
    """
    dated = (
        events.select(key, ts_col)
        .distinct()
        .selectExpr("*", f"{utc_date(ts_col)} AS _day")
    )
    first_per_day = aggregate(dated, [key, "_day"], f"min({ts_col}) AS _first")
    next_days = first_per_day.selectExpr(
        key, "_day", f"{RowWindow(key, '_day').over('lead(_first)')} AS _next_day"
    )
    next_in_day = RowWindow(f"{key}, _day", ts_col).over(f"lead({ts_col})")
    return dated.join(next_days, [key, "_day"]).selectExpr(
        key, ts_col, f"coalesce({next_in_day}, _next_day) AS {output_col}"
    )
