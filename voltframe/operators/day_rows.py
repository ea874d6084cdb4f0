"""Deduplicate readings by packing multiple hours into each row.

Per-row shuffle overhead far exceeds the size of a single reading. Each task therefore first pivots the readings for a
series, day and fetch into arrays with one slot per hour, and only these packed rows are shuffled. Readings that are not
on the hour, or that follow a daylight saving transition, go into additional rows for the same day. These rows are
distinguished by `start`, the timestamp of the first slot in microseconds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from voltframe.functions.curves import CENTS_SENTINEL
from voltframe.functions.literals import literal
from voltframe.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from voltframe.operators.rollups import aggregate
from voltframe.operators.windows import RowWindow

_DAY = f"{SECONDS_PER_DAY * 10**6}L"
_HOUR = f"{SECONDS_PER_HOUR * 10**6}L"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def deduplicate_by_day(
    readings: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_by: str,
    time_zone: str,
    hours_per_row: int = 24,
    by_date: bool = False,
) -> DataFrame:
    """Keep the whole reading from the first fetch in sort order for each series and timestamp.

    Duplicates within a fetch resolve to the minimum of each value. Returns a few rows per series and `date`, all in the
    same partition. Each holds part of that day's `readings` as structs of ts, the value columns and fetched_at.

    Args:
        readings: Rows with the key, ts, the value columns and fetched_at.
        key: Column that identifies a series.
        value_cols: Numeric columns of a reading.
        order_by: Sort expression over fetched_at that ranks the fetches.
        time_zone: Time zone that defines day boundaries.
        hours_per_row: Hours packed into a row. Every slot evaluates every reading, so use fewer with many columns.
        by_date: Whether to range-partition the result by date.
    """
    ranked = _with_winning_hours(
        _repartition_fetches(
            _pivot_hours(readings, key, value_cols, time_zone, hours_per_row),
            key,
            by_date,
        ),
        key,
        order_by,
    )
    winning_hours = (
        f"filter(sequence(0, {hours_per_row - 1}), hour -> getbit(won, hour) = 1)"
    )
    reading_struct = f"struct({', '.join(_reading_exprs(value_cols))}, fetched_at)"
    return ranked.selectExpr(
        key, "date", f"transform({winning_hours}, hour -> {reading_struct}) AS readings"
    )


def deduplicate_readings(
    readings: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_by: str,
    hours_per_row: int = 24,
    by_date: bool = False,
    time_zone: str | None = None,
) -> DataFrame:
    """Deduplicate like `deduplicate_by_day`, but return one row per reading.

    Days are in UTC by default. If `time_zone` is given, the result keeps its `date` column and can be grouped by it
    without another shuffle. Rows are unpacked with `explode` because Spark generates code for it, whereas higher-order
    array functions are interpreted.
    """
    fetches = _pivot_hours(readings, key, value_cols, time_zone or "UTC", hours_per_row)
    ranked = _with_winning_hours(
        _repartition_fetches(fetches, key, by_date), key, order_by
    )
    date_cols = ["date"] if time_zone else []
    return _explode_hours(ranked, "won", hours_per_row).selectExpr(
        key, *date_cols, *_reading_exprs(value_cols), "fetched_at"
    )


def latest_in_window(
    readings: DataFrame,
    key: str,
    value_cols: Sequence[str],
    window: str,
    time_zone: str,
    hours_per_row: int = 12,
) -> DataFrame:
    """Return the latest fetched values per series, timestamp and `window`. Duplicates within a fetch must be identical.

    This is a single aggregation, so it also works on streams, where each state row covers `hours_per_row` hours.
    """
    latest_exprs = {
        name: ", ".join(
            f"max_by({name}, IF(hour = {hour}, fetched_at, NULL))"
            for hour in range(hours_per_row)
        )
        for name in value_cols
    }
    packed = _pack_hours(
        _with_date_and_hour(readings, time_zone, hours_per_row),
        key,
        window,
        latest_exprs,
    )
    return _explode_hours(packed, "filled", hours_per_row).selectExpr(
        key, *_reading_exprs(value_cols, narrowed=False)
    )


def _pivot_hours(
    readings: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time_zone: str,
    hours_per_row: int,
) -> DataFrame:
    """Pivot to one row per key, `date`, `start` and fetch, with downcast value arrays and a `filled` hour bitmask."""
    dated = _with_date_and_hour(
        readings.where(f"{key} IS NOT NULL AND ts IS NOT NULL"),
        time_zone,
        hours_per_row,
    )
    min_exprs = {
        name: ", ".join(
            f"min(IF(hour = {hour}, {name}, NULL))" for hour in range(hours_per_row)
        )
        for name in value_cols
    }
    return _downcast_arrays(
        _pack_hours(dated, key, "fetched_at", min_exprs), value_cols
    )


def _repartition_fetches(fetches: DataFrame, key: str, by_date: bool) -> DataFrame:
    return (
        fetches.repartitionByRange("date", key)
        if by_date
        else fetches.repartition(key, "date")
    )


def _downcast_arrays(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Move each array to NAME_steps as 16-bit fixed-point values (hundredths or tenths), but only if lossless."""
    for name in value_cols:
        scale_col = f"{name}_scale"
        steps_col = f"{name}_steps"
        scaled = f"rint(value * {scale_col})"
        is_exact = f"abs(value) < 3276 AND {scaled} / {scale_col} = value AND (value != 0 OR pow(value, -1) > 0)"
        downcast = f"CASE WHEN value IS NULL THEN NULL WHEN {is_exact} THEN smallint({scaled}) ELSE {CENTS_SENTINEL} END"
        is_lossy = f"array_min({steps_col}) = {CENTS_SENTINEL}"
        df = (
            df.selectExpr(
                "*",
                f"IF(greatest(array_max({name}), -array_min({name})) < 327, 100, 10) AS {scale_col}",
            )
            .selectExpr("*", f"transform({name}, value -> {downcast}) AS {steps_col}")
            .selectExpr(
                f"* EXCEPT ({name}, {steps_col})",
                f"IF({is_lossy}, {name}, NULL) AS {name}",
                f"IF({is_lossy}, NULL, {steps_col}) AS {steps_col}",
            )
        )
    return df


def _with_date_and_hour(
    readings: DataFrame, time_zone: str, hours_per_row: int
) -> DataFrame:
    """Add each reading's local `date` and `hour`, its slot index in the packed row."""
    local_ts = (
        "ts" if time_zone == "UTC" else f"from_utc_timestamp(ts, {literal(time_zone)})"
    )
    # The coalesce defaults stop later joins from pushing a null check down to every raw reading.
    return readings.selectExpr(
        "*", f"coalesce(unix_micros({local_ts}), 0) AS _clock"
    ).selectExpr(
        "*",
        f"date_from_unix_date(int(coalesce((_clock - pmod(_clock, {_DAY})) DIV {_DAY}, 0))) AS date",
        f"int(pmod(_clock, {hours_per_row} * {_HOUR}) DIV {_HOUR}) AS hour",
    )


def _pack_hours(
    df: DataFrame, key: str, extra_key: str, slot_exprs: Mapping[str, str]
) -> DataFrame:
    return aggregate(
        df,
        [key, "date", f"unix_micros(ts) - hour * {_HOUR} AS start", extra_key],
        "bit_or(shiftleft(1, hour)) AS filled",
        *(f"array({aggregates}) AS {name}" for name, aggregates in slot_exprs.items()),
    )


def _explode_hours(df: DataFrame, bitmask_col: str, hours_per_row: int) -> DataFrame:
    """Explode each row into one row per `hour` set in the bitmask."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {hours_per_row - 1})) AS hour"
    ).where(f"getbit({bitmask_col}, hour) = 1")


def _with_winning_hours(fetches: DataFrame, key: str, order_by: str) -> DataFrame:
    """Add `won`, a bitmask of the fetch's hours that no higher-ranked fetch has filled, and drop rows with none."""
    already_filled = RowWindow(f"{key}, date, start", order_by).over(
        "bit_or(filled)", _PRECEDING_ROWS_FRAME
    )
    return fetches.selectExpr(
        "*", f"filled & ~coalesce({already_filled}, 0) AS won"
    ).where("won != 0")


def _reading_exprs(value_cols: Sequence[str], narrowed: bool = True) -> list[str]:
    template = (
        "coalesce({0}_steps[hour] / {0}_scale, {0}[hour])" if narrowed else "{0}[hour]"
    )
    fields = (f"{template.format(name)} AS {name}" for name in value_cols)
    return [f"timestamp_micros(start + hour * {_HOUR}) AS ts", *fields]
