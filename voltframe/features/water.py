"""Weekly hydro reservoir levels and stored energy. Low reservoir levels drive up electricity prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltframe.operators.dedup import earliest_fetch
from voltframe.operators.joins import large_join
from voltframe.operators.rollups import aggregate
from voltframe.operators.windows import (
    RowWindow,
    get_last_n_rows,
    nth_last_value,
    aggregate_last_n_rows,
)

WATER_COLUMNS = (
    "reservoir_norway_fill_pct",
    "reservoir_norway_deviation",
    "reservoir_norway_change",
    "reservoir_sweden_gwh",
    "reservoir_sweden_change",
)


def build_weekly_levels(levels: DataFrame, norms: DataFrame) -> DataFrame:
    """Deduplicate weekly levels and norms to their first published values, then apply `with_deviation`."""
    return with_deviation(
        earliest_fetch(levels, ["area", "week_date"]),
        earliest_fetch(norms, ["area", "week_number"]),
    )


def with_deviation(levels: DataFrame, norms: DataFrame) -> DataFrame:
    """Add `deviation` from the median of the same ISO week. Both inputs must have one row per area and week.

    A week without a norm uses a median of 0, and an area without any norms gets a deviation of 0. A null median is also
    treated as 0, except in `strict_deviation`, where the null propagates.
    """
    median_map_expr = (
        "map_from_entries(collect_list(struct(week_number, median_fill_pct)))"
    )
    medians = aggregate(norms, ["area"], f"{median_map_expr} AS _norm")
    median_expr = "IF(map_contains_key(_norm, week_number), _norm[week_number], 0D)"
    return large_join(levels, medians, ["area"], "left").selectExpr(
        "* EXCEPT (_norm)",
        f"IF(_norm IS NULL, 0D, fill_pct - coalesce({median_expr}, 0D)) AS deviation",
        f"IF(_norm IS NULL, 0D, fill_pct - {median_expr}) AS strict_deviation",
    )


def build_weekly_storage(stored_energy: DataFrame) -> DataFrame:
    """Deduplicate weekly stored energy to its first published value and add the change from the previous reading."""
    return with_storage_change(earliest_fetch(stored_energy, ["area", "week_date"]))


def with_storage_change(storage: DataFrame) -> DataFrame:
    """Add the change since the area's previous weekly row, even if weeks are missing in between."""
    change_expr = RowWindow("area", "week_date").change("reservoir_sweden_gwh")
    return storage.selectExpr("*", f"{change_expr} AS reservoir_sweden_change")


def build_water_timelines(
    levels: DataFrame, storage: DataFrame, publication_lag_days: int = 0
) -> list[DataFrame]:
    """Return WATER_COLUMNS as level and storage timelines per area, dated by when each reading becomes available."""
    effective_date_expr = f"date_add(week_date, {publication_lag_days}) AS date"
    return [
        levels.selectExpr(
            "area",
            effective_date_expr,
            "fill_pct AS reservoir_norway_fill_pct",
            "deviation AS reservoir_norway_deviation",
            "weekly_change AS reservoir_norway_change",
        ),
        storage.selectExpr(
            "area",
            effective_date_expr,
            "reservoir_sweden_gwh",
            "reservoir_sweden_change",
        ),
    ]


def get_latest_level(levels: DataFrame) -> DataFrame:
    """Return each area's latest weekly deviation.

    Uses `strict_deviation` so that a null median gives the forecast a null instead of the raw fill percentage.
    """
    latest = get_last_n_rows(levels, "area", order="week_date")
    return latest.selectExpr("area", "strict_deviation AS reservoir_norway_deviation")


def get_latest_storage(storage: DataFrame) -> DataFrame:
    """Return each area's latest stored energy and its change, which is 0 if the area has only one week of data."""
    return aggregate_last_n_rows(
        storage,
        "area",
        2,
        f"{nth_last_value('reservoir_sweden_gwh')} AS reservoir_sweden_gwh",
        f"IF(count(*) = 1, 0D, {nth_last_value('reservoir_sweden_change')}) AS reservoir_sweden_change",
        order="week_date",
    )
