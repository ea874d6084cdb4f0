"""Feed audits: completeness, latency and accuracy."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from voltframe.audits.sketches import (
    approx_distinct_timestamps,
    approx_quantiles_expr,
    unpack_quantiles,
)
from voltframe.columns import WEATHER_MEASURES
from voltframe.config import RunConfig
from voltframe.features.weather import deduplicate_weather
from voltframe.functions.literals import between, literal
from voltframe.functions.numbers import finite_or_null, snap_to_zero
from voltframe.functions.times import utc_date, is_in_date_range
from voltframe.operators.joins import large_join, unpivot_role_links, salted_join
from voltframe.operators.rollups import aggregate
from voltframe.sources.tables import Inputs

# Input name -> (series key column, time column). The series key is also the join key to the zones table.
_RECORD_KEYS = {
    "prices": ("zone", "ts"),
    "weather": ("site", "ts"),
    "gas_quotes": ("ticker", "trade_date"),
    "reservoir_levels": ("area", "week_date"),
    "stored_energy": ("area", "week_date"),
}


def count_input_records(inputs: Inputs, config: RunConfig) -> DataFrame:
    """Return the count, date span and age of distinct records in the run's date range, per listed zone and input."""
    coverage_dfs = (
        _compute_coverage(
            inputs,
            name,
            config.history_start,
            config.archive_end if name == "weather" else config.run_date,
        )
        for name in _RECORD_KEYS
    )
    links = unpivot_role_links(
        inputs.zones,
        "zone",
        {name: key for name, (key, _) in _RECORD_KEYS.items()},
        "series",
    )
    return salted_join(
        links, reduce(DataFrame.unionByName, coverage_dfs), ["role", "series"], "left"
    ).selectExpr(
        "zone",
        "role AS input_name",
        "coalesce(records, 0) AS records",
        "first_date",
        "last_date",
        f"datediff({literal(config.run_date)}, last_date) AS age_days",
    )


def profile_deliveries(readings: DataFrame, feed: str, key: str) -> DataFrame:
    """Return each series' raw row count, approximate distinct timestamp count and fetch delay quantiles in seconds."""
    probabilities = (0.5, 0.95)
    profile = aggregate(
        readings,
        [f"{literal(feed)} AS feed", f"{key} AS series"],
        "count(*) AS row_count",
        f"{approx_distinct_timestamps('ts')} AS instants",
        approx_quantiles_expr(
            "unix_seconds(fetched_at) - unix_seconds(ts)", probabilities
        ),
    )
    return unpack_quantiles(profile, probabilities, "delay_p")


def compute_forecast_errors(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the bias and MAE of all issued forecasts against the archive, per site, lead time and measure."""
    distinct_forecasts = forecasts.selectExpr(
        "site",
        "ts",
        "fetched_at",
        *(f"{finite_or_null(name)} AS forecast_{name}" for name in WEATHER_MEASURES),
    ).distinct()
    joined = large_join(
        distinct_forecasts,
        deduplicate_weather(weather).drop("fetched_at"),
        ["site", "ts"],
    )
    metrics = aggregate(
        joined,
        ["site", f"datediff({utc_date('ts')}, {utc_date('fetched_at')}) AS lead_days"],
        f"array({', '.join(map(_error_metrics_expr, WEATHER_MEASURES))}) AS scores",
    )
    return metrics.selectExpr("site", "lead_days", "inline(scores)").where("pairs > 0")


def _error_metrics_expr(measure: str) -> str:
    error = f"forecast_{measure} - {measure}"
    bias = snap_to_zero(f"avg({error})")
    return f"struct('{measure}' AS measure, count({error}) AS pairs, {bias} AS bias, avg(abs({error})) AS mae)"


def _compute_coverage(
    inputs: Inputs, input_name: str, first: date, last: date
) -> DataFrame:
    key_col, time_col = _RECORD_KEYS[input_name]
    if time_col == "ts":
        in_range = is_in_date_range("ts", first, last, "UTC")
        date_bounds = (utc_date("min(ts)"), utc_date("max(ts)"))
    else:
        in_range = between(time_col, first, last)
        date_bounds = (f"min({time_col})", f"max({time_col})")
    records = (
        inputs.table(input_name)
        .where(in_range)
        .selectExpr(f"{key_col} AS series", time_col)
        .distinct()
    )
    return aggregate(
        records,
        [f"'{input_name}' AS role", "series"],
        "count(*) AS records",
        f"{date_bounds[0]} AS first_date",
        f"{date_bounds[1]} AS last_date",
    )
