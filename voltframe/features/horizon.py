"""Forecast horizon features: forecast weather, planned outages, and last known values for everything else."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from voltframe.columns import ZONE_DATE_KEYS, model_features
from voltframe.config import MARKET_TIME_ZONE
from voltframe.features import areas, calendar, gas, water, weather
from voltframe.features.history import FeedHistory
from voltframe.features.neighbours import NEIGHBOURS, get_latest_market_means
from voltframe.features.prices import ZONE_WINDOW
from voltframe.operators.joins import salted_join
from voltframe.operators.windows import get_last_n_rows


def _lagged_avg_price(offset: int) -> str:
    return f"coalesce({ZONE_WINDOW.lag('price_avg', offset)}, price_avg)"


# Snapshot expression for each zone-level feature, treating the current row as the end of the zone's history.
ZONE_SNAPSHOT_EXPRS = {
    "price_se4_avg_lag1": "price_avg",
    "price_se4_avg_lag2": _lagged_avg_price(1),
    "price_se4_avg_lag7": _lagged_avg_price(6),
    "price_se4_min_lag1": "price_min",
    "price_se4_max_lag1": "price_max",
    "price_momentum": f"price_avg - {_lagged_avg_price(1)}",
    "price_volatility_7d": "price_volatility_7d",
    "residual_load_lag1": "residual_load",
    "wind_variability": "wind_variability",
    "radiation_variability": "radiation_variability",
}
MARKET_SNAPSHOT_COLUMNS = (
    "price_de_lag1",
    "price_dk2_lag1",
    "ttf_price_lag1",
    "ttf_rolling_7d",
    "reservoir_norway_deviation",
    "reservoir_sweden_gwh",
    "reservoir_sweden_change",
)


def build_horizon_weather(
    zones: DataFrame, forecast_issues: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Build daily weather per zone from one forecast issue per site."""
    return weather.build_zone_weather(
        zones, weather.site_days(forecast_issues, time_zone)
    )


def build_training_snapshot(training: DataFrame) -> DataFrame:
    """Evaluate ZONE_SNAPSHOT_EXPRS at each zone's last training row. Out-of-range lags fall back to the latest price."""
    snapshots = training.selectExpr(
        *ZONE_DATE_KEYS,
        *(f"{expr} AS {name}" for name, expr in ZONE_SNAPSHOT_EXPRS.items()),
    )
    return get_last_n_rows(snapshots, "zone").drop("date", "from_end")


def build_market_snapshot(history: FeedHistory) -> DataFrame:
    """Return the latest MARKET_SNAPSHOT_COLUMNS for each configured zone.

    Gas and reservoir features default to 0 if their feed has no rows, but a null in a feed's latest row is preserved.
    """
    join_fn = partial(salted_join, census=history.zones)
    neighbour_columns = list(NEIGHBOURS.values())
    snapshot = history.zones.selectExpr("zone", "ticker", "area", *neighbour_columns)
    for join_key, latest_values in (
        ("ticker", gas.get_latest_gas_features(history.gas_closes)),
        ("area", water.get_latest_level(history.levels)),
        ("area", water.get_latest_storage(history.storage)),
    ):
        snapshot = _join_with_zero_default(snapshot, latest_values, join_key, join_fn)
    snapshot = join_fn(
        snapshot, get_latest_market_means(history), neighbour_columns, "left"
    )
    return snapshot.selectExpr("zone", *MARKET_SNAPSHOT_COLUMNS)


def build_feature_snapshot(history: FeedHistory, training: DataFrame) -> DataFrame:
    """Join the market and training snapshots per configured zone. Zones without training rows get 0 for the latter."""
    return _join_with_zero_default(
        build_market_snapshot(history),
        build_training_snapshot(training),
        "zone",
        DataFrame.join,
    )


def build_horizon_features(
    daily_weather: DataFrame, history: FeedHistory, snapshot: DataFrame
) -> DataFrame:
    """Build all model features for the output of `build_horizon_weather`.

    No rows are dropped, and predictions are never fed back as inputs.
    """
    df = areas.add_area_features(daily_weather, history.zones, history.outages)
    df = weather.with_role_flags(df, history.zones).join(snapshot, "zone")
    df = df.selectExpr(
        "*", weather.residual_load_column(), *weather.degree_day_columns()
    )
    df = calendar.add_calendar_features(df, history.inputs.holidays)
    return df.selectExpr(*ZONE_DATE_KEYS, *model_features(df.columns))


def build_forecast_features(history: FeedHistory, training: DataFrame) -> DataFrame:
    """Run `build_horizon_features` on the latest weather forecasts in the inputs."""
    latest_issues = weather.get_latest_issues(history.inputs.weather_forecasts)
    daily_weather = build_horizon_weather(
        history.zones, latest_issues, history.time_zone
    )
    return build_horizon_features(
        daily_weather, history, build_feature_snapshot(history, training)
    )


def _join_with_zero_default(
    df: DataFrame, snapshot: DataFrame, join_key: str, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    value_exprs = (
        f"IF(_found, {column}, 0D) AS {column}"
        for column in snapshot.columns
        if column != join_key
    )
    return join_fn(
        df, snapshot.selectExpr("*", "true AS _found"), [join_key], how="left"
    ).selectExpr(*df.columns, *value_exprs)
