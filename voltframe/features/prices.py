"""Zone prices: deduplication, daily aggregates and lag features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltframe.columns import ZONE_DATE_KEYS
from voltframe.config import MARKET_TIME_ZONE
from voltframe.functions.numbers import is_finite
from voltframe.operators.day_rows import deduplicate_by_day
from voltframe.operators.dedup import OLDEST_FETCH_ORDER, first_row_per_key
from voltframe.operators.rollups import aggregate, with_market_date
from voltframe.operators.windows import RowWindow

ZONE_WINDOW = RowWindow("zone")
AVG_PRICE_LAGS = (1, 2, 7)
FIRST_ARRIVAL_ORDER = (OLDEST_FETCH_ORDER, "price_eur_mwh")

_DAILY_PRICE_AGGS = (
    "array_min(readings.price_eur_mwh) AS price_min",
    "aggregate(readings.price_eur_mwh, 0D, (total, price) -> total + price) / size(readings) AS price_avg",
    "array_max(readings.price_eur_mwh) AS price_max",
    "bigint(size(readings)) AS periods",
)


def filter_finite_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a finite price. Zero and negative prices are valid."""
    return prices.where(is_finite("price_eur_mwh"))


def deduplicate_prices(prices: DataFrame, *agg_exprs: str) -> DataFrame:
    """Keep the earliest fetched price per zone and period, breaking ties by lowest price. Corrections are ignored."""
    return first_row_per_key(
        filter_finite_prices(prices), ["zone", "ts"], FIRST_ARRIVAL_ORDER, *agg_exprs
    )


def daily_prices(
    prices: DataFrame, time_zone: str = MARKET_TIME_ZONE, min_periods: int = 1
) -> DataFrame:
    """Compute the min, unweighted mean and max of cleaned prices per zone and market day, and the `periods` count."""
    return (
        price_days(prices, time_zone)
        .drop("readings")
        .where(f"periods >= {min_periods}")
    )


def price_days(
    prices: DataFrame,
    time_zone: str = MARKET_TIME_ZONE,
    partition_by_date: bool = False,
) -> DataFrame:
    """Return the `daily_prices` columns plus `readings`, the day's cleaned periods (at most 100) sorted by time.

    If `partition_by_date` is set, the result is range-partitioned by date.
    """
    deduplicated = deduplicate_by_day(
        filter_finite_prices(prices),
        "zone",
        ["price_eur_mwh"],
        OLDEST_FETCH_ORDER,
        time_zone,
        by_date=partition_by_date,
    )
    daily_readings = aggregate(
        deduplicated,
        ZONE_DATE_KEYS,
        "sort_array(flatten(collect_list(readings))) AS readings",
    )
    return daily_readings.selectExpr(*ZONE_DATE_KEYS, *_DAILY_PRICE_AGGS, "readings")


def priced_days(
    prices: DataFrame, time_zone: str = MARKET_TIME_ZONE, zones: DataFrame | None = None
) -> DataFrame:
    """Return the (zone, date) keys of `daily_prices` without deduplicating prices, restricted to `zones` if given."""
    zone_dates = (
        with_market_date(filter_finite_prices(prices), time_zone)
        .selectExpr("zone", "date")
        .distinct()
    )
    return (
        zone_dates
        if zones is None
        else zone_dates.join(zones.selectExpr("zone"), "zone")
    )


def price_lag_columns(volatility_includes_today: bool = True) -> list[str]:
    """Return SQL expressions for price lags, momentum and volatility over a zone's daily rows.

    Including today in the volatility window leaks today's average price, which is one of the targets.
    """
    volatility = ZONE_WINDOW.rolling(
        "stddev_samp", "price_avg", include_current=volatility_includes_today
    )
    return [
        *(
            f"{ZONE_WINDOW.lag('price_avg', offset)} AS price_se4_avg_lag{offset}"
            for offset in AVG_PRICE_LAGS
        ),
        f"{ZONE_WINDOW.lag('price_min')} AS price_se4_min_lag1",
        f"{ZONE_WINDOW.lag('price_max')} AS price_se4_max_lag1",
        f"{ZONE_WINDOW.lag('price_avg', 1)} - {ZONE_WINDOW.lag('price_avg', 2)} AS price_momentum",
        f"{volatility} AS price_volatility_7d",
    ]
