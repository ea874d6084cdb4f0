"""Jobs that process the day-ahead price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import TARGETS, ZONE_DATE_KEYS
from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features import neighbours, prices
from voltframe.sources.tables import open_inputs


def dedup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prices by zone and period, keeping the earliest record and the number of deliveries."""
    return prices.deduplicate_prices(
        open_inputs(spark, data_dir).prices, "count(*) AS copies"
    )


def daily_prices(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the three forecast targets: minimum, average and maximum price per zone and market day."""
    return prices.daily_prices(open_inputs(spark, data_dir).prices, config.time_zone)


def price_lags(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute price lag, momentum and rolling volatility features for each zone."""
    return daily_prices(spark, data_dir, config).selectExpr(
        *ZONE_DATE_KEYS, *prices.price_lag_columns()
    )


def align_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the prices of each zone's two neighbours by timestamp, keeping only timestamps present in both."""
    inputs = open_inputs(spark, data_dir)
    return neighbours.explode_shared_periods(
        neighbours.build_neighbour_pairs(
            inputs.zones, prices.price_days(inputs.prices, "UTC")
        )
    )


def daily_market_means(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the daily mean prices of each zone's two neighbours over their shared periods."""
    inputs = open_inputs(spark, data_dir)
    price_days_df = prices.price_days(inputs.prices, config.time_zone)
    return neighbours.market_means(
        neighbours.build_neighbour_pairs(inputs.zones, price_days_df)
    )


def neighbour_price_lags(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the previous day's mean prices of each zone's neighbours.

    Same-day prices would leak the target, because they are set in the same auction as the zone's own prices.
    """
    inputs = open_inputs(spark, data_dir)
    lags_df = neighbours.build_targets_with_neighbour_lags(
        inputs.zones, prices.price_days(inputs.prices, config.time_zone)
    )
    return lags_df.drop(*TARGETS)
