"""Jobs that process the exchange's official prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import ZONE_DATE_KEYS
from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features import exchange
from voltframe.features.prices import daily_prices
from voltframe.functions.literals import literal
from voltframe.plans.weather import horizon_weather
from voltframe.sources.tables import open_inputs


def area_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean official price per zone, delivery day and currency from the latest response."""
    return exchange.official_means(open_inputs(spark, data_dir).area_prices)


def known_price_dates(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check whether each zone's official prices are published for the run date and the following day."""
    inputs = open_inputs(spark, data_dir)
    return exchange.publication_status(
        inputs.zones, inputs.area_prices, config.run_date
    )


def open_horizon_days(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the days to forecast for each zone: those with a weather forecast but no official price."""
    area_prices_df = open_inputs(spark, data_dir).area_prices
    open_days_df = exchange.open_days(
        horizon_weather(spark, data_dir, config), area_prices_df, config.run_date
    )
    return open_days_df.selectExpr(
        *ZONE_DATE_KEYS, f"datediff(date, {literal(config.run_date)}) AS lead_days"
    )


def implied_fx_rate(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Derive the SEK per EUR rate applied by the exchange from each zone's daily mean prices in both currencies."""
    inputs = open_inputs(spark, data_dir)
    prices_df = exchange.prices_in_delivery_range(
        inputs.prices, inputs.area_prices, config.time_zone
    )
    return exchange.implied_rates(inputs.area_prices, prices_df, config.time_zone)


def consumer_prices(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Convert each configured zone's daily prices to SEK/kWh at the run date's rate, with and without its tariff."""
    inputs = open_inputs(spark, data_dir)
    daily_df = daily_prices(inputs.prices, config.time_zone)
    consumer_df = exchange.add_consumer_prices(
        daily_df, exchange.tariff_terms(inputs, config), "price", config.markup
    )
    return consumer_df.selectExpr(
        *ZONE_DATE_KEYS, *exchange.SEK_COLUMNS, *exchange.TARIFF_COLUMNS
    )
