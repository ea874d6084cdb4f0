"""Data quality audit jobs for the input feeds and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.audits import features, feeds, prices
from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features.history import load_history
from voltframe.features.horizon import build_forecast_features
from voltframe.features.training import build_materialized_training_rows, training_rows
from voltframe.sources.tables import open_inputs


def run_input_counts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count records per zone and input within the run's date range, and report the age of the latest record."""
    return feeds.count_input_records(open_inputs(spark, data_dir), config)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile redeliveries and arrival delays per price and weather series, to help set late-data thresholds."""
    inputs = open_inputs(spark, data_dir)
    price_profile_df = feeds.profile_deliveries(inputs.prices, "prices", "zone")
    return price_profile_df.union(
        feeds.profile_deliveries(inputs.weather, "weather", "site")
    )


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast error by lead time. Backtests on archived weather do not capture this error."""
    inputs = open_inputs(spark, data_dir)
    return feeds.compute_forecast_errors(inputs.weather_forecasts, inputs.weather)


def price_gaps(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find gaps in each zone's price history. Row-based lags silently span these gaps."""
    return prices.find_price_gaps(open_inputs(spark, data_dir).prices, config.time_zone)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods delivered with conflicting prices, showing the revisions that keep-first deduplication drops."""
    return prices.find_price_revisions(open_inputs(spark, data_dir).prices)


def price_quantiles(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly price quantiles per zone, exposing the spikes and negative prices that daily means hide."""
    return prices.compute_monthly_quantiles(
        open_inputs(spark, data_dir).prices, config.time_zone
    )


def reconcile_exchange_prices(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile the price history with the exchange's EUR prices. The implied FX rate assumes that they match."""
    inputs = open_inputs(spark, data_dir)
    return prices.reconcile_prices(inputs.area_prices, inputs.prices, config.time_zone)


def feature_correlations(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the correlation between each feature and the daily average price, per zone."""
    return features.compute_price_correlations(
        training_rows(load_history(spark, data_dir, config))
    )


def feature_drift(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Detect forecast features outside their typical training range, where tree models cannot extrapolate."""
    history = load_history(spark, data_dir, config).rolled_up()
    training_df = build_materialized_training_rows(history)
    return features.compute_feature_drift(
        training_df, build_forecast_features(history, training_df)
    )
