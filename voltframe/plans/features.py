"""Jobs that build model features for training and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features import horizon, prices, training
from voltframe.features.history import load_history
from voltframe.sinks.tables import overwrite_table
from voltframe.workspace import resolve_output_folder


def join_daily(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each zone's daily prices, local weather and extra-site weather, keeping only days present in all three."""
    history = load_history(spark, data_dir, config)
    targets_df = prices.daily_prices(history.inputs.prices, config.time_zone).drop(
        "periods"
    )
    return training.build_base_days(history.zones, targets_df, history.site_days)


def training_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build and write the training table: three targets, 44 features and nine context columns per zone and day."""
    training_df = training.training_rows(load_history(spark, data_dir, config))
    return overwrite_table(
        training_df, f"{resolve_output_folder(spark, output_dir)}/training"
    )


def leak_free_features(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_CONFIG,
    publication_lag_days: int = training.WATER_PUBLICATION_LAG_DAYS,
) -> DataFrame:
    """Build the training table without look-ahead bias.

    Volatility excludes the current day, and reservoir data is delayed by its publication lag.
    """
    return training.build_leak_free_rows(
        load_history(spark, data_dir, config), publication_lag_days
    )


def incomplete_days(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the days dropped from the training table, with the null columns for each."""
    return training.find_dropped_days(load_history(spark, data_dir, config))


def feature_matrix(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the training table in model input format: the targets and a single array of the 44 features."""
    return training.build_feature_matrix(
        training.training_rows(load_history(spark, data_dir, config))
    )


def training_snapshot(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each zone's latest prices, residual load and variability, held constant over the forecast horizon."""
    return horizon.build_training_snapshot(
        training.training_rows(load_history(spark, data_dir, config))
    )


def market_snapshot(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each zone's latest neighbour prices, gas price and reservoir levels, held constant over the horizon."""
    return horizon.build_market_snapshot(load_history(spark, data_dir, config))


def forecast_features(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the 44 features for the forecast horizon from weather forecasts, planned outages and last-known values."""
    history = load_history(spark, data_dir, config).rolled_up()
    return horizon.build_forecast_features(history, training.training_rows(history))
