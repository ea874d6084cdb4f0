"""Jobs that build supply-side features: nuclear outages, gas prices and hydro reservoir storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features import areas, gas, outages, water
from voltframe.features.prices import priced_days
from voltframe.sources.tables import open_inputs


def active_outage_counts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count concurrent nuclear outages per area and day, across the history and the planning horizon."""
    inputs = open_inputs(spark, data_dir)
    all_areas_df = inputs.zones.selectExpr("area").union(
        inputs.outages.selectExpr("area")
    )
    return outages.compute_daily_outage_counts(
        inputs.outages, all_areas_df, config.history_start, config.outage_end
    )


def gas_features(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the lagged gas close and its rolling mean per zone and day, forward-filling non-trading days."""
    inputs = open_inputs(spark, data_dir)
    days_df = priced_days(inputs.prices, config.time_zone, inputs.zones)
    return gas.add_gas_features(
        gas.with_gas_close(days_df, inputs.zones, gas.gas_closes(inputs.gas_quotes))
    )


def seasonal_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each area's weekly reservoir level from its seasonal norm."""
    inputs = open_inputs(spark, data_dir)
    levels_df = water.build_weekly_levels(
        inputs.reservoir_levels, inputs.reservoir_norms
    )
    return levels_df.selectExpr(
        "area", "week_date", "week_number", "fill_pct", "weekly_change", "deviation"
    )


def reservoir_asof(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """As-of join each zone and day to its area's latest weekly reservoir level and stored energy."""
    inputs = open_inputs(spark, data_dir)
    timelines = water.build_water_timelines(
        water.build_weekly_levels(inputs.reservoir_levels, inputs.reservoir_norms),
        water.build_weekly_storage(inputs.stored_energy),
    )
    return areas.add_area_features(
        priced_days(inputs.prices, config.time_zone, inputs.zones),
        inputs.zones,
        *timelines,
    )
