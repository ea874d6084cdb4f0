"""Jobs that build calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features import calendar
from voltframe.features.prices import priced_days
from voltframe.sources.tables import open_inputs


def non_workdays(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the run's weekends, public holidays and bridge days, when demand is low."""
    return calendar.get_non_workdays(
        open_inputs(spark, data_dir).holidays, config.history_start, config.calendar_end
    )


def calendar_features(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the workday flag and cyclical date encodings for each zone and day with prices."""
    inputs = open_inputs(spark, data_dir)
    return calendar.add_calendar_features(
        priced_days(inputs.prices, config.time_zone), inputs.holidays
    )
