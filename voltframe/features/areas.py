"""Join area-level features to the daily rows of each area's zones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltframe.operators.joins import asof_join, fan_out_join, stack_timelines


def add_area_features(
    zone_days: DataFrame, zones: DataFrame, *timelines: DataFrame
) -> DataFrame:
    """As-of join each area timeline to the daily zone rows, filling nulls in the added columns with 0."""
    zone_timelines = fan_out_join(
        stack_timelines(*timelines, key="area"),
        zones.selectExpr("zone", "area"),
        "area",
    )
    joined = asof_join(zone_days, zone_timelines, "zone")
    return joined.fillna(0, joined.columns[len(zone_days.columns) :])
