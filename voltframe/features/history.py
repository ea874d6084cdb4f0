"""Cleaned input feeds used to build both the training table and the forecast horizon."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltframe.config import MARKET_TIME_ZONE, RunConfig
from voltframe.features import gas, outages, prices, water, weather
from voltframe.functions.literals import literal
from voltframe.functions.times import local_midnight
from voltframe.sources.tables import Inputs, open_inputs
from voltframe.workspace import Materializer, run_concurrently, materialize


class FeedHistory:
    """Feeds with one row per series and day or week. Input tables are opened lazily, so a job reads only those it uses.

    Pass `price_days` or `site_days` to use stored rollups instead of aggregating the raw readings.
    `run_date` is only a hint for where to start searching for the latest rows and never affects the result.
    """

    def __init__(
        self,
        inputs: Inputs,
        time_zone: str = MARKET_TIME_ZONE,
        price_days: DataFrame | None = None,
        site_days: DataFrame | None = None,
        run_date: date | None = None,
    ) -> None:
        self.inputs = inputs
        self.time_zone = time_zone
        self._price_days = price_days
        self._site_days = site_days
        self._run_date = run_date

    def rolled_up(self, materializer: Materializer = materialize) -> FeedHistory:
        """Return a copy with the price and weather rollups materialized, for jobs that would otherwise recompute them."""
        price_days, site_days = run_concurrently(
            self.zones.sparkSession,
            lambda: materializer(self.price_days, "price-days"),
            lambda: materializer(self.site_days, "site-days"),
        )
        return FeedHistory(
            self.inputs, self.time_zone, price_days, site_days, self._run_date
        )

    @cached_property
    def recent_date(self) -> date | None:
        """Approximate end of the price history: the run date if set, else the latest price date, else None."""
        return self._run_date or self.price_days.selectExpr("max(date)").first()[0]

    def price_days_of(
        self, zones: DataFrame, first: date | None, end: date | None
    ) -> DataFrame:
        """Return `price_days` for the given zones from `first` (inclusive) to `end` (exclusive). None means unbounded.

        The date predicates are pushed down to the scan, and other zones are filtered out before aggregation.
        """
        bounds = [
            (comparison, literal(day))
            for comparison, day in ((">=", first), ("<", end))
            if day
        ]
        if self._price_days is not None:
            date_filter = " AND ".join(
                ["true", *(f"date {comparison} {day}" for comparison, day in bounds)]
            )
            return self._price_days.where(date_filter).join(zones, "zone", "left_semi")
        ts_filters = (
            f"ts {comparison} {local_midnight(day, self.time_zone)}"
            for comparison, day in bounds
        )
        readings = self.inputs.prices.where(" AND ".join(["true", *ts_filters])).join(
            zones, "zone", "left_semi"
        )
        return prices.price_days(readings, self.time_zone)

    @property
    def zones(self) -> DataFrame:
        """The zones to forecast, with their join keys to the other feeds."""
        return self.inputs.zones

    @cached_property
    def price_days(self) -> DataFrame:
        """Daily price statistics and intraday price curves per zone."""
        if self._price_days is not None:
            return self._price_days
        return prices.price_days(self.inputs.prices, self.time_zone)

    @cached_property
    def site_days(self) -> DataFrame:
        """Daily historical weather per site."""
        if self._site_days is not None:
            return self._site_days
        return weather.site_days(
            weather.deduplicate_weather(self.inputs.weather, self.time_zone),
            self.time_zone,
        )

    @cached_property
    def outages(self) -> DataFrame:
        """The outage timeline per area."""
        return outages.build_outage_timeline(self.inputs.outages)

    @cached_property
    def gas_closes(self) -> DataFrame:
        """Daily gas closing prices per ticker."""
        return gas.gas_closes(self.inputs.gas_quotes)

    @cached_property
    def levels(self) -> DataFrame:
        """Weekly reservoir levels per area, with their deviation from the seasonal norm."""
        return water.build_weekly_levels(
            self.inputs.reservoir_levels, self.inputs.reservoir_norms
        )

    @cached_property
    def storage(self) -> DataFrame:
        """Weekly stored energy per area, with the change from the previous reading."""
        return water.build_weekly_storage(self.inputs.stored_energy)


def load_history(spark: SparkSession, input_dir: str, config: RunConfig) -> FeedHistory:
    """Create a `FeedHistory` from the input tables in `input_dir`."""
    return FeedHistory(
        open_inputs(spark, input_dir), config.time_zone, run_date=config.run_date
    )
