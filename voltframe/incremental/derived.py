"""Tables derived from the stored daily prices and updated incrementally with each batch of prices.

The rows to recompute are determined from the batch itself rather than by diffing tables, so a rerun still finds them
if an update fails between its two writes. Each table keeps its own copy of the daily prices, so jobs that share an
output directory never write to the same table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import ZONE_DATE_KEYS
from voltframe.features import neighbours
from voltframe.features.prices import AVG_PRICE_LAGS, ZONE_WINDOW, price_lag_columns
from voltframe.incremental.days import stored_price_days
from voltframe.operators.joins import fan_out_join
from voltframe.sinks.tables import Table, month_partition_expr
from voltframe.workspace import cached


class _PriceDerivedTable(ABC):
    def __init__(
        self, spark: SparkSession, output_dir: str, name: str, time_zone: str
    ) -> None:
        self._days = stored_price_days(spark, f"{output_dir}/{name}/basis", time_zone)
        self.table = Table(spark, f"{output_dir}/{name}", month_partition_expr("date"))

    def update(self, prices: DataFrame) -> None:
        """Ingest a batch of raw prices and upsert the affected rows."""
        with cached(self._days.rollup.days_of(prices)) as changed_keys:
            self._days.update(prices, changed_keys)
            updates = (
                self._changed_rows(changed_keys)
                if self.table.exists()
                else self._all_rows()
            )
            self.table.upsert(updates, ZONE_DATE_KEYS)

    def read(self) -> DataFrame:
        """Read the stored table."""
        return self.table.read()

    @abstractmethod
    def _all_rows(self) -> DataFrame:
        """Compute the full table from the stored daily prices."""

    @abstractmethod
    def _changed_rows(self, changed_keys: DataFrame) -> DataFrame:
        """Recompute the rows that depend on the changed (zone, date) keys."""


class PriceLagsTable(_PriceDerivedTable):
    """Lags of each zone's own daily price. A changed day affects its own row and the next seven."""

    def __init__(self, spark: SparkSession, output_dir: str, time_zone: str) -> None:
        super().__init__(spark, output_dir, "price_lags", time_zone)

    def _all_rows(self) -> DataFrame:
        return self._days.read().selectExpr(*ZONE_DATE_KEYS, *price_lag_columns())

    def _changed_rows(self, changed_keys: DataFrame) -> DataFrame:
        daily_prices = self._days.table.lookup(changed_keys.select("zone").distinct())
        flagged = daily_prices.join(
            changed_keys.selectExpr("*", "true AS _touched"), ZONE_DATE_KEYS, "left"
        )
        changes_in_window = ZONE_WINDOW.over(
            "count(_touched)", f"ROWS {max(AVG_PRICE_LAGS)} PRECEDING"
        )
        lags = flagged.selectExpr(
            *ZONE_DATE_KEYS,
            *price_lag_columns(),
            f"{changes_in_window} > 0 AS _reached",
        )
        return lags.where("_reached").drop("_reached")


class MarketMeansTable(_PriceDerivedTable):
    """Daily mean prices of each zone's neighbours. A changed day affects that date for every zone with that neighbour."""

    def __init__(self, zones: DataFrame, output_dir: str, time_zone: str) -> None:
        super().__init__(zones.sparkSession, output_dir, "market_means", time_zone)
        self._zones = zones

    def _all_rows(self) -> DataFrame:
        return neighbours.market_means(
            neighbours.build_neighbour_pairs(self._zones, self._days.table.read())
        )

    def _changed_rows(self, changed_keys: DataFrame) -> DataFrame:
        neighbour_expr = "explode(array(zone_de, zone_dk2))"
        links = self._zones.selectExpr(
            "zone", "zone_de", "zone_dk2", f"{neighbour_expr} AS neighbour"
        )
        affected = fan_out_join(
            changed_keys.withColumnRenamed("zone", "neighbour"), links, "neighbour"
        ).distinct()
        daily_prices = self._days.table.lookup(
            affected.selectExpr(f"{neighbour_expr} AS zone", "date").distinct()
        )
        return neighbours.market_means(
            neighbours.lookup_neighbour_pairs(affected, daily_prices)
        )
