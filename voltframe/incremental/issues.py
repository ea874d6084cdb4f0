"""Archive of all issued weather forecasts, for point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import WEATHER_MEASURES
from voltframe.functions.literals import literal
from voltframe.incremental.histories import FORECAST_ISSUES, HistoryTable
from voltframe.operators.intervals import with_next_instant
from voltframe.operators.joins import large_join
from voltframe.sinks.tables import Table
from voltframe.workspace import cached

_ISSUE_KEYS = list(FORECAST_ISSUES.keys)


class ForecastIssueArchive(HistoryTable):
    """Stores the hourly rows of every forecast issue, with each issue's validity interval in a separate table.

    A new or late-arriving issue therefore updates only its predecessor's interval, not the predecessor's hourly rows.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir, FORECAST_ISSUES)
        self._terms = Table(spark, f"{self.table.path}/terms", sort_by=_ISSUE_KEYS)

    def update(self, rows: DataFrame) -> None:
        """Merge forecast rows. Validity intervals are written first, so every stored hourly row always has one."""
        with cached(rows.select(_ISSUE_KEYS).dropna().distinct()) as issues:
            if self._terms.exists():
                stored_intervals = self._terms.lookup(issues.select("site").distinct())
                intervals = _with_superseded_at(
                    stored_intervals.select(_ISSUE_KEYS).union(issues)
                ).exceptAll(stored_intervals)
            else:
                intervals = _with_superseded_at(issues)
            self._terms.upsert(intervals, _ISSUE_KEYS)
        super().update(rows)

    def read(self) -> DataFrame:
        """Return one row per issue and hour. `superseded_at` is the site's next fetch time, or null for the latest issue."""
        hourly_forecasts = large_join(super().read(), self._terms.read(), _ISSUE_KEYS)
        return hourly_forecasts.select(
            *_ISSUE_KEYS, "ts", *WEATHER_MEASURES, "superseded_at", "origin"
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return each site's latest issue as of the given timestamp."""
        ts_literal = literal(timestamp)
        return self.read().where(
            f"fetched_at <= {ts_literal} AND (superseded_at > {ts_literal} OR superseded_at IS NULL)"
        )


def _with_superseded_at(issues: DataFrame) -> DataFrame:
    return with_next_instant(issues, *_ISSUE_KEYS, "superseded_at")
