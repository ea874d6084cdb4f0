"""Daily outage counts from a stream of notices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from voltframe.features.outages import OUTAGE_COUNT_COLUMN, outage_events
from voltframe.files import HadoopFolder, CommitLog
from voltframe.operators.intervals import explode_covered_days
from voltframe.operators.rollups import aggregate
from voltframe.sinks.tables import Table
from voltframe.workspace import cached

_AREA_DAY_KEY = ["area", "date"]


class StoredOutageCounts:
    """Maintains outage counts per area for each day in a date range that an outage covers.

    All distinct outages are stored regardless of the range, so the counts can be recomputed if a later run changes it.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, first: date, last: date
    ) -> None:
        self.table = Table(spark, f"{output_dir}/outage_days")
        self._events = Table(spark, f"{self.table.path}/basis", sort_by=["area"])
        self._counted = CommitLog(HadoopFolder(spark, f"{self.table.path}/range"))
        self._range = (first, last)

    def follow_range(self) -> None:
        """Recompute the counts if they were last computed for a different date range."""
        range_entry = {"range": [day.isoformat() for day in self._range]}
        if self._counted.current() != range_entry:
            if self._events.exists():
                self.table.overwrite(self._counts(self._events.read()))
            self._counted.add(range_entry)

    def writer(self, notices: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the counts affected by new outages. Streaming state deduplicates the notices."""
        return outage_events(notices).writeStream.foreachBatch(self._take)

    def _take(self, events: DataFrame, batch_id: int) -> None:
        with cached(events):
            # Spark commits a batch's state only if all of its rows are read, which append_once skips on a replay.
            events.count()
            self._events.append_once(events, batch_id)
            counts = self._counts(self._events.lookup(events.select("area").distinct()))
            affected_days = explode_covered_days(events, "area", *self._range)
            self.table.upsert(
                counts.join(affected_days, _AREA_DAY_KEY, "left_semi"), _AREA_DAY_KEY
            )

    def _counts(self, events: DataFrame) -> DataFrame:
        return aggregate(
            explode_covered_days(events, "area", *self._range),
            _AREA_DAY_KEY,
            f"int(count(*)) AS {OUTAGE_COUNT_COLUMN}",
        )
