"""Daily weather aggregates, each emitted once after the archive's delivery lag has elapsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from voltframe.columns import WEATHER_MEASURES
from voltframe.config import RunConfig
from voltframe.features.weather import site_days
from voltframe.functions.numbers import finite_or_null
from voltframe.functions.times import SECONDS_PER_DAY, local_date, local_midnight
from voltframe.operators.day_rows import latest_in_window
from voltframe.sinks.tables import Table
from voltframe.streaming.watermarks import write_stream_with_raw_rows
from voltframe.workspace import run_concurrently

_SITE_HOUR_KEY = ["site", "ts"]


class ClosedWeatherDays:
    """Appends each site's daily aggregate to `table` when the day closes, and late-arriving readings to `late`.

    Event time is the fetch time. Each reading opens a session window from its fetch time to its day's close, so all
    versions of an hour merge into one session, which Spark emits and evicts when the watermark reaches the close. State
    is bounded to one row per site and twelve-hour block of each open day, however long the stream runs.

    A reading is late if it was fetched at or after its day's close, or arrives after the day has been emitted. Every
    reading therefore contributes to exactly one of the two tables. If readings arrive in fetch order, the second case
    never occurs and the result is independent of batch sizes and restarts.
    """

    def __init__(self, spark: SparkSession, output_dir: str, config: RunConfig) -> None:
        self.table = Table(spark, f"{output_dir}/closed_weather_days")
        self.late = Table(spark, f"{output_dir}/late_weather")
        self._time_zone = config.time_zone
        day_end = local_midnight(
            f"date_add({local_date('ts', config.time_zone)}, 1)", config.time_zone
        )
        self._close = f"timestamp_seconds(unix_seconds({day_end}) + {config.archive_lag_days * SECONDS_PER_DAY})"

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Return a stream writer for raw readings. Replaying a batch after a failure is idempotent."""
        seconds_to_close = (
            f"(unix_micros({self._close}) - unix_micros(fetched_at)) * 0.000001"
        )
        session_window = f"session_window(fetched_at, make_interval(0, 0, 0, 0, 0, 0, {seconds_to_close}))"
        measures = (f"{finite_or_null(name)} AS {name}" for name in WEATHER_MEASURES)
        watermarked = readings.selectExpr(
            *_SITE_HOUR_KEY, *measures, "fetched_at"
        ).withWatermark("fetched_at", "0 seconds")
        closed_hours = latest_in_window(
            watermarked, "site", WEATHER_MEASURES, session_window, self._time_zone
        )
        return write_stream_with_raw_rows(
            readings, closed_hours, self._take, f"{self.table.path}/clock"
        )

    def _take(
        self,
        readings: DataFrame,
        closed_hours: DataFrame,
        max_event_time: str,
        batch_id: int,
    ) -> None:
        fetched_before_close = f"(fetched_at < {self._close}) IS TRUE"
        # The batch that emits a day still accepts readings for it, so these rows aren't necessarily late.
        behind_watermark = readings.where(
            f"{fetched_before_close} AND {self._close} <= {max_event_time}"
        )
        late = readings.where(f"NOT ({fetched_before_close})")
        # In-order readings are never behind the watermark. Skip the join then, as it would shuffle every closed hour.
        if not behind_watermark.isEmpty():
            late = late.unionByName(
                behind_watermark.join(closed_hours, _SITE_HOUR_KEY, "anti")
            )
        run_concurrently(
            readings.sparkSession,
            lambda: self.late.append_once(late, batch_id),
            lambda: self.table.append_once(
                site_days(closed_hours, self._time_zone), batch_id
            ),
        )
