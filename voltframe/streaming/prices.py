"""Deduplicate a price stream with frequent redeliveries, keeping the earliest fetch of each price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from voltframe.features.prices import filter_finite_prices
from voltframe.functions.times import SECONDS_PER_DAY
from voltframe.incremental.histories import PRICES, HistoryTable
from voltframe.streaming.watermarks import write_stream_with_raw_rows


class PriceStreamDeduplicator:
    """Updates the price `history`, using streaming state to drop recent duplicates before the merge.

    Each fetch redelivers the last few days. The state store tracks those periods and drops their duplicates before they
    reach the history. The remaining rows are merged into the history, which deduplicates them exactly: periods not in
    the state, rows for older periods, and out-of-order rows that may supersede a stored one. The result is therefore
    independent of `retention_days`, and the state holds the periods of about twice that many days.

    A backfill batch spans months, and the state would store all of its periods only to evict them unused. If the
    `backfill` to be streamed is provided, the state only tracks periods that fetches after its end may redeliver.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        retention_days: int,
        backfill: DataFrame | None = None,
    ) -> None:
        self.history = HistoryTable(spark, output_dir, PRICES)
        self._memory = f"{retention_days} days"
        self._is_recent = f"unix_seconds(fetched_at) - unix_seconds(ts) < {retention_days * SECONDS_PER_DAY}"
        backfill_end = (
            None
            if backfill is None
            else backfill.selectExpr("unix_seconds(max(fetched_at))").first()[0]
        )
        if backfill_end is not None:
            self._is_recent += f" AND unix_seconds(ts) > {backfill_end - retention_days * SECONDS_PER_DAY}L"

    def writer(self, prices: DataFrame) -> DataStreamWriter:
        """Return a stream writer for raw prices. Replaying a batch after a failure is idempotent."""
        valid_prices = filter_finite_prices(prices)
        keys = list(PRICES.keys)
        recent = (
            valid_prices.where(self._is_recent)
            .select(*keys, "fetched_at")
            .withWatermark("fetched_at", self._memory)
        )
        new_keys = recent.dropDuplicatesWithinWatermark(keys).select(keys)
        return write_stream_with_raw_rows(
            valid_prices, new_keys, self._take, f"{self.history.table.path}/clock"
        )

    def _take(
        self, prices: DataFrame, new_keys: DataFrame, max_event_time: str, batch_id: int
    ) -> None:
        """Merge a micro-batch into the history.

        Spark keeps an arbitrary row for each new key, so only the keys are used and all of their rows are merged.
        """
        is_recent_in_order = (
            f"({self._is_recent} AND fetched_at > {max_event_time}) IS TRUE"
        )
        first_seen = prices.where(is_recent_in_order).join(
            new_keys, new_keys.columns, "left_semi"
        )
        merge_candidates = prices.where(f"NOT ({is_recent_in_order})").unionByName(
            first_seen
        )
        if not (self.history.table.exists() and merge_candidates.isEmpty()):
            self.history.update(merge_candidates)
