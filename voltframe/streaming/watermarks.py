"""Run watermarked stateful operators without losing late rows.

Spark drops rows that arrive behind the watermark and only reports their count. To let the sink account for every row,
it receives the raw rows alongside the operator's output, plus the maximum event time that drives the watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltframe.files import HadoopFolder, CommitLog
from voltframe.workspace import temporary_tables

# Arguments: raw rows, operator output, maximum event time before the batch (a SQL timestamp expression), batch ID.
Sink = Callable[[DataFrame, DataFrame, str, int], None]


def write_stream_with_raw_rows(
    raw: DataFrame, emitted: DataFrame, sink: Sink, event_time_dir: str
) -> DataStreamWriter:
    """Write a raw stream and the output of an operator on it, watermarked on `fetched_at`, in a single query.

    The sink receives the maximum fetch time of all earlier batches; the batch's watermark is that time minus the delay.
    """
    event_time_log = CommitLog(HadoopFolder(raw.sparkSession, event_time_dir))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession) as materialize_temp:
            # Spark commits a batch's state only if all of its rows are read, so materialize replayed batches too.
            batch = materialize_temp(batch, "batch")
            max_fetched_at = batch.selectExpr(
                "max(unix_micros(fetched_at)) FILTER (WHERE NOT _emitted)"
            ).first()[0]
            entry = event_time_log.current() or {"batch_id": -1, "after": 0}
            if entry["batch_id"] != batch_id:
                entry = {
                    "batch_id": batch_id,
                    "before": entry["after"],
                    "after": max(entry["after"], max_fetched_at or 0),
                }
                event_time_log.add(entry)
            raw_rows = batch.where("NOT _emitted").select(raw.columns)
            emitted_rows = batch.where("_emitted")
            sink(
                raw_rows,
                emitted_rows.select(emitted.columns),
                f"timestamp_micros({entry['before']}L)",
                batch_id,
            )

    tagged_streams = raw.selectExpr("*", "false AS _emitted"), emitted.selectExpr(
        "*", "true AS _emitted"
    )
    return DataFrame.unionByName(
        *tagged_streams, allowMissingColumns=True
    ).writeStream.foreachBatch(process_batch)
