"""Parse a stream of raw payloads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltframe.sinks.tables import Table
from voltframe.sources.payloads import Feed, get_rejected_payloads
from voltframe.workspace import cached


def append_parsed(
    payloads: DataFrame, feed: Feed, output_table: Table, quarantine_table: Table
) -> DataStreamWriter:
    """Append a feed's parsed rows to the output table and quarantine rejected payloads, parsing and writing each once."""

    def append_batch(validated: DataFrame, batch_id: int) -> None:
        with cached(validated):
            output_table.append_once(feed.flatten(validated), batch_id)
            quarantine_table.append_once(get_rejected_payloads(validated), batch_id)

    return feed.screen(payloads).writeStream.foreachBatch(append_batch)
