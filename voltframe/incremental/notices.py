"""Incremental ingestion of outage notices. Each landed archive is extracted only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.features.outages import outage_events
from voltframe.incremental.loads import new_rows
from voltframe.sinks.reports import upsert_problem_report, quarantine
from voltframe.sinks.tables import Table
from voltframe.sources.payloads import LINEAGE_COLUMNS
from voltframe.sources.xml_feeds import OUTAGES, malformed_members
from voltframe.workspace import cached, run_concurrently


def ingest_notices(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Ingest outage payloads and return the distinct outages of each payload ingested so far, with lineage columns.

    Only new payload files are read. Outages are not clipped to a date range, so they can be reused for any run date.
    """
    events_table = Table(spark, f"{output_dir}/outage_events")
    ledger = Table(spark, f"{events_table.path}/ledger")
    with new_rows(spark, data_dir, ["payloads"], ledger) as inputs, cached(
        OUTAGES.screen(inputs.payloads)
    ) as validated:
        run_concurrently(
            spark,
            lambda: events_table.upsert(
                outage_events(OUTAGES.flatten(validated), LINEAGE_COLUMNS),
                LINEAGE_COLUMNS,
                dropped=validated,
            ),
            lambda: quarantine(validated, output_dir, "outages"),
            lambda: upsert_problem_report(
                malformed_members(validated),
                ["payload_id"],
                output_dir,
                "malformed_outage_members",
            ),
        )
    return events_table.read()
