"""Reports of issues that need review but must not fail a run. They can be large, so they are written to tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltframe.sinks.tables import Table, overwrite_table
from voltframe.sources.payloads import LINEAGE_COLUMNS, get_rejected_payloads

log = logging.getLogger(__name__)


def write_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the report at reports/NAME and return the stored rows."""
    return overwrite_table(df, f"{output_dir}/reports/{name}")


def write_problem_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Write a report that is expected to be empty, and log a warning if it isn't."""
    _warn_if_problems(
        write_report(df, output_dir, name), name, f"{output_dir}/reports/{name}"
    )


def upsert_problem_report(
    df: DataFrame, keys: Sequence[str], output_dir: str, name: str
) -> None:
    """Like `write_problem_report`, but for incremental jobs: upsert by key, preserving rows with other keys."""
    table = Table(df.sparkSession, f"{output_dir}/reports/{name}")
    table.upsert(df, keys)
    _warn_if_problems(table.read(), name, table.path)


def quarantine(screened_df: DataFrame, output_dir: str, name: str) -> None:
    """Upsert rejected payloads into quarantine/NAME with their bodies unchanged. Idempotent across reruns."""
    table = Table(screened_df.sparkSession, f"{output_dir}/quarantine/{name}")
    table.upsert(get_rejected_payloads(screened_df), LINEAGE_COLUMNS)
    _warn_if_problems(table.read(), "unusable_payloads", table.path)


def _warn_if_problems(problems_df: DataFrame, name: str, path: str) -> None:
    if count := problems_df.count():
        log.warning("%s: %d; see %s", name.replace("_", " "), count, path)
