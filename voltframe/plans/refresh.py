"""Jobs that incrementally refresh stored tables with newly landed rows, avoiding a full rebuild.

Each run processes the input files not seen by earlier runs, regardless of when their rows were fetched. A missing
table is first bootstrapped from the rows fetched more than `recent_days` before the run date, so that even the first
run reports the changes made by recent rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import ZONE_DATE_KEYS
from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.incremental.days import stored_price_days
from voltframe.incremental.loads import fetched_before, fetched_from, new_rows
from voltframe.incremental.training import TRAINING_FEEDS, TrainingTable
from voltframe.operators.joins import large_join
from voltframe.sinks.tables import Table
from voltframe.sources.tables import Inputs, open_inputs
from voltframe.workspace import resolve_output_folder


def refresh_daily_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = DEFAULT_CONFIG,
    recent_days: int = 7,
) -> DataFrame:
    """Refresh the stored daily prices. `change` marks each day as inserted, updated (gained periods) or unchanged."""
    daily_store = stored_price_days(
        spark, resolve_output_folder(spark, output_dir), config.time_zone
    )
    cutoff_date = config.run_date - timedelta(days=recent_days)
    previous_df = _refresh(
        spark,
        data_dir,
        ["prices"],
        daily_store.table,
        lambda batch, _: daily_store.update(batch.prices),
        cutoff_date,
    )
    joined_df = large_join(
        daily_store.read(),
        previous_df.selectExpr(*ZONE_DATE_KEYS, "periods AS periods_before"),
        ZONE_DATE_KEYS,
        "left",
    )
    return joined_df.selectExpr(
        "* EXCEPT (periods_before)",
        "CASE WHEN periods_before IS NULL THEN 'inserted' WHEN periods > periods_before THEN 'updated'"
        " ELSE 'unchanged' END AS change",
    )


def refresh_training_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = DEFAULT_CONFIG,
    recent_days: int = 7,
) -> DataFrame:
    """Refresh the stored training table with new, late-arriving and revised inputs. `is_new` flags inserted rows."""
    training_store = TrainingTable(
        spark, resolve_output_folder(spark, output_dir), config.time_zone
    )
    cutoff_date = config.run_date - timedelta(days=recent_days)
    previous_df = _refresh(
        spark,
        data_dir,
        TRAINING_FEEDS,
        training_store.table,
        training_store.update,
        cutoff_date,
    )
    joined_df = large_join(
        training_store.table.read(),
        previous_df.selectExpr(*ZONE_DATE_KEYS, "true AS existed"),
        ZONE_DATE_KEYS,
        "left",
    )
    return joined_df.selectExpr("* EXCEPT (existed)", "existed IS NULL AS is_new")


def _refresh(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str],
    table: Table,
    update_fn: Callable[[Inputs, Inputs], None],
    cutoff_date: date,
) -> DataFrame:
    """Apply the unprocessed rows to `table` and return its snapshot from before the final update.

    `update_fn` receives each batch along with all inputs available at that point.
    """
    with new_rows(
        spark, data_dir, feeds, Table(spark, f"{table.path}/ledger")
    ) as batch:
        if not table.exists():
            initial_batch, batch = fetched_before(batch, cutoff_date), fetched_from(
                batch, cutoff_date
            )
            update_fn(initial_batch, initial_batch)
        previous_df = table.read()
        update_fn(batch, open_inputs(spark, data_dir))
    return previous_df
