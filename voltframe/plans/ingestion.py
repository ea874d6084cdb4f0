"""Ingestion jobs that merge landed payloads into history tables.

Each history table is seeded from the input table of the same name. Invalid payloads are quarantined with a rejection
reason. All jobs are idempotent: rerunning on the same output folder, after an interruption or with more payloads,
never loses or duplicates rows. A rerun parses only the new payload files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features import outages, water
from voltframe.functions.literals import between
from voltframe.incremental import histories
from voltframe.incremental.histories import MergeRule, HistoryTable, ingest_feed
from voltframe.incremental.issues import ForecastIssueArchive
from voltframe.incremental.notices import ingest_notices
from voltframe.sinks.tables import overwrite_table
from voltframe.sources import csv_feeds, json_feeds, xml_feeds
from voltframe.sources.payloads import LINEAGE_COLUMNS, Feed
from voltframe.sources.tables import open_inputs
from voltframe.workspace import run_concurrently, resolve_output_folder


def ingest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge price documents into the price history, keeping the earliest record and breaking ties by lowest price."""
    return _ingest(spark, data_dir, output_dir, xml_feeds.PRICES, histories.PRICES)


def ingest_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert archived weather, excluding forecasts, into the hourly history. The latest fetch replaces the full row."""
    return _ingest(
        spark, data_dir, output_dir, json_feeds.weather("weather"), histories.WEATHER
    )


def ingest_weather_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge weather forecasts into an archive of all forecast issues, recording when each was superseded.

    An issue present in several sources is taken entirely from one: the input table if it has the issue, otherwise the
    payload with the lowest id.
    """
    output_path = resolve_output_folder(spark, output_dir)
    return ingest_feed(
        spark,
        data_dir,
        json_feeds.weather("weather_forecast"),
        ForecastIssueArchive(spark, output_path),
        output_path,
    )


def ingest_gas_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily gas bars into the quote history, keeping the latest fetch even if its close is null."""
    return _ingest(
        spark, data_dir, output_dir, csv_feeds.GAS_BARS, histories.GAS_QUOTES
    )


def ingest_exchange_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge exchange responses into the official prices.

    The latest response overwrites the entire delivery day, even if it contains no prices.
    """
    history_df = _ingest(
        spark,
        data_dir,
        output_dir,
        json_feeds.EXCHANGE_RESPONSES,
        histories.AREA_PRICES,
    )
    return history_df.where("price IS NOT NULL")


def ingest_stored_energy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge stored-energy documents into the history, keeping the earliest record, and compute weekly changes."""
    weekly_df = water.with_storage_change(
        _ingest(spark, data_dir, output_dir, xml_feeds.STORAGE, histories.STORED_ENERGY)
    )
    return weekly_df.selectExpr(
        "area", "week_date", "reservoir_sweden_gwh", "reservoir_sweden_change", "origin"
    )


def ingest_reservoirs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge reservoir levels and norms into their histories and compute each week's deviation from the norm.

    Both histories keep the earliest record per key.
    """
    output_path = resolve_output_folder(spark, output_dir)
    levels_df, norms_df = run_concurrently(
        spark,
        lambda: _ingest(
            spark,
            data_dir,
            output_path,
            json_feeds.reservoir_levels(),
            histories.RESERVOIR_LEVELS,
        ),
        lambda: _ingest(
            spark,
            data_dir,
            output_path,
            json_feeds.RESERVOIR_NORMS,
            histories.RESERVOIR_NORMS,
        ),
    )
    levels_df = histories.RESERVOIR_LEVELS.within(
        levels_df, between("week_date", config.history_start, config.run_date)
    )
    weekly_df = water.with_deviation(levels_df, norms_df)
    return weekly_df.selectExpr(
        "area", "week_date", "week_number", "fill_pct", "deviation", "origin"
    )


def ingest_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Recompute and overwrite the daily outage counts from the landed notices, for every requested area.

    Payloads that have been removed from the data folder are excluded.
    """
    output_path = resolve_output_folder(spark, output_dir)
    payloads_df = xml_feeds.OUTAGES.own(
        open_inputs(spark, data_dir).payloads
    ).selectExpr(*LINEAGE_COLUMNS, "series AS area")
    notices_df = ingest_notices(spark, data_dir, output_path).join(
        payloads_df, list(LINEAGE_COLUMNS), "left_semi"
    )
    counts_df = outages.compute_daily_outage_counts(
        notices_df, payloads_df, config.history_start, config.outage_end
    )
    return overwrite_table(counts_df, f"{output_path}/outage_counts")


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: Feed,
    rule: MergeRule,
) -> DataFrame:
    output_path = resolve_output_folder(spark, output_dir)
    return ingest_feed(
        spark, data_dir, feed, HistoryTable(spark, output_path, rule), output_path
    )
