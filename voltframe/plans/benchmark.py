"""Walk-forward validation jobs for the persistence (previous-day) baseline that every model must outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.config import DEFAULT_CONFIG, RunConfig
from voltframe.features.prices import daily_prices, priced_days
from voltframe.models import folds
from voltframe.sinks.reports import write_problem_report
from voltframe.sources.tables import open_inputs
from voltframe.workspace import materialize, resolve_output_folder


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Split each zone's days into expanding-window train/test folds, and report zones with insufficient history."""
    days_df = materialize(
        priced_days(open_inputs(spark, data_dir).prices, config.time_zone),
        "priced-days",
    )
    short_history_df = folds.too_short(days_df, config.folds, config.fold_days)
    write_problem_report(
        short_history_df,
        resolve_output_folder(spark, output_dir),
        "zones_too_short_for_folds",
    )
    return folds.fold_roles(
        folds.fold_by_row(days_df, config.folds, config.fold_days), config.folds
    )


def fold_mae(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the baseline's mean absolute error per zone, fold and target."""
    daily_df = daily_prices(open_inputs(spark, data_dir).prices, config.time_zone)
    return folds.fold_errors(
        folds.same_as_yesterday(
            folds.fold_by_row(daily_df, config.folds, config.fold_days)
        )
    )


def summarize_folds(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the baseline's four error metrics per zone, in the same format as the published model metrics."""
    return folds.summarize_errors(fold_mae(spark, data_dir, config)).selectExpr(
        "zone", "metric", "value", "std"
    )
