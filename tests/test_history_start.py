"""Tests for the initial load of an hourly history table from an input table."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from tests.support import assert_same_rows, at, make_dataframe
from voltframe.incremental import histories
from voltframe.incremental.histories import HistoryTable

START = at("2024-01-20")


def count_shuffle_records(spark, job_group: str) -> int:
    """Return the total number of shuffle records written by all stages of a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    ("rule", "values"), [(histories.WEATHER, 3), (histories.PRICES, 1)]
)
def test_initial_load_shuffles_daily_records_and_matches_row_level_deduplication(
    spark, tmp_path, rule, values
):
    rng = Random(0)
    sample_values = [None, float("nan"), -1.5, 2.0]
    timestamps = [START + timedelta(minutes=30 * step) for step in range(48 * 20)]
    fetches = [
        (ts, START + timedelta(days=day_offset))
        for day_offset in range(2)
        for ts in rng.sample(timestamps, 900)
    ]
    readings = [
        ("S", ts, *rng.choices(sample_values, k=values), fetched_at)
        for ts, fetched_at in sorted(fetches)
    ]
    df = make_dataframe(spark, rule.table, readings)
    history = HistoryTable(spark, str(tmp_path), rule)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        history.seed(df)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < count_shuffle_records(spark, str(tmp_path)) < len(timestamps) / 2
    assert history.table.partitions() == [202401, 202402]
    assert_same_rows(history.table.read(), rule.resolve(df).toArrow())
