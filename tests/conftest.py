"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import odd_inputs
from tests.support import run_sql, write_inputs
from voltframe import build_session
from voltframe.plans.features_sql import TRAINING_FEATURES
from voltframe.workspace import materialize


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a SparkSession in a time zone other than UTC or the market's, since results must not depend on it.

    Failed tasks are retried once, to mimic task retries on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables covering a wide range of edge cases and invalid data, and return their directory."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"),
        **odd_inputs.make_edge_case_tables(),
        payloads=odd_inputs.payloads(),
    )


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def training(spark, sample_dir) -> DataFrame:
    """Build the sample training table with SQL so that model tests don't depend on the feature code."""
    return materialize(
        spark.createDataFrame(run_sql(sample_dir, TRAINING_FEATURES)).coalesce(2),
        "training",
    )
