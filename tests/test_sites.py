"""Tests for data-driven weather site links and the correlation search for candidate sites."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    as_pandas,
    assert_same_rows,
    day,
    make_dataframe,
    run_sql,
    collect_sorted_rows,
)
from voltframe.columns import PREDICTIONS, ROLE_MEANS, ZONE_DATE_KEYS
from voltframe.config import DEFAULT_CONFIG, MODEL_SCOPES, TreeSettings
from voltframe.models.registry import fit_models
from voltframe.operators.correlation import (
    SearchSettings,
    pack_series,
    top_correlations,
)
from voltframe.plans import features_sql, refresh, weather_sql
from voltframe.sources.site_links import SITE_LINKS_SCHEMA, with_site_links

OFFSHORE_FEATURES = [f"{mean}_offshore" for mean in ROLE_MEANS]


def write_site_links(directory: Path, *links: tuple) -> str:
    pq.write_table(
        make_arrow_table(SITE_LINKS_SCHEMA, links), directory / "site_links.parquet"
    )
    return str(directory)


@pytest.fixture
def inputs(odd_dir, tmp_path) -> Path:
    return shutil.copytree(odd_dir, tmp_path / "inputs")


def test_refresh_adds_custom_role_features_to_training_table(spark, inputs, tmp_path):
    refresh.refresh_training_features(spark, str(inputs), tmp_path / "output")
    data_dir = write_site_links(
        inputs, ("a", "offshore", "north"), ("A", "offshore", "coast")
    )
    expected = f"""
        SELECT training.*, {", ".join(f"sixth.{mean} AS {mean}_offshore" for mean in ROLE_MEANS)}
        FROM ({features_sql.TRAINING_FEATURES}) training
        LEFT JOIN (VALUES ('a', 'north'), ('A', 'coast')) links (zone, site) USING (zone)
        LEFT JOIN ({weather_sql.DAILY_WEATHER}) sixth USING (site, date)
        WHERE site IS NULL OR sixth.mean_wind + sixth.mean_radiation + sixth.mean_temp IS NOT NULL
    """
    expected = run_sql(data_dir, expected)
    assert (
        0
        < expected[OFFSHORE_FEATURES[0]].null_count
        < len(expected)
        < len(run_sql(data_dir, features_sql.TRAINING_FEATURES))
    )
    assert_same_rows(
        refresh.refresh_training_features(spark, data_dir, tmp_path / "output").drop(
            "is_new"
        ),
        expected,
    )


@pytest.mark.parametrize("scope", MODEL_SCOPES)
def test_unlinked_role_does_not_produce_missing_predictions(training, scope):
    config = replace(
        DEFAULT_CONFIG, model_scope=scope, trees=TreeSettings(trees=2, max_depth=2)
    )
    extended_df = training.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in OFFSHORE_FEATURES)
    )
    predictions = (
        fit_models(extended_df, config)
        .predict(extended_df)
        .select(*ZONE_DATE_KEYS, *PREDICTIONS)
    )
    assert predictions.dropna().count() == training.count()
    if scope == "zone":
        assert_same_rows(
            predictions,
            fit_models(training, config).predict(training).select(predictions.columns),
        )


def test_site_links_override_columns_and_ignore_duplicates_nulls_and_unknown_zones(
    spark,
):
    zones = make_dataframe(
        spark, "zone string, site_dk1 string", [("A", "old"), ("B", "old")]
    )
    links = [
        *[("A", "dk1", "new")] * 2,
        ("B", "dk1", None),
        ("B", "7", "x"),
        ("C", "7", "y"),
        ("A", None, "z"),
    ]
    linked_df = with_site_links(zones, make_dataframe(spark, SITE_LINKS_SCHEMA, links))
    assert (linked_df.columns, collect_sorted_rows(linked_df)) == (
        ["zone", "site_dk1", "site_7"],
        [("A", "new", None), ("B", "old", "x")],
    )
    assert with_site_links(zones, make_dataframe(spark, SITE_LINKS_SCHEMA, [])) is zones


@pytest.mark.parametrize(
    "links",
    [[("A", "Sea 1", "x")], [("A", "local", "x")], [("A", "r", "x"), ("A", "r", "y")]],
)
def test_rejects_invalid_site_links(spark, links):
    with pytest.raises(ValueError, match="role"):
        with_site_links(
            make_dataframe(spark, "zone string", []),
            make_dataframe(spark, SITE_LINKS_SCHEMA, links),
        )


def test_approximate_search_with_few_probes_is_close_to_exact_top_correlations(spark):
    rng = np.random.default_rng(0)
    regional_signals = rng.normal(size=(200, 20))

    def generate_series(count: int) -> pd.DataFrame:
        values = regional_signals[:, rng.integers(20, size=count)] * rng.choice(
            [-1, 1], count
        )
        values += rng.normal(size=values.shape) * rng.uniform(0.3, 1.5, count)
        return (
            pd.DataFrame(values, map(day, range(200)))
            .rename(columns=str)
            .mask(rng.random(values.shape) < 0.1)
        )

    def to_packed_series(wide_pdf: pd.DataFrame):
        return pack_series(
            spark.createDataFrame(wide_pdf.reset_index(names="date").melt("date")),
            "variable",
            "value",
        )

    prices = generate_series(30)
    winds = generate_series(1200)
    queries = to_packed_series(prices).selectExpr("*", "string(NULL) AS excluded")
    result = as_pandas(
        top_correlations(
            queries,
            to_packed_series(winds),
            5,
            90,
            SearchSettings(cell_size=12, probes=8),
        )
    )
    exact = pd.concat([prices, winds], axis=1).corr().to_numpy()[:30, 30:]
    pair_indices = result["query"].astype(int), result.candidate.astype(int)
    np.testing.assert_allclose(result.correlation, exact[pair_indices], atol=1e-8)
    assert result.correlation.abs().sum() >= 0.95 * np.sort(np.abs(exact))[:, -5:].sum()
