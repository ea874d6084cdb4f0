"""Tests for fitting, saving and evaluating models, including holdout accuracy and data leakage."""

from __future__ import annotations

from dataclasses import replace
from math import ceil

import numpy as np
import pandas as pd
import pytest

from tests.support import as_pandas, assert_same_rows
from voltframe.columns import ZONE_DATE_KEYS
from voltframe.config import DEFAULT_CONFIG, QUICK_TREES
from voltframe.features.horizon import build_training_snapshot
from voltframe.models import linear
from voltframe.models.base import ModelSpec
from voltframe.models.per_zone import ZoneModels
from voltframe.models.registry import fit_models
from voltframe.sinks.tables import Table

SMALL_TREE_SETTINGS = replace(QUICK_TREES, trees=4, learning_rate=0.5)
FEW_FOLDS_CONFIG = replace(
    DEFAULT_CONFIG, folds=2, fold_days=20, trees=SMALL_TREE_SETTINGS
)


@pytest.fixture(scope="module")
def rows(training) -> pd.DataFrame:
    return as_pandas(training).sort_values(ZONE_DATE_KEYS, ignore_index=True)


@pytest.fixture(scope="module")
def dates(rows) -> list:
    return sorted(rows.date.unique())


@pytest.fixture(scope="module")
def holdout_errors(rows, dates) -> pd.Series:
    """Return the absolute errors on the last 70 dates for a baseline that predicts each zone's pre-holdout mean."""
    zone_means = rows[rows.date < dates[-70]].groupby("zone").price_avg.mean()
    holdout_pdf = rows[rows.date >= dates[-70]]
    return (holdout_pdf.price_avg - holdout_pdf.zone.map(zone_means)).abs().dropna()


def error(
    pdf: pd.DataFrame, prediction_col: str, target_col: str = "price_avg"
) -> float:
    return (pdf[target_col] - pdf[prediction_col]).abs().mean()


def assert_scored_on_holdout(result: pd.DataFrame, holdout_errors: pd.Series) -> None:
    assert (result.test_rows == len(holdout_errors)).all()
    np.testing.assert_allclose(result.baseline_mae, holdout_errors.mean())


def test_models_are_independent_of_row_order(training):
    fitted, refitted = (
        fit_models(df, FEW_FOLDS_CONFIG)
        for df in (training, training.repartition(5, "mean_temp"))
    )
    assert_same_rows(fitted.predict(training), refitted.predict(training), tolerance=0)


def test_per_zone_model_is_independent_of_other_zones(training):
    single_zone_df = training.where("zone = 'Z-HUB'")
    single_zone_models, all_zone_models = (
        ZoneModels.fit(df, ModelSpec(SMALL_TREE_SETTINGS))
        for df in (single_zone_df, training)
    )
    assert_same_rows(
        single_zone_models.predict(training),
        all_zone_models.predict(single_zone_df),
        tolerance=0,
    )


def test_sensitivities_match_numpy(training, rows):
    expected = []
    for zone, zone_pdf in rows.groupby("zone"):
        terms = zone_pdf[list(linear.PRICE_FACTORS)].assign(intercept=1.0)
        design_matrix = terms.loc[
            :, (terms.nunique() > 1) | (terms.columns == "intercept")
        ].astype(float)
        coefficients, rss, *_ = np.linalg.lstsq(design_matrix, zone_pdf.price_avg)
        fit_stats = {
            "zone": zone,
            "fitted_rows": len(zone_pdf),
            "rmse": np.sqrt(rss[0] / len(zone_pdf)),
        }
        expected += [
            {
                **fit_stats,
                "term": term,
                "coefficient": dict(zip(design_matrix, coefficients)).get(term),
            }
            for term in terms
        ]
    assert_same_rows(
        linear.fit_sensitivities(training),
        [row for row in expected if row["fitted_rows"] >= 30],
        1e-7,
    )


def test_autoregressive_forecast_skips_rank_deficient_and_short_series(spark):
    series_expr = "array(struct('flat', 0.1D), struct('trend', 2D * id), struct('noisy', double(pmod(xxhash64(id), 50))))"
    daily_df = spark.range(37).selectExpr(
        "date_from_unix_date(int(id)) AS date",
        f"inline({series_expr}) AS (zone, price_avg)",
    )
    assert {row.zone for row in linear.autoregressive_forecast(daily_df).collect()} == {
        "noisy"
    }
    assert (
        linear.autoregressive_forecast(daily_df.where("unix_date(date) > 0")).count()
        == 0
    )
