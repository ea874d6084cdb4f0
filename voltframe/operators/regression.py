"""Ordinary least squares regression for many series at once.

Spark computes each series' means and covariances, which support partial aggregation. Only these statistics are sent to
Python, where a vectorised UDF solves the series in batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions.numbers import EPSILON
from voltframe.operators.rollups import aggregate
from voltframe.workspace import register_modules_by_value

register_modules_by_value(__name__)

# Regressors are collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, key: str, target: str, regressors: Sequence[str], *aggregates: str
) -> DataFrame:
    """Fit a linear regression with an intercept per series, skipping rows with a null target or regressor.

    Returns the key, `fitted_rows`, any extra aggregates, `slopes`, `intercept` and `rmse`. Constant regressors are
    excluded and get a null slope. If the remaining regressors are collinear, the last three columns are null.
    """
    columns = [*regressors, target]
    covariances = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in columns for b in columns
    )
    moments = aggregate(
        df.dropna(subset=columns),
        [key],
        "count(*) AS fitted_rows",
        *aggregates,
        f"array({', '.join(f'avg({name})' for name in columns)}) AS _means",
        f"array({covariances}) AS _covariances",
        f"array({', '.join(f'max({name}) - min({name}) >= {EPSILON}' for name in regressors)}) AS _varies",
    )
    # Marked non-deterministic so that the optimizer doesn't duplicate the UDF call for each filter on the result.
    solve_udf = F.arrow_udf(
        _solve_normal_equations,
        "struct<slopes: array<double>, intercept: double, rmse: double>",
    ).asNondeterministic()
    solved = moments.withColumn("_fit", solve_udf("_means", "_covariances", "_varies"))
    return solved.selectExpr("* EXCEPT (_means, _covariances, _varies, _fit)", "_fit.*")


def _solve_normal_equations(
    means: pa.Array, covariances: pa.Array, varies: pa.Array
) -> pa.Array:
    n_series = len(means)
    mean = means.flatten().to_numpy().reshape(n_series, -1)
    n_coefs = mean.shape[1] - 1
    cov = covariances.flatten().to_numpy().reshape(n_series, n_coefs + 1, n_coefs + 1)
    is_varying = (
        varies.flatten().to_numpy(zero_copy_only=False).reshape(n_series, n_coefs)
    )

    # Standardise so that the collinearity check is scale-invariant and constant regressors get a slope of 0.
    scale = is_varying / np.sqrt(
        np.where(is_varying, np.diagonal(cov, axis1=1, axis2=2)[:, :n_coefs], 1)
    )
    corr = (
        cov[:, :n_coefs, :n_coefs] * scale[:, :, None] * scale[:, None, :]
        + np.eye(n_coefs) * ~is_varying[:, :, None]
    )
    is_collinear = np.linalg.eigvalsh(corr)[:, 0] < _SINGULARITY_TOLERANCE
    corr[is_collinear] = np.eye(n_coefs)
    cov_xy = cov[:, :n_coefs, n_coefs]
    slopes = np.linalg.solve(corr, (cov_xy * scale)[:, :, None])[:, :, 0] * scale

    intercept = mean[:, n_coefs] - (slopes * mean[:, :n_coefs]).sum(axis=1)
    rmse = np.sqrt(
        np.maximum(cov[:, n_coefs, n_coefs] - (slopes * cov_xy).sum(axis=1), 0)
    )
    slope_lists = pa.ListArray.from_arrays(
        np.arange(n_series + 1) * n_coefs,
        pa.array(slopes.ravel(), mask=~is_varying.ravel()),
    )
    fields = {"slopes": slope_lists, "intercept": intercept, "rmse": rmse}
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(is_collinear)
    )
