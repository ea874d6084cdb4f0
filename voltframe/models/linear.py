"""Per-zone linear models with interpretable coefficients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltframe.features.prices import AVG_PRICE_LAGS, ZONE_WINDOW
from voltframe.functions.literals import literal
from voltframe.operators.regression import fit_least_squares

PRICE_FACTORS = (
    "hdd_linear",
    "mean_wind",
    "ttf_price_lag1",
    "nuclear_outage_se3",
    "is_workday",
)
MIN_ROWS = 30


def fit_sensitivities(
    training_df: DataFrame, factors: Sequence[str] = PRICE_FACTORS
) -> DataFrame:
    """Estimate the change in average price (EUR/MWh) per unit of each `term`, for every zone with enough rows."""
    fits_df = fit_least_squares(training_df, "zone", "price_avg", factors).where(
        f"fitted_rows >= {MIN_ROWS}"
    )
    coef_exprs = {
        "intercept": "intercept",
        **{name: f"slopes[{i}]" for i, name in enumerate(factors)},
    }
    term_structs = ", ".join(
        f"struct({literal(term)} AS term, {expr} AS coefficient)"
        for term, expr in coef_exprs.items()
    )
    return fits_df.selectExpr(
        "zone", f"inline(array({term_structs}))", "fitted_rows", "rmse"
    )


def autoregressive_forecast(
    daily_df: DataFrame, steps: int = 8, lags: Sequence[int] = AVG_PRICE_LAGS
) -> DataFrame:
    """Forecast each zone's daily average price recursively, using each prediction as a lag for later steps.

    Zones with too few rows, or whose lags don't uniquely determine the coefficients, are dropped.
    """
    max_lag = max(lags)
    lagged_df = daily_df.selectExpr(
        "*",
        *(
            f"{ZONE_WINDOW.lag('price_avg', lag)} AS lag{lag}"
            for lag in range(max_lag + 1)
        ),
    )
    recent_prices_sql = ", ".join(f"max_by(lag{lag}, date)" for lag in range(max_lag))
    latest_aggs = ("max(date) AS last_date", f"array({recent_prices_sql}) AS recent")
    fits_df = fit_least_squares(
        lagged_df, "zone", "price_avg", [f"lag{lag}" for lag in lags], *latest_aggs
    )
    valid_df = fits_df.where(
        f"fitted_rows >= {MIN_ROWS} AND forall(slopes, slope -> slope IS NOT NULL)"
    )

    # Each step prepends its prediction to the known values, so the next step reads it as lag 1.
    next_value_sql = " + ".join(
        [
            "intercept",
            *(f"slopes[{i}] * known[{lag - 1}]" for i, lag in enumerate(lags)),
        ]
    )
    series_sql = f"aggregate(sequence(1, {steps}), recent, (known, step) -> concat(array({next_value_sql}), known))"
    forecast_df = valid_df.selectExpr(
        "*", f"posexplode(reverse(slice({series_sql}, 1, {steps}))) AS (pos, pred_avg)"
    )
    return forecast_df.selectExpr(
        "zone",
        "pos + 1 AS step",
        "date_add(last_date, pos + 1) AS date",
        "fitted_rows",
        "pred_avg",
    )
