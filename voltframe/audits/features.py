"""Feature audits: correlation with prices and drift between training data and the forecast horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.audits.sketches import approx_quantiles_expr, unpack_quantiles
from voltframe.columns import FEATURES
from voltframe.functions.literals import literal, literal_list
from voltframe.functions.numbers import EPSILON, clip_lower, clip_upper
from voltframe.operators.rollups import aggregate, unpivot_columns


def compute_price_correlations(training: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature with the average price, per zone.

    The correlation is null if there are fewer than three days or either series is constant.
    """
    is_defined = f"count(*) >= 3 AND max(value) - min(value) >= {EPSILON} AND max(price_avg) - min(price_avg) >= {EPSILON}"
    pearson = "try_divide(covar_pop(value, price_avg), stddev_pop(value) * stddev_pop(price_avg))"
    return aggregate(
        unpivot_columns(training, ["zone", "price_avg"], FEATURES, "feature"),
        ["zone", "feature"],
        "count(*) AS days",
        f"IF({is_defined}, {clip_lower(clip_upper(pearson, '1D'), '-1D')}, NULL) AS correlation",
    )


def compute_feature_drift(
    training: DataFrame, horizon: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each feature's p05-p95 training range and count the horizon values that are null or outside it.

    The ranges are broadcast because they have one row per feature, regardless of input size.
    """
    probabilities = (0.05, 0.5, 0.95)
    # Add a null row per feature so that it is reported even when an input is empty. The aggregates ignore these rows.
    placeholders = training.sparkSession.range(1).selectExpr(
        f"explode(array({literal_list(FEATURES)})) AS feature"
    )
    training_long, horizon_long = (
        unpivot_columns(df, ["zone"], FEATURES, "feature").unionByName(
            placeholders, allowMissingColumns=True
        )
        for df in (training, horizon)
    )
    training_stats = aggregate(
        training_long,
        ["feature"],
        "count(zone) AS training_rows",
        approx_quantiles_expr("value", probabilities),
    )
    ranges = unpack_quantiles(training_stats, probabilities)
    return aggregate(
        horizon_long.join(F.broadcast(ranges), "feature"),
        ranges.columns,
        "count(value) AS horizon_values",
        "count(zone) - count(value) AS horizon_nulls",
        f"count_if(p05 - value > {literal(tolerance)}) AS below",
        f"count_if(value - p95 > {literal(tolerance)}) AS above",
    )
