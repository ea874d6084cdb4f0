"""Mergeable, bounded-size sketches that aggregate large groups without shuffling all their rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltframe.functions.literals import literal_list

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_DISTINCT_PRECISION = 14


def approx_quantiles_expr(value_expr: str, probabilities: Sequence[float]) -> str:
    """Return an approximate quantile aggregate aliased as `quantiles`. Values are not interpolated."""
    return f"percentile_approx({value_expr}, array({literal_list(probabilities)}), {_QUANTILE_ACCURACY}) AS quantiles"


def unpack_quantiles(
    df: DataFrame, probabilities: Sequence[float], prefix: str = "p"
) -> DataFrame:
    """Replace the `quantiles` array with one column per probability, such as p05."""
    columns = (
        f"quantiles[{i}] AS {prefix}{round(probability * 100):02}"
        for i, probability in enumerate(probabilities)
    )
    return df.selectExpr("* EXCEPT (quantiles)", *columns)


def approx_distinct_timestamps(timestamp_expr: str) -> str:
    """Return an aggregate expression that estimates the number of distinct timestamps using HyperLogLog."""
    return f"hll_sketch_estimate(hll_sketch_agg(unix_micros({timestamp_expr}), {_DISTINCT_PRECISION}))"
