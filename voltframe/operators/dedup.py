"""Deduplicate records that were delivered more than once.

Deduplication uses aggregations, so duplicates are combined map-side before the shuffle. Even a reading delivered a
billion times shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltframe.functions.numbers import finite_or_null
from voltframe.operators.rollups import aggregate

OLDEST_FETCH_ORDER = "fetched_at"
NEWEST_FETCH_ORDER = "-unix_micros(fetched_at)"


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the first row per key by the `order_by` expressions, plus any extra aggregates over the whole group."""
    value_cols = [column for column in df.columns if column not in keys]
    fields = ", ".join(
        [*order_by, *(column for column in value_cols if column not in order_by)]
    )
    grouped = aggregate(
        _drop_null_keys(df, keys), keys, f"min(struct({fields})) AS _first", *aggregates
    )
    extra_cols = grouped.columns[len(keys) + 1 :]
    return grouped.selectExpr(
        *keys, *(f"_first.{column}" for column in value_cols), *extra_cols
    )


def earliest_fetch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest row per key, with non-finite numbers as null. Duplicates within a fetch must be identical."""
    return _deduplicate_by_fetch_time(df, keys, "min")


def latest_fetch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, with non-finite numbers as null. Duplicates within a fetch must be identical."""
    return _deduplicate_by_fetch_time(df, keys, "max")


def latest_response(df: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Return each request's latest response, with one row per `ts`. Gaps are never filled from older responses.

    Deduplicating by timestamp first bounds the size of each window partition, however often a request was repeated.
    """
    recency_rank = (
        f"rank() OVER (PARTITION BY {', '.join(request_keys)} ORDER BY fetched_at DESC)"
    )
    ranked = latest_fetch(df, [*request_keys, "ts"]).selectExpr(
        "*", f"{recency_rank} AS _age"
    )
    return ranked.where("_age = 1").drop("_age")


def _deduplicate_by_fetch_time(
    df: DataFrame, keys: Sequence[str], agg_func: str
) -> DataFrame:
    """Aggregate each column separately: fixed-width buffers allow hash aggregation, whereas a struct forces a sort."""
    agg_exprs = [
        f"{agg_func}_by({finite_or_null(column) if dtype == 'double' else column}, fetched_at) AS {column}"
        for column, dtype in df.dtypes
        if column not in (*keys, "fetched_at")
    ]
    return aggregate(
        _drop_null_keys(df, keys),
        keys,
        *agg_exprs,
        f"{agg_func}(fetched_at) AS fetched_at",
    )


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop null-key rows, which belong to no series. Filtering early lets all consumers reuse one scan and shuffle."""
    return df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
