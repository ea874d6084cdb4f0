"""Bounded-size predicates for partition pruning and Parquet data skipping on key sets of any size.

Files are sorted by a hash *bucket* of the series column, so each page and row group spans few buckets and Parquet's
min/max statistics can skip the rest. Predicates use buckets rather than series names because the number of buckets is
bounded.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from voltframe.functions.literals import literal_list
from voltframe.operators.rollups import aggregate

BUCKET_COLUMN = "_bucket"
# Maximum rows per Parquet page, the smallest unit a scan can skip.
PAGE_ROWS = 2048

_NUM_BUCKETS = 4096
_MAX_LISTED_BUCKETS = 100
# Spark pushes longer IN lists down to Parquet in a form that prunes pages only by the list's min and max.
_VALUES_PER_LIST = 10
_TIME_CONVERSION_FUNCTIONS = {
    "date": ("unix_date", "date_from_unix_date"),
    "timestamp": ("unix_micros", "timestamp_micros"),
}


class Scan(NamedTuple):
    """The partitions to read (None for all) and the predicate to push down to sorted files."""

    partitions: Collection[int] | None = None
    condition: str = "true"


def hash_bucket_expr(*columns: str) -> str:
    """Build an expression that deterministically hashes the columns into one of `_NUM_BUCKETS` buckets."""
    return f"int(pmod(xxhash64({', '.join(columns)}), {_NUM_BUCKETS}))"


def build_pruned_scan(
    keys_df: DataFrame,
    partition_by: str | None,
    series_col: str,
    time_col: str | None = None,
) -> Scan:
    """Build a scan covering the given keys from per-partition statistics. Keys without a time column match all times.

    A typical load has the most recent days of every series plus a few late-arriving rows for older months. Partitions
    with few series are therefore filtered by bucket, and the rest by time range.
    """
    has_time = time_col in keys_df.columns
    to_number, from_number = _TIME_CONVERSION_FUNCTIONS.get(
        dict(keys_df.dtypes).get(time_col), ("bigint", "bigint")
    )
    time_expr = f"{to_number}({time_col})" if has_time else "0"
    partition_stats = aggregate(
        keys_df.where(f"{time_expr} IS NOT NULL"),
        [f"{has_time and partition_by or 'int(NULL)'} AS part"],
        f"collect_set({hash_bucket_expr(series_col)}) AS buckets",
        f"min({time_expr}) AS first",
        f"max({time_expr}) AS last",
    ).collect()

    def build_time_filter(stats: Sequence[Row]) -> str:
        if not (stats and has_time):
            return str(bool(stats))
        min_time = min(row.first for row in stats)
        max_time = max(row.last for row in stats)
        return f"({time_col} >= {from_number}({min_time}) AND {time_col} <= {from_number}({max_time}))"

    listed_buckets, dense_partitions = set(), []
    for row in sorted(partition_stats, key=lambda row: len(row.buckets)):
        if len(listed_buckets.union(row.buckets)) <= _MAX_LISTED_BUCKETS:
            listed_buckets.update(row.buckets)
        else:
            dense_partitions.append(row)
    bucket_filters = (
        f"{BUCKET_COLUMN} IN ({literal_list(buckets)})"
        for buckets in batched(sorted(listed_buckets), _VALUES_PER_LIST)
    )
    condition = f"{build_time_filter(partition_stats)} AND ({' OR '.join([build_time_filter(dense_partitions), *bucket_filters])})"
    return Scan(
        [row.part for row in partition_stats] if has_time and partition_by else None,
        condition,
    )
