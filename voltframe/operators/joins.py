"""Joins that Spark does not provide, and skew-aware joins for series shared by a large fraction of keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.functions.literals import literal
from voltframe.operators.rollups import aggregate
from voltframe.operators.windows import RowWindow
from voltframe.session import get_shuffle_partitions

# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
# Each salt replicates the key's right-side rows once, which is cheap relative to the join output of this many rows.
_ROWS_PER_SALT = 16


def unpivot_role_links(
    df: DataFrame, key: str, columns: Mapping[str, str], link_col: str
) -> DataFrame:
    """Unpivot link columns, given by role, into one row of key, `role` and `link_col` per link, including nulls."""
    links = ", ".join(
        f"struct({literal(role)} AS role, {column} AS {link_col})"
        for role, column in columns.items()
    )
    return df.selectExpr(key, f"inline(array({links}))")


def value_for_role(role: str, value: str) -> str:
    """Return an expression that is `value` for the given role and null otherwise. Aggregate it to pivot by role."""
    return f"IF(role = {literal(role)}, {value}, NULL)"


def fan_out_join(series: DataFrame, links: DataFrame, on: str) -> DataFrame:
    """Join each zone's link to the series it references in `on`. Links with null or unmatched keys are dropped.

    A plain join would produce all copies of a hot series in one task, and adaptive query execution would miss the skew
    because it is in the join output. Links to hot series are therefore salted by zone.
    """
    return salted_join(links, series, [on]).select(
        [name for name in (*series.columns, *links.columns) if name != on]
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or semi join, salting the left rows of hot keys by `zone`.

    A key's salt count is proportional to its left row count, and its right rows are replicated once per salt. Most keys
    get one salt. To bound the broadcast, only the most frequent keys are salted, a few per partition; no other key can
    fill a partition. `census` optionally provides the same keys as `left` in a form that is cheaper to count.
    """
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    counts = aggregate(
        left if census is None else census,
        [f"xxhash64({', '.join(on)}) AS _key"],
        "count(*) AS _rows",
    )
    hot_keys = (
        counts.where(f"_rows > {_ROWS_PER_SALT}")
        .orderBy(F.desc("_rows"), "_key")
        .limit(max_salts)
    )
    hot_keys = F.broadcast(
        hot_keys.selectExpr(
            "_key",
            f"int(least(ceil(_rows / {_ROWS_PER_SALT}), {max_salts})) AS _slices",
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        keyed = df.selectExpr("*", f"xxhash64({', '.join(on)}) AS _key").join(
            hot_keys, "_key", "left"
        )
        return keyed.selectExpr("* EXCEPT (_key, _slices)", f"{salt_expr} AS _slice")

    salted_left = with_salt(left, "pmod(hash(zone), coalesce(_slices, 1))")
    replicated_right = with_salt(
        right, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
    return large_join(salted_left, replicated_right, [*on, "_slice"], how).drop(
        "_slice"
    )


def large_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large tables. Avoids a broadcast because compressed files understate their size."""
    return left.join(right.hint("merge"), on, how)


def stack_timelines(*timelines: DataFrame, key: str, on: str = "date") -> DataFrame:
    """Union timelines for `asof_join`, packing their values into structs. Each must be unique by key and time."""
    packed = (
        timeline.selectExpr(key, on, f"struct(* EXCEPT ({key}, {on})) AS _timeline{i}")
        for i, timeline in enumerate(timelines)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed)


def asof_join(
    left: DataFrame, timelines: DataFrame, key: str, on: str = "date"
) -> DataFrame:
    """Join each left row to the latest row at or before it in every stacked timeline, with nulls if there is none.

    Rows are matched as a whole, so a null field never falls back to an older value. Both sides are unioned and
    forward-filled in time order, which takes one shuffle and one sort for any number of timelines and avoids a
    quadratic range join.
    """
    struct_cols = [column for column in timelines.columns if column not in (key, on)]
    unioned = left.selectExpr("*", "true AS _is_left").unionByName(
        timelines, allowMissingColumns=True
    )
    window = RowWindow(key, f"{on}, _is_left NULLS FIRST")
    left_cols = f"* EXCEPT ({', '.join(struct_cols)})"
    filled = unioned.selectExpr(
        left_cols, *(f"{window.forward_fill(name)} AS {name}" for name in struct_cols)
    )
    return (
        filled.where("_is_left")
        .selectExpr(left_cols, *(f"{name}.*" for name in struct_cols))
        .drop("_is_left")
    )
