"""Distributed prefix sums (running totals) over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.common.documents import unique_column_name
from voltframe.workspace import Materializer, materialize


def with_prefix_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """Add a column for each entry in `sums`, holding the sum of its expression over the preceding rows of the group.

    A plain window function would sort each group in a single task. Instead, rows are range-partitioned and sorted so
    that a large group spans many partitions; each partition computes local prefix sums and adds the totals of the
    preceding partitions. The sorted rows are materialized to pin the sampled range boundaries. Null keys form their
    own group, and tied rows are accumulated one at a time.
    """
    partition_col, row_id_col, group_col, offsets_col = (
        unique_column_name(df, name) for name in ("part", "place", "group", "offsets")
    )
    sorted_df = store(
        df.repartitionByRange(*groups, *order_by)
        .sortWithinPartitions(*groups, *order_by)
        .withColumns(
            {
                partition_col: F.spark_partition_id(),
                row_id_col: F.monotonically_increasing_id(),
            }
        ),
        "ranges",
    ).withColumn(group_col, F.struct(*groups) if groups else F.lit(0))

    def sum_preceding(value: Column, keys: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    partition_totals = sorted_df.groupBy(group_col, partition_col).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    partition_offsets = partition_totals.select(
        group_col,
        partition_col,
        F.struct(
            *(
                sum_preceding(F.col(name), [group_col], partition_col).alias(name)
                for name in sums
            )
        ).alias(offsets_col),
    )
    prefix_sums = {
        name: F.col(offsets_col)[name]
        + sum_preceding(value, [group_col, partition_col], row_id_col)
        for name, value in sums.items()
    }
    return (
        sorted_df.join(partition_offsets, [group_col, partition_col])
        .withColumns(prefix_sums)
        .drop(partition_col, row_id_col, group_col, offsets_col)
    )
