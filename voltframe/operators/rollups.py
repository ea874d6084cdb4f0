"""Aggregation and reshaping helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltframe.functions.literals import literal
from voltframe.functions.times import local_date


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by keys and compute aggregates; both are Spark SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def aggregate_after_shuffle(
    df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Repartition, then `aggregate`. Use for small groups spread across partitions, such as the roles in a pivot.

    Map-side aggregation would not reduce such groups, and would only widen each row to the full output schema.
    """
    return aggregate(df.repartition(*keys), keys, *aggregates)


def with_market_date(readings: DataFrame, time_zone: str) -> DataFrame:
    """Add `date`, the local calendar day of `ts`.

    The fallback date is never used; it only marks the column as non-nullable for the optimizer. Otherwise, later joins
    on it would push a null check, including the time zone conversion, down to every raw reading before deduplication.
    """
    date_expr = f"coalesce({local_date('ts', time_zone)}, DATE '1970-01-01')"
    return readings.where("ts IS NOT NULL").selectExpr("*", f"{date_expr} AS date")


def aggregate_daily(
    readings: DataFrame, key: str, time_zone: str, *aggregates: str
) -> DataFrame:
    """Aggregate readings per series and local day, which lasts 23, 24 or 25 hours.

    An existing `date` column is assumed to be the local day and is reused, which preserves the partitioning.
    """
    dated = (
        readings
        if "date" in readings.columns
        else with_market_date(readings, time_zone)
    )
    return aggregate(dated, [key, "date"], *aggregates)


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Unpivot numeric columns into `name_col` and `value`. Unlike `DataFrame.unpivot`, this preserves partitioning."""
    pairs = ", ".join(
        f"struct({literal(column)} AS {name_col}, double({column}) AS value)"
        for column in value_cols
    )
    return df.selectExpr(*id_cols, f"inline(array({pairs}))")


def create_summary_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of summary records, keeping the fields in the DDL schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(StructType.fromDDL(schema)))
    )
