"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltframe.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(number: int) -> date:
    """Return the date for a 1-based day of the year 2024."""
    return date(2023, 12, 31) + timedelta(days=number)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings (missing keys are null). `schema` is an input table name or DDL."""
    column_types = SCHEMAS.get(schema) or dict(
        field.split() for field in schema.split(",")
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a Spark DataFrame. See `make_arrow_table` for the accepted schema and row formats."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_parquet_file(folder: Path, table: pa.Table) -> Path:
    """Write the table to a new Parquet file in `folder` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{uuid4().hex}.parquet"
    pq.write_table(table, path)
    return path


def write_inputs(
    folder: Path, **tables: pa.Table | Iterable[Sequence | Mapping]
) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_input(folder: str, name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{folder}/{name}.parquet")


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    rows = [tuple(record.values()) for record in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sum_scan_metric(df: DataFrame, metric: str, folder: str | Path) -> int:
    """Execute the DataFrame and sum a metric, such as numFiles or numOutputRows, over its Parquet scans of `folder`."""

    def sum_metric(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        if (
            node.nodeName().startswith("Scan parquet")
            and str(folder) in node.relation().location().toString()
        ):
            return node.metrics().apply(metric).value()
        return sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def as_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas. A pandas DataFrame is returned unchanged."""
    if isinstance(data, pd.DataFrame):
        return data
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows match in any order. Doubles may differ by `tolerance`, but null never equals NaN."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            expected, pa.schema([field.with_nullable(True) for field in actual.schema])
        )
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Flatten arrays into one column per element, cast timestamps to UTC and sort by non-float columns first."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            columns |= {
                f"{name}{i}": pa.array(values)
                for i, values in enumerate(zip(*column.to_pylist()))
            }
        else:
            columns[name] = (
                column.cast(_ARROW_TYPES["timestamp"])
                if pa.types.is_timestamp(column.type)
                else column
            )
    sort_cols = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_cols])
