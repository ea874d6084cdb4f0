"""Input tables and their declared schemas. Table NAME is stored as the Parquet file or folder NAME.parquet."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from voltframe.columns import SITE_ROLES, WEATHER_MEASURES
from voltframe.files import HadoopFolder
from voltframe.session import tune_partitions_for_readings, use_local_defaults
from voltframe.sources.site_links import (
    SITE_LINKS_TABLE,
    SITE_LINKS_SCHEMA,
    with_site_links,
)
from voltframe.workspace import run_concurrently

_FETCHED_AT_FIELD = {"fetched_at": "timestamp"}
_WEATHER_SCHEMA = {
    "site": "string",
    "ts": "timestamp",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
    **_FETCHED_AT_FIELD,
}

SCHEMAS: dict[str, dict[str, str]] = {
    "zones": {
        "zone": "string",
        "zone_de": "string",
        "zone_dk2": "string",
        "site": "string",
        **{f"site_{role}": "string" for role in SITE_ROLES},
        "area": "string",
        "ticker": "string",
        "addon": "double",
    },
    "prices": {
        "zone": "string",
        "ts": "timestamp",
        "price_eur_mwh": "double",
        **_FETCHED_AT_FIELD,
    },
    "weather": _WEATHER_SCHEMA,
    "weather_forecasts": _WEATHER_SCHEMA,
    "area_prices": {
        "zone": "string",
        "delivery_date": "date",
        "currency": "string",
        "ts": "timestamp",
        "price": "double",
        **_FETCHED_AT_FIELD,
    },
    "outages": {
        "area": "string",
        "mrid": "string",
        "business_type": "string",
        "start_date": "date",
        "end_date": "date",
        **_FETCHED_AT_FIELD,
    },
    "gas_quotes": {
        "ticker": "string",
        "trade_date": "date",
        "ttf_close": "double",
        **_FETCHED_AT_FIELD,
    },
    "reservoir_levels": {
        "area": "string",
        "week_date": "date",
        "fill_pct": "double",
        "twh_stored": "double",
        "capacity_twh": "double",
        "weekly_change": "double",
        "week_number": "int",
        **_FETCHED_AT_FIELD,
    },
    "reservoir_norms": {
        "area": "string",
        "week_number": "int",
        "median_fill_pct": "double",
        "min_fill_pct": "double",
        "max_fill_pct": "double",
        **_FETCHED_AT_FIELD,
    },
    "stored_energy": {
        "area": "string",
        "week_date": "date",
        "reservoir_sweden_gwh": "double",
        **_FETCHED_AT_FIELD,
    },
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
    "payloads": {
        "payload_id": "bigint",
        "source": "string",
        "series": "string",
        "delivery_date": "date",
        "currency": "string",
        "status": "int",
        **_FETCHED_AT_FIELD,
        "content": "binary",
    },
}

# Feeds that a forecast doesn't require; their features default to 0 when missing.
OPTIONAL_TABLES = frozenset(
    {"gas_quotes", "reservoir_levels", "reservoir_norms", "stored_energy"}
)


class InputError(ValueError):
    """An input table is missing or doesn't match its declared schema."""


def get_schema_ddl(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with a table's schema. The optimizer eliminates joins against it."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in SCHEMAS[name].items()
    )
    return spark.range(1).selectExpr(*columns).where("false")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Naive timestamps are read as UTC; a missing optional table is empty."""
    input_folder = HadoopFolder(spark, folder)
    if name in OPTIONAL_TABLES and not input_folder.exists(f"{name}.parquet"):
        return empty_table(spark, name)
    if "ts" in SCHEMAS[name] and input_folder.exists(f"{name}.parquet"):
        tune_partitions_for_readings(spark, input_folder.size(f"{name}.parquet"))
    return spark.read.schema(get_schema_ddl(name)).parquet(f"{folder}/{name}.parquet")


def validate_table_schemas(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> None:
    """Raise one InputError listing all schema mismatches. A plain read would silently fill missing columns with nulls."""
    mismatches_by_table = run_concurrently(
        spark,
        *(partial(_find_schema_mismatches, spark, folder, name) for name in names),
    )
    mismatches = [
        mismatch
        for table_mismatches in mismatches_by_table
        for mismatch in table_mismatches
    ]
    if mismatches:
        raise InputError(f"unusable input in {folder}: {'; '.join(mismatches)}")


def _find_schema_mismatches(spark: SparkSession, folder: str, name: str) -> list[str]:
    try:
        stored_dtypes = spark.read.parquet(f"{folder}/{name}.parquet").dtypes
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return [] if name in OPTIONAL_TABLES else [f"table {name} is missing"]
    actual_dtypes = {
        column: dtype.removesuffix("_ntz") for column, dtype in stored_dtypes
    }
    return [
        f"{name}.{column} should be {dtype} but is {actual_dtypes.get(column, 'missing')}"
        for column, dtype in SCHEMAS[name].items()
        if actual_dtypes.get(column) != dtype
    ]


class Inputs:
    """A run's input tables, exposed as attributes named after the keys of SCHEMAS. Each is loaded lazily."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no input table is called {name}")
        return self.table(name)

    def fetched(self, condition: str) -> Inputs:
        """Return these inputs filtered by a condition on `fetched_at`. Tables without that column are not filtered."""
        return Inputs(
            lambda name: self.table(name).where(
                condition if "fetched_at" in SCHEMAS[name] else "true"
            )
        )

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return these inputs with the given tables overridden."""
        return Inputs(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open the input tables in a folder. Site links, if present, are joined to the zones."""
    use_local_defaults(spark)
    return Inputs(
        lambda name: (
            _join_site_links(spark, folder)
            if name == "zones"
            else read_table(spark, folder, name)
        )
    )


def _join_site_links(spark: SparkSession, folder: str) -> DataFrame:
    zones = read_table(spark, folder, "zones")
    if not HadoopFolder(spark, folder).exists(f"{SITE_LINKS_TABLE}.parquet"):
        return zones
    try:
        return with_site_links(
            zones,
            spark.read.schema(SITE_LINKS_SCHEMA).parquet(
                f"{folder}/{SITE_LINKS_TABLE}.parquet"
            ),
        )
    except ValueError as error:
        raise InputError(f"unusable input in {folder}: {error}") from error
