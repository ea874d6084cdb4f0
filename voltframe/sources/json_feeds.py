"""JSON feeds for weather, reservoirs, exchange prices and tariff settings.

Numeric fields are declared as variants and array elements are parsed individually, so a type mismatch nulls only the
affected value.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from voltframe.functions.literals import between, literal
from voltframe.functions.numbers import finite_or_null
from voltframe.functions.times import parse_date, parse_timestamp
from voltframe.operators.dedup import NEWEST_FETCH_ORDER, first_row_per_key
from voltframe.sources.formats import json_parse_expr, let_expr, reading
from voltframe.sources.payloads import LINEAGE_COLUMNS, Feed

# Mappings from output column names to provider field names.
WEATHER_FIELDS = {
    "temperature": "temperature_2m",
    "windspeed": "windspeed_100m",
    "radiation": "shortwave_radiation",
}
LEVEL_FIELDS = {
    "fill_pct": "fyllingsgrad",
    "twh_stored": "fylling_TWh",
    "capacity_twh": "kapasitet_TWh",
    "weekly_change": "endring_fyllingsgrad",
}
NORM_FIELDS = {
    "median_fill_pct": "medianFyllingsGrad",
    "min_fill_pct": "minFyllingsgrad",
    "max_fill_pct": "maxFyllingsgrad",
}
# The `omrType` of a reservoir record that covers the whole country.
NATIONAL_TOTAL = "NO"

_HOURLY_ARRAYS = ", ".join(
    f"{field}: array<variant>" for field in WEATHER_FIELDS.values()
)
_DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)
_WEEK_RECORD_SCHEMA = "omrType string, iso_uke variant"

WEATHER_SCHEMA = f"hourly struct<time: array<string>, {_HOURLY_ARRAYS}>"
LEVEL_SCHEMA = ", ".join(
    [
        _WEEK_RECORD_SCHEMA,
        "dato_Id string",
        *(f"{field} variant" for field in LEVEL_FIELDS.values()),
    ]
)
NORM_SCHEMA = ", ".join(
    [_WEEK_RECORD_SCHEMA, *(f"{field} variant" for field in NORM_FIELDS.values())]
)
AREA_ENTRY_SCHEMA = "deliveryStart string, entryPerArea map<string, variant>"
TARIFF_SCHEMA = "state string"


def _number(variant: str, data_type: str = "DOUBLE") -> str:
    """Cast a variant to a number, or null. Casting its JSON text prevents coercion of strings and booleans."""
    return f"try_cast(to_json({variant}) AS {data_type})"


def _numeric_field_exprs(record: str, field_mapping: dict[str, str]) -> list[str]:
    return [
        f"{_number(f'{record}.{field}')} AS {column}"
        for column, field in field_mapping.items()
    ]


def _weather_parse_expr() -> str:
    """Parse a weather response. Missing or unequal-length arrays can't be zipped, so each case has its own verdict."""
    array_fields = ("time", *WEATHER_FIELDS.values())
    sizes = ", ".join(
        f"coalesce(array_size(parsed.body.hourly.{field}), -1)"
        for field in array_fields
    )
    shape_check = (
        "CASE WHEN array_min(sizes) < 0 THEN 'absent_arrays'"
        " WHEN array_min(sizes) < array_max(sizes) THEN 'ragged_arrays' END"
    )
    result = reading(
        f"coalesce(parsed.problem, {let_expr('sizes', f'array({sizes})', shape_check)})",
        "parsed.body.hourly",
    )
    return let_expr("parsed", json_parse_expr(WEATHER_SCHEMA), result)


def _extract_weather_rows(screened: DataFrame) -> DataFrame:
    arrays_df = screened.selectExpr(*LINEAGE_COLUMNS, "source", "series", "body.*")
    hourly_df = arrays_df.selectExpr(
        "*",
        f"posexplode(arrays_zip(time, {', '.join(WEATHER_FIELDS.values())})) AS (pos, hour)",
    )
    return hourly_df.selectExpr(
        *LINEAGE_COLUMNS,
        "pos + 1 AS position",
        "source",
        "series AS site",
        f"{parse_timestamp('hour.time')} AS ts",
        *_numeric_field_exprs("hour", WEATHER_FIELDS),
    ).where("ts IS NOT NULL")


def _national_weeks_expr(schema: str) -> str:
    """Parse the body's records and filter to national totals with a week number."""
    records_expr = f"transform(body, text -> from_json(text, {literal(schema)}))"
    predicate = f"r.omrType = {literal(NATIONAL_TOTAL)} AND {_number('r.iso_uke', 'INT')} IS NOT NULL"
    return f"filter({records_expr}, r -> {predicate})"


def _extract_week_rows(
    screened: DataFrame, records_expr: str, *columns: str
) -> DataFrame:
    return screened.selectExpr(
        *LINEAGE_COLUMNS, "series", f"posexplode({records_expr}) AS (pos, record)"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "pos + 1 AS position",
        "series AS area",
        f"{_number('record.iso_uke', 'INT')} AS week_number",
        *columns,
    )


def _extract_level_rows(screened: DataFrame, first: date, last: date) -> DataFrame:
    week_date_expr = f"{parse_date('record.dato_Id')} AS week_date"
    weekly_df = _extract_week_rows(
        screened,
        _national_weeks_expr(LEVEL_SCHEMA),
        week_date_expr,
        *_numeric_field_exprs("record", LEVEL_FIELDS),
    )
    return weekly_df.where(between("week_date", first, last))


def _extract_norm_rows(screened: DataFrame) -> DataFrame:
    first_per_week_expr = (
        "filter(kept, (r, place) -> array_position(weeks, weeks[place]) = place + 1)"
    )
    week_numbers_expr = f"transform(kept, r -> {_number('r.iso_uke', 'INT')})"
    records_expr = let_expr(
        "kept",
        _national_weeks_expr(NORM_SCHEMA),
        let_expr("weeks", week_numbers_expr, first_per_week_expr),
    )
    return _extract_week_rows(
        screened, records_expr, *_numeric_field_exprs("record", NORM_FIELDS)
    )


def _extract_exchange_rows(screened: DataFrame) -> DataFrame:
    """Return one row per response entry, including null prices. An empty response yields one row at position 0."""
    valid_df = screened.where(
        "verdict = 'ok' AND delivery_date IS NOT NULL AND currency IS NOT NULL"
    )
    entries_expr = f"transform(body.multiAreaEntries, entry -> from_json(entry, {literal(AREA_ENTRY_SCHEMA)}))"
    return valid_df.selectExpr(
        "*", f"posexplode_outer({entries_expr}) AS (pos, entry)"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "coalesce(pos + 1, 0) AS position",
        "series AS zone",
        "delivery_date",
        "currency",
        f"{parse_timestamp('entry.deliveryStart')} AS ts",
        f"{_number('entry.entryPerArea[series]')} AS price",
    )


def _extract_area_price_rows(screened: DataFrame) -> DataFrame:
    return _extract_exchange_rows(screened).where("price IS NOT NULL")


def _extract_tariff_rows(screened: DataFrame) -> DataFrame:
    """Return one row per HTTP 200 response, even if unparseable.

    An invalid setting must not silently fall back to an older value or to 0.
    """
    addon_expr = (
        f"try_cast(regexp_extract(body.state, r'{_DECIMAL_PATTERN}', 1) AS DOUBLE)"
    )
    return screened.where("status = 200").selectExpr(
        *LINEAGE_COLUMNS,
        "series AS zone",
        "body.state",
        f"{finite_or_null(addon_expr)} AS addon",
    )


def get_latest_tariffs(tariffs_df: DataFrame) -> DataFrame:
    """Return the latest TARIFFS row for each zone, even if its value is invalid."""
    return first_row_per_key(tariffs_df, ["zone"], [NEWEST_FETCH_ORDER, "payload_id"])


def weather(*sources: str) -> Feed:
    """Build the hourly weather feed for 'weather' (historical data), 'weather_forecast', or both."""
    return Feed(sources, _weather_parse_expr(), _extract_weather_rows)


def reservoir_levels(first: date = date.min, last: date = date.max) -> Feed:
    """Build the feed of national weekly levels within a date range. The provider always returns its full history."""
    return Feed(
        ["reservoir_levels"],
        json_parse_expr("array<string>"),
        partial(_extract_level_rows, first=first, last=last),
    )


RESERVOIR_NORMS = Feed(
    ["reservoir_norms"], json_parse_expr("array<string>"), _extract_norm_rows
)
AREA_PRICES = Feed(
    ["area_prices"],
    json_parse_expr("multiAreaEntries array<string>"),
    _extract_area_price_rows,
)
EXCHANGE_RESPONSES = Feed(
    AREA_PRICES.sources, AREA_PRICES.reading, _extract_exchange_rows
)
TARIFFS = Feed(["tariff"], json_parse_expr(TARIFF_SCHEMA), _extract_tariff_rows)
