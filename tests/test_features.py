"""Example-based and invariant tests for the features, complementing the SQL parity tests."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_inputs
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    read_input,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)
from voltframe.columns import FEATURES
from voltframe.features import calendar, gas, weather
from voltframe.features.history import FeedHistory
from voltframe.features.prices import daily_prices
from voltframe.features.training import build_leak_free_rows
from voltframe.features.water import WATER_COLUMNS
from voltframe.plans import features, features_sql, prices, prices_sql
from voltframe.sources.tables import (
    OPTIONAL_TABLES,
    SCHEMAS,
    InputError,
    validate_table_schemas,
    open_inputs,
)


@pytest.mark.parametrize(
    ("linked", "expected"), [("true", 9.118421), ("false", 9.671053)]
)
def test_residual_load_divisor_is_unchanged_without_extra_sites(
    spark, linked, expected
):
    wind_speeds = {"": 6.5, "_dk1": 13, "_dk2": 13, "_de_north": 0}
    df = spark.range(1).selectExpr(
        "5D AS mean_temp",
        *(f"{speed}D AS mean_wind{suffix}" for suffix, speed in wind_speeds.items()),
        *(f"250D AS mean_radiation{suffix}" for suffix in wind_speeds),
        *(f"{linked} AS has{suffix}" for suffix in wind_speeds),
    )
    assert df.selectExpr(weather.residual_load_column()).first()[0] == pytest.approx(
        expected
    )


def test_ignores_gas_quotes_on_dates_missing_from_zone(spark):
    days_df = make_dataframe(
        spark, "zone string, date date", [("A", day(number)) for number in (1, 3, 4, 5)]
    )
    quotes = [("G", day(1), 30), ("G", day(2), 40), ("G", day(4), 60)]
    closes_df = make_dataframe(
        spark, "ticker string, date date, ttf_close double", quotes
    )
    zones_df = make_dataframe(spark, "zones", [{"zone": "A", "ticker": "G"}])
    result_df = gas.add_gas_features(gas.with_gas_close(days_df, zones_df, closes_df))
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (0, 0),
        (30, 0),
        (30, 0),
        (60, 40),
    ]


def test_derives_ascension_weekend_from_statutory_holidays(spark):
    holidays_df = calendar.build_statutory_holidays(spark, 2023, 2025)
    non_workdays_df = calendar.get_non_workdays(
        holidays_df, date(2024, 5, 8), date(2024, 5, 13)
    )
    assert [
        (non_workday.day, reason)
        for non_workday, reason in collect_sorted_rows(non_workdays_df)
    ] == [
        (9, "holiday"),
        (10, "bridge"),
        (11, "weekend"),
        (12, "weekend"),
    ]


def test_min_periods_excludes_partial_days(spark, odd_dir):
    full_days_df = daily_prices(open_inputs(spark, odd_dir).prices, min_periods=20)
    assert_same_rows(
        full_days_df,
        run_sql(
            odd_dir, f"SELECT * FROM ({prices_sql.DAILY_PRICES}) WHERE periods >= 20"
        ),
    )


def test_leak_free_features_ignore_same_day_and_future_prices(spark, sample_dir):
    inputs = open_inputs(spark, sample_dir)
    shock_expr = "IF(ts >= TIMESTAMP '2025-09-09T22:00:00Z', 3 * price_eur_mwh + 50, price_eur_mwh) AS price_eur_mwh"
    shocked_inputs = inputs.replacing(
        prices=inputs.prices.selectExpr("zone", "ts", shock_expr, "fetched_at")
    )
    date_filter = "date <= DATE '2025-09-10'"
    expected_sql = f"SELECT zone, date, {', '.join(FEATURES)} FROM ({features_sql.LEAK_FREE_FEATURES}) WHERE {date_filter}"
    actual_df = (
        build_leak_free_rows(FeedHistory(shocked_inputs))
        .where(date_filter)
        .selectExpr("zone", "date", *FEATURES)
    )
    assert_same_rows(actual_df, run_sql(sample_dir, expected_sql))


def test_features_default_to_zero_when_optional_tables_are_missing_or_empty(
    spark, odd_dir, tmp_path
):
    for name in SCHEMAS.keys() - OPTIONAL_TABLES:
        pq.write_table(read_input(odd_dir, name), tmp_path / f"{name}.parquet")
    (tmp_path / "gas_quotes.parquet").mkdir()
    validate_table_schemas(spark, str(tmp_path), SCHEMAS)

    features_pdf = (
        features.training_features(spark, str(tmp_path)).toArrow().to_pandas()
    )
    assert (
        len(features_pdf)
        == run_sql(odd_dir, features_sql.TRAINING_FEATURES).num_rows
        > 0
    )
    assert (
        features_pdf[[*WATER_COLUMNS, "ttf_price_lag1", "ttf_rolling_7d"]] == 0
    ).all(axis=None)


def test_naive_timestamps_are_read_as_utc(spark, odd_dir, tmp_path):
    aware_table = read_input(odd_dir, "prices")
    naive_schema = pa.schema(
        [
            f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
            for f in aware_table.schema
        ]
    )
    input_dir = write_inputs(tmp_path, prices=aware_table.cast(naive_schema))
    validate_table_schemas(spark, input_dir, ["prices"])
    assert_same_rows(
        prices.daily_prices(spark, input_dir), run_sql(odd_dir, prices_sql.DAILY_PRICES)
    )


def test_schema_validation_reports_all_errors(spark, tmp_path: Path):
    pq.write_table(
        pa.table({"holiday_date": [str(odd_inputs.RUN_DATE)]}),
        tmp_path / "holidays.parquet",
    )
    with pytest.raises(InputError) as exc_info:
        validate_table_schemas(
            spark, str(tmp_path), ["holidays", "zones", "gas_quotes"]
        )
    assert str(exc_info.value).split(": ", 1)[1].split("; ") == [
        "holidays.holiday_date should be date but is string",
        "holidays.holiday_name should be string but is missing",
        "table zones is missing",
    ]
