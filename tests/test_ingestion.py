"""Tests for merging payloads into history tables, checked against brute-force reference implementations."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from tests import plain_readers
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    append_parquet_file,
    read_input,
    collect_sorted_rows,
    write_inputs,
)
from voltframe.config import DEFAULT_CONFIG
from voltframe.incremental import histories, notices
from voltframe.incremental.issues import ForecastIssueArchive
from voltframe.plans import ingestion
from voltframe.sinks.tables import Table
from voltframe.sources.json_feeds import WEATHER_FIELDS


def merged(
    input_dir: str,
    table_name: str,
    source: str,
    keys: list[str],
    newest_wins: bool,
    lowest: str = "",
) -> list[dict]:
    parsed_rows = plain_readers.read(
        read_input(input_dir, "payloads").to_pylist(), source
    )
    return plain_readers.merge(
        read_input(input_dir, table_name).to_pylist(),
        parsed_rows,
        keys,
        newest_wins,
        lowest,
    )


def difference(a: float | None, b: float | None) -> float | None:
    return None if None in (a, b) else a - b


def test_ingest_prices(spark, data_dir, tmp_path):
    expected = merged(
        data_dir,
        "prices",
        "prices",
        ["zone", "ts"],
        newest_wins=False,
        lowest="price_eur_mwh",
    )
    assert_same_rows(ingestion.ingest_prices(spark, data_dir, tmp_path), expected)

    price_payloads = [
        payload
        for payload in read_input(data_dir, "payloads").to_pylist()
        if payload["source"] == "prices"
    ]
    verdicts = [
        (payload["payload_id"], plain_readers.classify_payload(payload)[0])
        for payload in price_payloads
    ]
    quarantined_df = (
        Table(spark, tmp_path / "quarantine/prices")
        .read()
        .select("payload_id", "verdict")
    )
    assert collect_sorted_rows(quarantined_df) == sorted(
        entry for entry in verdicts if entry[1] != "ok"
    )


def test_ingest_weather(spark, data_dir):
    expected = merged(data_dir, "weather", "weather", ["site", "ts"], newest_wins=True)
    assert_same_rows(ingestion.ingest_weather(spark, data_dir), expected)


def test_ingest_gas_quotes(spark, data_dir):
    expected = merged(
        data_dir, "gas_quotes", "gas", ["ticker", "trade_date"], newest_wins=True
    )
    assert_same_rows(ingestion.ingest_gas_quotes(spark, data_dir), expected)


def test_ingest_exchange_prices(spark, data_dir):
    def get_response_key(row: dict) -> tuple:
        return tuple(
            row.get(name)
            for name in (
                "zone",
                "delivery_date",
                "currency",
                "fetched_at",
                "payload_id",
            )
        )

    table_rows, payloads = (
        read_input(data_dir, name).to_pylist() for name in ("area_prices", "payloads")
    )
    latest_keys = set(
        map(
            get_response_key,
            plain_readers.get_latest_exchange_responses(table_rows, payloads),
        )
    )
    candidates = table_rows + plain_readers.read(payloads, "area_prices")
    rows = [
        row for row in candidates if get_response_key(row) in latest_keys and row["ts"]
    ]
    periods = plain_readers.merge(
        rows, [], ["zone", "delivery_date", "currency", "ts"], newest_wins=True
    )
    expected = [row for row in periods if row["price"] is not None]
    assert_same_rows(ingestion.ingest_exchange_prices(spark, data_dir), expected)


def test_empty_exchange_response_supersedes_late_arriving_older_responses(
    spark, tmp_path
):
    request = {"source": "area_prices", "series": "A", "status": 200}
    request |= {"delivery_date": DEFAULT_CONFIG.run_date, "currency": "SEK"}
    body_with_price = {
        "multiAreaEntries": [
            {"deliveryStart": "2025-11-05T10:00:00Z", "entryPerArea": {"A": 0}}
        ]
    }
    for hour, body, expected in [
        (11, body_with_price, [(0,)]),
        (13, {}, []),
        (12, body_with_price, []),
    ]:
        payload = {
            "payload_id": hour,
            "fetched_at": at(f"2025-11-04T{hour}:00"),
            "content": json.dumps(body).encode(),
        }
        input_dir = write_inputs(tmp_path / str(hour), payloads=[request | payload])
        assert (
            collect_sorted_rows(
                ingestion.ingest_exchange_prices(
                    spark, input_dir, tmp_path / "output"
                ).select("price")
            )
            == expected
        )


def test_reservoir_levels_are_parsed_once_and_reused_across_run_dates(
    spark, tmp_path, monkeypatch
):
    weeks = ["2025-11-01", "2025-11-08", "2025-11-15"]
    body = json.dumps(
        [
            {"omrType": "NO", "iso_uke": 1, "dato_Id": week, "fyllingsgrad": 0.5}
            for week in weeks
        ]
    )
    request = {
        "source": "reservoir_levels",
        "series": "X",
        "status": 200,
        "fetched_at": at("2025-11-01"),
    }
    existing_row = {
        "area": "X",
        "week_date": at(weeks[1]).date(),
        "week_number": 1,
        "fetched_at": at("2025-11-20"),
    }
    payloads = [{"payload_id": 1, "content": body.encode(), **request}]
    input_dir = write_inputs(
        tmp_path / "inputs", payloads=payloads, reservoir_levels=[existing_row]
    )
    parsed_counts = []
    monkeypatch.setattr(
        histories, "quarantine", lambda df, *_: parsed_counts.append(df.count())
    )

    def ingest_and_collect_origins(day_offset: int) -> list[tuple]:
        config = replace(
            DEFAULT_CONFIG, run_date=DEFAULT_CONFIG.run_date + timedelta(day_offset)
        )
        levels_df = ingestion.ingest_reservoirs(spark, input_dir, tmp_path, config)
        return collect_sorted_rows(levels_df.selectExpr("day(week_date)", "origin"))

    assert ingest_and_collect_origins(0) == [(1, "payload"), (8, "table")]
    assert ingest_and_collect_origins(10) == [
        (1, "payload"),
        (8, "payload"),
        (15, "payload"),
    ]
    assert sum(parsed_counts) == 1


def test_ingest_weather_forecasts(spark, data_dir):
    def get_issue_key(row: dict) -> tuple:
        return row["site"], row["fetched_at"], row.get("payload_id")

    table_rows = read_input(data_dir, "weather_forecasts").to_pylist()
    parsed_rows = plain_readers.read(
        read_input(data_dir, "payloads").to_pylist(), "weather_forecast"
    )
    issue_keys = sorted(
        map(
            get_issue_key,
            plain_readers.merge(
                table_rows, parsed_rows, ["site", "fetched_at"], newest_wins=True
            ),
        )
    )
    superseded_at = dict.fromkeys(issue_keys) | {
        old: new[1] for old, new in pairwise(issue_keys) if old[0] == new[0]
    }
    rows = [
        row | {"superseded_at": superseded_at[get_issue_key(row)]}
        for row in table_rows + parsed_rows
        if get_issue_key(row) in superseded_at
    ]
    expected = plain_readers.merge(
        rows, [], ["site", "fetched_at", "ts"], newest_wins=True
    )
    assert_same_rows(ingestion.ingest_weather_forecasts(spark, data_dir), expected)


def test_late_arriving_forecast_issue_is_archived_in_fetch_order(spark, tmp_path):
    def make_forecast_payload(payload_id: int, fetched_at: str, num_hours: int) -> dict:
        times = [f"2025-11-06T{hour:02}:00" for hour in range(num_hours)]
        body = {
            "hourly": {
                "time": times,
                **dict.fromkeys(WEATHER_FIELDS.values(), [payload_id] * num_hours),
            }
        }
        request = {
            "source": "weather_forecast",
            "series": "home",
            "status": 200,
            "fetched_at": at(fetched_at),
        }
        return {
            "payload_id": payload_id,
            "content": json.dumps(body).encode(),
            **request,
        }

    morning = "2025-11-04T06:00"
    noon = "2025-11-04T12:00"
    next_day = "2025-11-05T06:00"
    batches = [
        make_forecast_payload(5, morning, 3),
        make_forecast_payload(6, next_day, 2),
    ], [
        make_forecast_payload(1, morning, 1),
        make_forecast_payload(7, noon, 2),
        make_forecast_payload(0, noon, 0),
    ]
    for run_index, batch in enumerate([*batches, batches[0]]):
        input_dir = write_inputs(tmp_path / str(run_index), payloads=batch)
        archive_df = ingestion.ingest_weather_forecasts(spark, input_dir, tmp_path)
    versions = collect_sorted_rows(
        archive_df.groupBy("fetched_at", "superseded_at", "windspeed").count()
    )
    assert versions == [
        (at(morning), at(noon), 1, 1),
        (at(noon), at(next_day), 7, 2),
        (at(next_day), None, 6, 2),
    ]
    assert collect_sorted_rows(
        ForecastIssueArchive(spark, tmp_path).as_of(at(noon)).select("windspeed")
    ) == [(7,), (7,)]


def test_ingest_stored_energy(spark, data_dir):
    weeks = merged(
        data_dir, "stored_energy", "storage", ["area", "week_date"], newest_wins=False
    )
    weeks.sort(key=lambda week: (week["area"], week["week_date"]))
    for _, area_weeks in groupby(weeks, key=lambda week: week["area"]):
        for previous_week, week in pairwise(area_weeks):
            week["reservoir_sweden_change"] = difference(
                week["reservoir_sweden_gwh"], previous_week["reservoir_sweden_gwh"]
            )
    assert_same_rows(ingestion.ingest_stored_energy(spark, data_dir), weeks)


def test_ingest_reservoirs(spark, data_dir):
    levels = merged(
        data_dir,
        "reservoir_levels",
        "reservoir_levels",
        ["area", "week_date"],
        newest_wins=False,
    )
    norms = merged(
        data_dir,
        "reservoir_norms",
        "reservoir_norms",
        ["area", "week_number"],
        newest_wins=False,
    )
    for level in levels:
        medians = {
            norm["week_number"]: norm["median_fill_pct"]
            for norm in norms
            if norm["area"] == level["area"]
        }
        level["deviation"] = (
            difference(level["fill_pct"], medians.get(level["week_number"]) or 0)
            if medians
            else 0
        )
    assert_same_rows(ingestion.ingest_reservoirs(spark, data_dir), levels)


def test_ingest_outages(spark, data_dir):
    payloads = [
        payload
        for payload in read_input(data_dir, "payloads").to_pylist()
        if payload["source"] == "outages"
    ]
    events = {
        (row["area"], row["start_date"], row["end_date"])
        for row in plain_readers.read(payloads, "outages")
    }
    start_date = DEFAULT_CONFIG.history_start
    end_date = DEFAULT_CONFIG.outage_end
    days = [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]
    expected = [
        {
            "area": area,
            "date": day,
            "nuclear_outage_se3": sum(
                a == area and s <= day <= e for a, s, e in events
            ),
        }
        for area in {payload["series"] for payload in payloads}
        for day in days
    ]
    assert_same_rows(ingestion.ingest_outages(spark, data_dir), expected)


def test_outage_payloads_are_parsed_once_and_counted_only_while_in_the_input(
    spark, tmp_path, monkeypatch
):
    def make_payload_table(payload_id: int, start: str, end: str):
        dates = {"start_DateAndOrTime.date": start, "end_DateAndOrTime.date": end}
        fields = "".join(
            f"<{tag}>{value}</{tag}>" for tag, value in {"mRID": 1, **dates}.items()
        )
        request = {
            "source": "outages",
            "series": "A",
            "status": 200,
            "fetched_at": at("2025-11-01"),
        }
        content = f"<Doc><TimeSeries>{fields}</TimeSeries></Doc>".encode()
        return make_arrow_table(
            "payloads", [{"payload_id": payload_id, "content": content, **request}]
        )

    def ingest_and_collect_counts(dir_name: str, config=DEFAULT_CONFIG) -> list[tuple]:
        counts_df = ingestion.ingest_outages(
            spark, str(tmp_path / dir_name), tmp_path / "output", config
        )
        return collect_sorted_rows(
            counts_df.where("nuclear_outage_se3 > 0").selectExpr(
                "day(date)", "nuclear_outage_se3"
            )
        )

    parsed_ids = []
    monkeypatch.setattr(
        notices,
        "quarantine",
        lambda df, *_: parsed_ids.append(collect_sorted_rows(df.select("payload_id"))),
    )
    first = make_payload_table(1, "2025-11-13", "2025-11-16")
    second = make_payload_table(2, "2025-11-14", "2025-11-15")
    append_parquet_file(tmp_path / "both/payloads.parquet", first)
    assert ingest_and_collect_counts("both") == [(13, 1), (14, 1)]
    append_parquet_file(tmp_path / "both/payloads.parquet", second)
    next_week_config = replace(
        DEFAULT_CONFIG, run_date=DEFAULT_CONFIG.run_date + timedelta(7)
    )
    assert ingest_and_collect_counts("both", next_week_config) == [
        (13, 1),
        (14, 2),
        (15, 2),
        (16, 1),
    ]
    assert parsed_ids == [[(1,)], [(2,)]]
    append_parquet_file(tmp_path / "one/payloads.parquet", second)
    assert ingest_and_collect_counts("one") == [(14, 1)]


def test_malformed_member_report_persists_across_reruns(spark, odd_dir, tmp_path):
    for _ in range(2):
        ingestion.ingest_outages(spark, odd_dir, tmp_path)
        report_df = Table(spark, tmp_path / "reports/malformed_outage_members").read()
        assert [member_no for _, _, member_no in collect_sorted_rows(report_df)] == [
            2,
            1,
            4,
        ]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_ingestion_is_idempotent_and_independent_of_batch_order(spark, tmp_path, order):
    fetched_at = at("2025-11-01")

    def make_gas_payload(payload_id: int, *lines: str) -> dict:
        content = "\n".join(["Date,Close", *lines]).encode()
        request = {
            "source": "gas",
            "series": "G",
            "status": 200,
            "fetched_at": fetched_at,
        }
        return {"payload_id": payload_id, "content": content, **request}

    payloads = [
        make_gas_payload(1, "2025-10-01,9", "2025-10-02,8", "2025-10-02,1"),
        make_gas_payload(2, "2025-10-02,2", "2024-01-02,3"),
    ]
    table_rows = [("G", at("2025-10-01").date(), 50.0, fetched_at)]
    for run_index, payload_index in enumerate(order):
        input_dir = write_inputs(
            tmp_path / str(run_index),
            gas_quotes=table_rows,
            payloads=[payloads[payload_index]],
        )
        quotes_df = ingestion.ingest_gas_quotes(spark, input_dir, tmp_path / "output")
    assert [(row[2], row[4]) for row in collect_sorted_rows(quotes_df)] == [
        (3, "payload"),
        (50, "table"),
        (8, "payload"),
    ]
