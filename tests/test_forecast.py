"""End-to-end tests for the jobs that turn inputs into predictions."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import plain_readers
from tests.support import (
    as_pandas,
    at,
    read_input,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)
from voltframe.columns import STATISTICS
from voltframe.config import DEFAULT_CONFIG
from voltframe.features.training import training_rows
from voltframe.incremental.parsed_inputs import build_inputs_from_payloads
from voltframe.models.per_zone import ZoneModels
from voltframe.plans import exchange_sql, features_sql, prices_sql
from voltframe.sinks.tables import Table
from voltframe.sources.json_feeds import WEATHER_FIELDS
from voltframe.sources.tables import SCHEMAS, open_inputs

FEW_FOLDS_CONFIG = replace(
    DEFAULT_CONFIG.for_many_fits(), folds=3, use_later_fetches=False
)

# Published forecast columns that do not depend on model output.
DETERMINISTIC_COLUMNS_SQL = f"""
SELECT zone, date, training_rows, rate, {prices_sql.finite("addon")}
FROM ({exchange_sql.OPEN_HORIZON_DAYS})
JOIN zones USING (zone)
JOIN (SELECT zone, count(*) AS training_rows FROM ({features_sql.TRAINING_FEATURES})
      WHERE date BETWEEN DATE '2022-11-06' AND DATE '2025-11-05' GROUP BY zone) USING (zone)
LEFT JOIN (SELECT zone, rate FROM ({exchange_sql.IMPLIED_FX_RATE}) WHERE date = DATE '2025-11-05') USING (zone)
"""


def assert_plausible_predictions(
    predictions: pd.DataFrame, prefix: str, input_dir: str
) -> None:
    history = as_pandas(run_sql(input_dir, features_sql.TRAINING_FEATURES))
    for statistic in STATISTICS:
        predicted = predictions[f"{prefix}_{statistic}"]
        observed = history[f"price_{statistic}"]
        margin = (observed.max() - observed.min()) / 2
        assert predicted.between(observed.min() - margin, observed.max() + margin).all()
        np.testing.assert_array_equal(predicted, predicted.round(4))
    low, middle, high = (
        predictions[f"{prefix}_{statistic}"].mean() for statistic in STATISTICS
    )
    assert low < middle < high
    assert (predictions.groupby("zone")[f"{prefix}_avg"].nunique() > 1).mean() > 0.5


def write_reference_inputs(input_dir: str, output_dir: Path) -> str:
    """Parse the payloads in `input_dir` with the reference readers and write them as input tables."""
    payloads = read_input(input_dir, "payloads").to_pylist()

    def read_deduplicated(
        source: str, keys: list[str], newest_wins: bool
    ) -> list[dict]:
        return plain_readers.merge(
            [], plain_readers.read(payloads, source), keys, newest_wins
        )

    def read_response_rows(source: str, responses: list[dict]) -> list[dict]:
        payload_ids = {row["payload_id"] for row in responses}
        return plain_readers.read(
            [payload for payload in payloads if payload["payload_id"] in payload_ids],
            source,
        )

    addons = {
        row["zone"]: row["addon"]
        for row in plain_readers.parse_tariffs(payloads)
        if row["is_current"]
    }
    area_price_rows = read_response_rows(
        "area_prices", plain_readers.get_latest_exchange_responses([], payloads)
    )
    return write_inputs(
        output_dir,
        zones=[
            zone | {"addon": addons.get(zone["zone"])}
            for zone in read_input(input_dir, "zones").to_pylist()
        ],
        holidays=read_input(input_dir, "holidays"),
        prices=plain_readers.read(payloads, "prices"),
        weather=read_deduplicated("weather", ["site", "ts"], newest_wins=True),
        weather_forecasts=read_response_rows(
            "weather_forecast",
            read_deduplicated("weather_forecast", ["site"], newest_wins=True),
        ),
        area_prices=[
            row | {"ts": datetime.fromtimestamp(row["position"], UTC)}
            for row in area_price_rows
        ],
        outages=plain_readers.read(payloads, "outages"),
        gas_quotes=read_deduplicated("gas", ["ticker", "trade_date"], newest_wins=True),
        reservoir_levels=read_deduplicated(
            "reservoir_levels", ["area", "week_date"], newest_wins=False
        ),
        reservoir_norms=read_deduplicated(
            "reservoir_norms", ["area", "week_number"], newest_wins=False
        ),
        stored_energy=read_deduplicated(
            "storage", ["area", "week_date"], newest_wins=False
        ),
    )


def test_fetch_time_ties_are_broken_by_payload_id_and_position(spark, tmp_path):
    def make_forecast_payload(
        payload_id: int, fetched_at: str, *hourly_values: tuple[int, float]
    ) -> dict:
        arrays = dict.fromkeys(
            WEATHER_FIELDS.values(), [value for _, value in hourly_values]
        )
        body = {
            "hourly": {
                "time": [f"2025-11-06T{hour:02}:00" for hour, _ in hourly_values],
                **arrays,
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

    older = make_forecast_payload(1, "2025-11-04", (3, 9))
    empty = make_forecast_payload(2, "2025-11-06")
    tied = [
        make_forecast_payload(4, "2025-11-05", (0, 8), (2, 8)),
        make_forecast_payload(3, "2025-11-05", (0, 5), (1, 6), (0, 1)),
    ]
    raw_inputs = open_inputs(
        spark, write_inputs(tmp_path, payloads=[older, empty, *tied])
    )
    forecasts_df = build_inputs_from_payloads(
        raw_inputs, str(tmp_path), DEFAULT_CONFIG
    ).weather_forecasts
    assert collect_sorted_rows(forecasts_df.select("windspeed")) == [(5,), (6,)]


def copy_inputs_as_of(input_dir: str, cutoff: str, output_dir: Path) -> str:
    """Copy the input tables, excluding rows fetched at or after the UTC `cutoff`."""
    filters = {
        name: (
            f"fetched_at < '{cutoff}:00+00'"
            if "fetched_at" in SCHEMAS[name]
            else "true"
        )
        for name in SCHEMAS
    }
    return write_inputs(
        output_dir,
        **{
            name: run_sql(input_dir, f"FROM {name} WHERE {predicate}")
            for name, predicate in filters.items()
        },
    )
