"""Reference implementations of the payload parsers and merges, using only the standard library."""

from __future__ import annotations

import io
import json
import math
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime, timedelta
from xml.etree import ElementTree

from voltframe.config import DEFAULT_CONFIG
from voltframe.sources.json_feeds import LEVEL_FIELDS, NORM_FIELDS, WEATHER_FIELDS
from voltframe.sources.members import ACKNOWLEDGEMENT_TAG


def try_parse(parser: Callable, *args):
    """Return the parser's result, or None if the input is malformed."""
    try:
        return parser(*args)
    except (
        ValueError,
        TypeError,
        AttributeError,
        KeyError,
        ElementTree.ParseError,
        zipfile.BadZipFile,
        zlib.error,
    ):
        return None


def members(content: bytes) -> list[tuple[str | None, bytes]]:
    if not content.startswith(b"PK"):
        return [(None, content)]
    archive = zipfile.ZipFile(io.BytesIO(content))
    all_members = [
        (entry.filename, archive.read(entry)) for entry in archive.infolist()
    ]
    return [member for member in all_members if member[0].endswith(".xml")]


def classify_payload(payload: dict) -> tuple[str, str | None]:
    source = payload["source"]
    content = payload["content"]
    if payload["status"] != 200:
        return "failed", None
    if not content:
        return "empty", None
    if source == "gas":
        return (
            "ok"
            if {"Date", "Close"} <= set(_parse_csv_lines(content)[0])
            else "corrupt"
        ), None
    if source not in ("prices", "storage", "outages"):
        return ("ok" if try_parse(_parse_json_wrapped, content) else "corrupt"), None
    roots = _parse_xml_roots(payload)
    if roots is None:
        return "corrupt", None
    acknowledgements = (
        root for root in roots if root.tag.rpartition("}")[2] == ACKNOWLEDGEMENT_TAG
    )
    reasons = [root.findtext(".//{*}text", "unknown") for root in acknowledgements]
    return ("no_data", reasons[0]) if reasons else ("ok", None)


def read(payloads: Iterable[dict], *sources: str) -> list[dict]:
    """Parse the valid payloads of the given sources into rows that also carry their payload's columns."""
    valid_payloads = (
        payload
        for payload in payloads
        if payload["source"] in sources and classify_payload(payload)[0] == "ok"
    )
    return [
        {
            **payload,
            **dict.fromkeys(["zone", "site", "area", "ticker"], payload["series"]),
            "position": position,
            **row,
        }
        for payload in valid_payloads
        for position, row in enumerate(_PARSERS[payload["source"]](payload), 1)
    ]


def parse_tariffs(payloads: Iterable[dict]) -> list[dict]:
    successful_payloads = [
        payload
        for payload in payloads
        if payload["source"] == "tariff" and payload["status"] == 200
    ]
    latest_ids = {
        row["payload_id"]
        for row in merge([], successful_payloads, ["series"], newest_wins=True)
    }
    rows = []
    for payload in successful_payloads:
        state = try_parse(
            lambda body: _parse_json_wrapped(body)[0]["state"], payload["content"]
        )
        state = state if state is None or isinstance(state, str) else json.dumps(state)
        addon = _finite_or_none(try_parse(float, state))
        flags = {
            "valid": addon is not None,
            "is_current": payload["payload_id"] in latest_ids,
        }
        rows.append(
            {
                **payload,
                "zone": payload["series"],
                "state": state,
                "addon": addon,
                **flags,
            }
        )
    return rows


def get_latest_exchange_responses(
    existing_rows: list[dict], payloads: Iterable[dict]
) -> list[dict]:
    """Return one row per request from the latest stored response or payload, even if it contains no price."""
    valid_payloads = (
        payload
        for payload in payloads
        if payload["source"] == "area_prices" and classify_payload(payload)[0] == "ok"
    )
    responses = [
        row | {"zone": row["series"]}
        for row in valid_payloads
        if row["delivery_date"] and row["currency"]
    ]
    return merge(
        existing_rows,
        responses,
        ["zone", "delivery_date", "currency"],
        newest_wins=True,
    )


def merge(
    existing_rows: list[dict],
    parsed_rows: list[dict],
    keys: list[str],
    newest_wins: bool,
    tiebreak_col: str = "",
) -> list[dict]:
    """Merge existing and parsed rows, deduplicating to one row per key."""

    def sort_key(row: dict) -> tuple:
        fetch_order = row["fetched_at"].timestamp() * (-1 if newest_wins else 1)
        return (
            fetch_order,
            row.get(tiebreak_col),
            "payload_id" in row,
            row.get("payload_id"),
            row.get("position"),
        )

    rows = [
        {
            name: _finite_or_none(v) if isinstance(v, float) else v
            for name, v in row.items()
        }
        for row in existing_rows + parsed_rows
    ]
    rows_by_key: dict[tuple, dict] = {}
    for row in sorted(
        (row for row in rows if row.get(tiebreak_col, 0) is not None), key=sort_key
    ):
        rows_by_key.setdefault(tuple(row[key] for key in keys), row)
    return [
        {**row, "origin": "payload" if "payload_id" in row else "table"}
        for row in rows_by_key.values()
    ]


def _finite_or_none(value) -> float | None:
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def _parse_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text.strip())
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def _parse_strict_date(text: str) -> date:
    return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text).group())


def _parse_lenient_date(text: str) -> date:
    return date(*map(int, text.split("-")))


def _parse_json_wrapped(content: bytes) -> list:
    return [json.loads(content, parse_constant=int)]


def _parse_csv_lines(content: bytes) -> list[list[str]]:
    return [
        line.removesuffix("\r").split(",")
        for line in content.decode("utf-8-sig", "replace").split("\n")
    ]


def _parse_xml_roots(payload: dict) -> list[ElementTree.Element] | None:
    content = payload["content"]
    if payload["source"] == "outages" and content.startswith(b"PK"):
        xml_members = try_parse(members, content)
        return xml_members and [
            root
            for _, xml in xml_members
            if (root := try_parse(ElementTree.XML, xml)) is not None
        ]
    root = try_parse(ElementTree.XML, content)
    return None if root is None else [root]


def _parse_points(
    payload: dict, tag: str, step_by_resolution: dict, default_step: timedelta
) -> Iterator[tuple[datetime, float]]:
    for period in _parse_xml_roots(payload)[0].iterfind("{*}TimeSeries/{*}Period"):
        start = try_parse(_parse_timestamp, period.findtext("{*}timeInterval/{*}start"))
        step = step_by_resolution.get(period.findtext("{*}resolution"), default_step)
        for point in period.iterfind("{*}Point"):
            position = try_parse(int, point.findtext("{*}position"))
            value = _finite_or_none(try_parse(float, point.findtext("{*}" + tag)))
            if None not in (start, step, position, value):
                yield start + (position - 1) * step, value


def _parse_prices(payload: dict) -> Iterator[dict]:
    for ts, value in _parse_points(
        payload,
        "price.amount",
        {"PT15M": timedelta(minutes=15), None: None},
        timedelta(hours=1),
    ):
        yield {"ts": ts, "price_eur_mwh": value}


def _parse_storage(payload: dict) -> Iterator[dict]:
    for ts, value in _parse_points(
        payload,
        "quantity",
        dict.fromkeys(["P7D", None], timedelta(days=7)),
        timedelta(days=1),
    ):
        yield {"week_date": ts.date(), "reservoir_sweden_gwh": value / 1000}


def _parse_outages(payload: dict) -> Iterator[dict]:
    for notice in (
        notice
        for root in _parse_xml_roots(payload)
        for notice in root.iterfind("{*}TimeSeries")
    ):
        row = {"mrid": notice.findtext("{*}mRID")}
        for bound in ("start", "end"):
            row[f"{bound}_date"] = try_parse(
                _parse_lenient_date, notice.findtext(f"{{*}}{bound}_DateAndOrTime.date")
            )
        if None not in row.values():
            yield row


def _parse_weather(payload: dict) -> Iterator[dict]:
    fields = ["time", *WEATHER_FIELDS.values()]
    arrays = try_parse(
        lambda body: [body["hourly"][field] for field in fields],
        json.loads(payload["content"]),
    ) or [None]
    if all(
        isinstance(array, list) and len(array) == len(arrays[0]) for array in arrays
    ):
        for position, (time, *values) in enumerate(zip(*arrays), 1):
            if ts := try_parse(_parse_timestamp, time):
                yield {
                    "position": position,
                    "ts": ts,
                    **dict(zip(WEATHER_FIELDS, map(_finite_or_none, values))),
                }


def _parse_national_weeks(payload: dict, fields: dict[str, str]) -> Iterator[dict]:
    body = json.loads(payload["content"])
    for record in body if isinstance(body, list) else []:
        if (
            isinstance(record, dict)
            and record.get("omrType") == "NO"
            and type(record.get("iso_uke")) is int
        ):
            measures = {
                name: _finite_or_none(record.get(field))
                for name, field in fields.items()
            }
            week_date = try_parse(_parse_strict_date, record.get("dato_Id"))
            yield {"week_number": record["iso_uke"], "week_date": week_date, **measures}


def _parse_reservoir_levels(payload: dict) -> Iterator[dict]:
    dated_rows = (
        row for row in _parse_national_weeks(payload, LEVEL_FIELDS) if row["week_date"]
    )
    return (
        row
        for row in dated_rows
        if DEFAULT_CONFIG.history_start <= row["week_date"] <= DEFAULT_CONFIG.run_date
    )


def _parse_reservoir_norms(payload: dict) -> Iterable[dict]:
    return {
        row["week_number"]: row
        for row in reversed(list(_parse_national_weeks(payload, NORM_FIELDS)))
    }.values()


def _parse_area_prices(payload: dict) -> Iterator[dict]:
    entries = (
        try_parse(
            lambda body: list(body["multiAreaEntries"]), json.loads(payload["content"])
        )
        or []
    )
    for position, entry in enumerate(entries, 1):
        price = _finite_or_none(
            try_parse(lambda entry: entry["entryPerArea"][payload["series"]], entry)
        )
        if None not in (price, payload["delivery_date"], payload["currency"]):
            yield {
                "position": position,
                "ts": try_parse(_parse_timestamp, entry.get("deliveryStart")),
                "price": price,
            }


def _parse_gas_quotes(payload: dict) -> Iterator[dict]:
    header, *lines = _parse_csv_lines(payload["content"])
    for record in (dict(zip(header, line)) for line in lines):
        if trade_date := try_parse(_parse_strict_date, record.get("Date")):
            yield {
                "trade_date": trade_date,
                "ttf_close": _finite_or_none(try_parse(float, record.get("Close"))),
            }


_PARSERS = {
    "prices": _parse_prices,
    "storage": _parse_storage,
    "outages": _parse_outages,
    "weather": _parse_weather,
    "weather_forecast": _parse_weather,
    "reservoir_levels": _parse_reservoir_levels,
    "reservoir_norms": _parse_reservoir_norms,
    "area_prices": _parse_area_prices,
    "gas": _parse_gas_quotes,
}
