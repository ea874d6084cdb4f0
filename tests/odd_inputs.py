"""Edge-case and malformed test inputs. All data, including the corrupt documents, is synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from tests.support import at

RUN_DATE = date(2025, 11, 5)

# Date ranges around both DST transitions; the second ends on the run date.
_DAYS = [date(2025, 3, 26) + timedelta(n) for n in range(8)] + [
    RUN_DATE - timedelta(n) for n in range(24, -1, -1)
]
_SITES = ["home", "coast", "north", "Home"]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build input tables with nulls, NaN, infinities, ties, duplicates, gaps, late revisions and unmatched join keys."""
    rng = Random(7)

    def random_value(
        low: float, high: float, edge_case_rate: float = 0.12
    ) -> float | None:
        if rng.random() < edge_case_rate:
            return rng.choice([None, nan, inf, -inf, 0.0])
        return round(rng.uniform(low, high), 2)

    def sample_timestamps(day: date, step_minutes: int) -> list[datetime]:
        return [
            at(day.isoformat()) + timedelta(minutes=n)
            for n in range(0, 1440, step_minutes)
            if rng.random() < 0.9
        ]

    def sample_fetch_times(event_time: datetime) -> list[datetime]:
        delays = rng.sample([-12, 30, 110, 119, 130, 5400], rng.randint(1, 3))
        return [event_time + timedelta(hours=delay) for delay in delays]

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 5)

    def sample_days(days: list[date]) -> list[date]:
        return [day for day in days if day == RUN_DATE or rng.random() < 0.93]

    def random_weather() -> tuple:
        return random_value(-25, 40), random_value(0, 26), random_value(0, 700)

    recent_ts = at("2025-10-27")
    weeks = [day for day in _DAYS if day.weekday() == 5]
    prices = [
        (zone, ts, 0.1 if zone == "flat" else random_value(-20, 150), fetched_at)
        for zone, step_minutes in {
            "A": 60,
            "a": 15,
            "B": 120,
            "flat": 240,
            "unlisted": 60,
            "bare": 360,
        }.items()
        for day in sample_days(_DAYS)
        for ts in sample_timestamps(day, step_minutes)
        for fetched_at in sample_fetch_times(ts) * rng.randint(1, 2)
    ]
    prices += [("offbeat", at(f"{day}T10:20"), 5.0, at(str(day))) for day in _DAYS]
    prices += [
        ("A", at("2025-11-04T05:05"), zero, at("2025-11-03")) for zero in (0.0, -0.0)
    ]
    weather = [
        (
            site,
            ts,
            *(
                (None, nan, 1.0)
                if day.day == 20 and site == "north"
                else random_weather()
            ),
            fetched_at,
        )
        for site in _SITES
        for day in sample_days(_DAYS)
        for ts in sample_timestamps(day, 120)
        for fetched_at in sample_fetch_times(ts)
        if fetched_at < at("2025-11-05T12:00")
    ]
    forecasts = [
        (site, ts, *random_weather(), at(f"{RUN_DATE - timedelta(age)}T09:00"))
        for site, ages in {
            "home": (0, 1, 9),
            "coast": (0, 2),
            "north": (6, 12),
            "Home": (20,),
        }.items()
        for age in ages
        for lead in range(8)
        for ts in sample_timestamps(RUN_DATE + timedelta(lead - age), 240)
    ]
    area_prices = [
        (
            zone,
            day,
            currency,
            ts,
            None if is_null else random_value(-20, 900),
            at(f"{day}T0{hour}:00"),
        )
        for zone in ("A", "a", "B", "flat", "unknown")
        for day in (RUN_DATE + timedelta(n) for n in (-10, -1, 0, 1))
        for currency in ("EUR", "SEK", "sek")
        for hour, is_null in ((1, False), (2, rng.random() < 0.2))
        for ts in sample_timestamps(day, 120)
    ]
    outages = [
        (
            area,
            rng.choice(["1", None]),
            rng.choice(["A53", "A54"]),
            start,
            end,
            rng.choice(sample_fetch_times(recent_ts)),
        )
        for area in ("X", "Y", "elsewhere")
        for start in (None, date(2020, 1, 1), *rng.sample(_DAYS, 5), date(2025, 11, 14))
        for end in (None, date(2099, 12, 31), *rng.sample(_DAYS, 2), date(2025, 11, 8))
    ]
    gas_quotes = [
        (ticker, day, random_value(20, 60, 0.25), fetched_at)
        for ticker in ("G", "H")
        for day in sample_days([day for day in _DAYS if day.weekday() < 5])
        for fetched_at in sample_fetch_times(at(str(day)))
    ]
    levels = [
        (
            area,
            week,
            random_value(0, 1, 0.25),
            1.0,
            2.0,
            random_value(-1, 1, 0.25),
            week.isocalendar().week,
            fetched_at,
        )
        for area in ("X", "Y", "Z")
        for week in weeks
        for fetched_at in sample_fetch_times(at(str(week)))
    ]
    norms = [
        (
            area,
            week,
            None if (area, week) == ("X", 44) else random_value(0, 1),
            0.1,
            0.9,
            fetched_at,
        )
        for area, week_numbers in {"X": (13, 42, 44), "Z": (43,)}.items()
        for week in week_numbers
        for fetched_at in sample_fetch_times(recent_ts)
    ]
    stored_energy = [
        ("X", week, random_value(1e3, 9e3, 0.25), fetched_at)
        for week in weeks
        for fetched_at in sample_fetch_times(at(str(week)))
    ]
    return {
        "zones": [
            (
                "A",
                "a",
                "B",
                "home",
                "coast",
                "coast",
                "north",
                "Home",
                "north",
                "X",
                "G",
                0.5,
            ),
            (
                "a",
                "A",
                "A",
                "coast",
                "home",
                "home",
                "home",
                "home",
                "home",
                "Y",
                "gone",
                nan,
            ),
            (
                "B",
                "unlisted",
                "B",
                "north",
                "coast",
                "home",
                "coast",
                "coast",
                "home",
                None,
                None,
                -0.25,
            ),
            (
                "flat",
                "A",
                "a",
                "Home",
                "coast",
                "home",
                "home",
                "coast",
                "coast",
                "Z",
                "H",
                None,
            ),
            (
                "bare",
                "A",
                None,
                "home",
                None,
                "coast",
                None,
                None,
                None,
                "no data",
                "G",
                1.0,
            ),
            (
                "offbeat",
                "offbeat",
                "A",
                "home",
                "nowhere",
                None,
                None,
                None,
                "nowhere",
                "X",
                "G",
                1.0,
            ),
            (
                "priceless",
                "a",
                "a",
                None,
                "home",
                None,
                None,
                None,
                None,
                "X",
                "H",
                inf,
            ),
        ],
        "prices": shuffle_with_duplicates(prices),
        "weather": shuffle_with_duplicates(weather),
        "weather_forecasts": shuffle_with_duplicates(forecasts),
        "area_prices": shuffle_with_duplicates(area_prices),
        "outages": shuffle_with_duplicates(
            [*outages, ("all void", "1", "A53", None, None, at("2025-01-01"))]
        ),
        "gas_quotes": shuffle_with_duplicates(gas_quotes),
        "reservoir_levels": shuffle_with_duplicates(levels),
        "reservoir_norms": shuffle_with_duplicates(norms),
        "stored_energy": shuffle_with_duplicates(
            [*stored_energy, ("Y", weeks[1], 400.0, at("2025-10-30"))]
        ),
        "holidays": [
            (date(2022, 5, 26), "Kristi himmelsfärd"),
            (date(2025, 10, 21), "kristi"),
            (date(2025, 10, 23), "Kristi dag"),
            (date(2025, 10, 24), "Kristi annandag"),
            (date(2026, 5, 14), "Kristi himmelsfärd"),
        ],
    }


def make_zip_archive(
    files: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as writer:
        for name, content in files.items():
            writer.writestr(name, content)
    return buffer.getvalue()


def make_period_xml(
    start: str | None, resolution: str | None, tag: str, *points: tuple
) -> str:
    """Build a Period XML element, omitting fields that are None."""
    points_xml = "".join(
        f"<Point>{_make_xml_element('position', position)}{_make_xml_element(tag, value)}</Point>"
        for position, value in points
    )
    interval_xml = f"<timeInterval>{_make_xml_element('start', start)}</timeInterval>"
    return f"<Period>{interval_xml}{_make_xml_element('resolution', resolution)}{points_xml}</Period>"


def document(*series: str) -> str:
    """Build a market document with one TimeSeries element per argument."""
    inner_xml = "".join(f"\n  <TimeSeries>{content}</TimeSeries>" for content in series)
    return f'<Doc xmlns="urn:example"><mRID>whole</mRID>{inner_xml}\n</Doc>'


def payloads() -> list[dict]:
    """Build raw responses for every source, most of them malformed."""
    states = (
        " 0.85\n",
        "-.5",
        "+2",
        "+3.",
        "1e3",
        "2.5E-1",
        0.25,
        "0,45",
        "2f",
        "1e",
        "1e999",
        "NaN",
        "",
        None,
    )
    bodies_by_source = {
        "prices": _make_time_series_bodies(
            "price.amount", ["PT15M", "PT60M", "PT30M", None]
        ),
        "storage": _make_time_series_bodies("quantity", ["P7D", "P1D", "P1M", None]),
        "outages": _make_outage_bodies(),
        "weather": _make_weather_bodies(),
        "weather_forecast": _make_weather_bodies()[:2],
        "reservoir_levels": _make_reservoir_bodies(),
        "reservoir_norms": _make_reservoir_bodies(),
        "area_prices": _make_area_price_bodies(),
        "gas": _make_gas_bodies(),
        "tariff": [json.dumps({"state": state}) for state in states],
        "Prices": ["<Doc/>", "1", '{"twice": "it\'s", "twice": 2}'],
    }
    series_by_source = {
        "prices": "A",
        "area_prices": "A",
        "tariff": "A",
        "gas": "G",
        "weather": "home",
    }
    rows = []
    for source, bodies in bodies_by_source.items():
        responses = [
            (200, content)
            for content in (*bodies, bodies[0][:-9], None, "", " \n", b"\xff\xfe{}")
        ]
        if bodies[0][:1] in ("{", "["):
            json_edge_cases = (
                bodies[0] + "x",
                bodies[0] + "]",
                "{'state': '1'}",
                "[NaN]",
                "null",
            )
            responses += [
                (200, text)
                for text in (
                    *json_edge_cases,
                    '{"note": "raw\nline break"}',
                    "1,2]",
                    '1,"a":2',
                )
            ]
        for index, (status, content) in enumerate(
            [*responses, (503, bodies[0]), (None, None), (204, "")]
        ):
            rows.append(
                {
                    "payload_id": 1000 - len(rows),
                    "source": source,
                    "series": series_by_source.get(source, "X"),
                    "delivery_date": None if index == 2 else RUN_DATE,
                    "currency": "SEK",
                    "status": status,
                    "fetched_at": at("2025-10-25T12:00") + timedelta(days=index % 2),
                    "content": (
                        content.encode() if isinstance(content, str) else content
                    ),
                }
            )
    return [
        *rows,
        {**rows[-1], "payload_id": 1, "source": "outages", "series": "never answered"},
    ]


def _make_xml_element(tag: str, value) -> str:
    return "" if value is None else f"<{tag}>{value}</{tag}>"


def _add_namespace_prefix(xml: str) -> str:
    return (
        xml.replace("<", "<p.1:")
        .replace("<p.1:/", "</p.1:")
        .replace("xmlns=", "xmlns:p.1=")
    )


def _make_acknowledgement_xml(inner_xml: str) -> str:
    return f'<Acknowledgement_MarketDocument xmlns="urn:example">{inner_xml}</Acknowledgement_MarketDocument>'


def _make_time_series_bodies(
    tag: str, resolutions: list[str | None]
) -> list[str | bytes]:
    invalid_points = [(2, None), (None, 4), (4.5, 1), (5, "n/a"), (6, "NaN"), (7, "1f")]
    points = [(1, -1.5), *invalid_points, (" 3\n", " 7e1 "), (1, 0), (0, 2)]
    periods = [
        make_period_xml("2025-10-25T23:00Z", resolution, tag, *points)
        for resolution in resolutions
    ]
    start_variants = [
        make_period_xml(start, resolutions[0], tag, (2, 9))
        for start in ("2025-03-29T23:00:30+01:00", None, "soon")
    ]
    full_doc = document(
        "".join(periods),
        "",
        *start_variants,
        make_period_xml("2025-01-01T00:00Z", resolutions[0], tag),
    )
    small_doc = document(
        make_period_xml("2025-10-25T23:00Z", resolutions[0], tag, (1, -9), (3, 500))
    )
    return [
        full_doc,
        _add_namespace_prefix(full_doc),
        f'\N{BYTE ORDER MARK}<?xml version="1.0"?>\n<!-- <Acknowledgement_MarketDocument> -->{small_doc}<!-- end -->\n',
        small_doc.replace(f"<{tag}>", f'<{tag} unit="x">'),
        small_doc + "trailing",
        small_doc + "<More/>",
        small_doc + small_doc,
        small_doc + "<<junk</Doc>",
        _add_namespace_prefix(small_doc).replace("xmlns:p.1=", "xmlns:another="),
        small_doc.replace("whole", "a & b"),
        "<Doc/>",
        make_zip_archive({"1.xml": small_doc}),
        _make_acknowledgement_xml(
            "<Reason><text> Försök &amp; vänta </text></Reason><Reason><text>second</text></Reason>"
        ),
        _add_namespace_prefix(
            _make_acknowledgement_xml("<texture>no</texture><text>outer</text>")
        ),
        _make_acknowledgement_xml(f"<TimeSeries>{periods[0]}</TimeSeries>"),
        "<Acknowledgement_MarketDocument/>",
        _make_acknowledgement_xml(
            "<!-- <text>old</text> --><Reason><text>new</text></Reason>"
        ),
    ]


def _make_outage_bodies() -> list[str | bytes]:
    def make_notice(mrid: str | None, start: str | None, end: str) -> str:
        dates_xml = _make_xml_element(
            "start_DateAndOrTime.date", start
        ) + _make_xml_element("end_DateAndOrTime.date", end)
        return _make_xml_element("mRID", mrid) + dates_xml

    valid_doc = document(
        make_notice("1", "\n 2025-5-1 ", "2025-05-03"),
        make_notice("2", "2025-05-03", "2099-12-31"),
    )
    starts = ["2025-05", "2025-02-30", None, "2025-06-09", "2025-05-02T00:00"]
    mixed_doc = document(
        make_notice(None, "2025-01-01", "2025-01-02"),
        *(make_notice("1", start, "2025-06-01") for start in starts),
    )
    ack_doc = _make_acknowledgement_xml("<Reason><text>none</text></Reason>")
    valid_zip = make_zip_archive(
        {"1.xml": valid_doc, "notes.txt": "checksummed"}, zipfile.ZIP_STORED
    )
    corrupt_zip = valid_zip.replace(b"checksummed", b"tampered!!!")
    return [
        make_zip_archive(
            {
                "b/2.xml": valid_doc[:-5],
                "1.xml": _add_namespace_prefix(valid_doc),
                "3.XML": mixed_doc,
                "4.xml": mixed_doc,
                "5.xml": "",
            }
        ),
        valid_doc,
        valid_doc[:-5],
        make_zip_archive({"1.xml": mixed_doc, "2.xml": ack_doc}),
        make_zip_archive({"1.xml": valid_doc, "2.xml": ack_doc[:-3], "3.txt": ack_doc}),
        make_zip_archive({}),
        corrupt_zip,
        b"PK",
    ]


def _make_weather_bodies() -> list[str]:
    hourly = {
        "time": [
            "2025-10-26T00:00",
            None,
            "2025-10-26T02:00",
            "noon",
            "2025-03-09T02:00",
            "2025-10-26T00:00",
        ],
        "temperature_2m": [1, 2.5, "3", 4, None, 6],
        "windspeed_100m": [1e1, 2, True, 4, {"value": 5}, 6],
        "shortwave_radiation": [0, 2, [3], 4, -0.125, 6],
    }
    variants = [{}, {"temperature_2m": [9] * 6}, {"windspeed_100m": [7] * 6}]
    variants += [{"time": []}, {"windspeed_100m": None}, {"time": 3}]
    return [
        *(
            json.dumps({"note": "it's", "hourly": hourly | variant})
            for variant in variants
        ),
        '{"error": true}',
    ]


def _make_reservoir_bodies() -> list[str]:
    base_record = {
        "omrType": "NO",
        "dato_Id": "2025-10-25",
        "iso_uke": 43,
        "fyllingsgrad": 0.5,
        "medianFyllingsGrad": None,
    }
    edge_dates = ("2022-11-05", "2025-11-05", "2025-11-06", "2025")
    overrides = [
        {"omrType": "no"},
        {"omrType": None},
        {},
        {"fyllingsgrad": 0.75, "medianFyllingsGrad": 0.4},
        *({"iso_uke": week} for week in ("7", 7.5, None, True)),
        {
            "iso_uke": 1,
            "dato_Id": "2022-11-06",
            "fyllingsgrad": "high",
            "minFyllingsgrad": 1,
        },
        *(
            {"iso_uke": 2, "dato_Id": day, "medianFyllingsGrad": 0.3}
            for day in edge_dates
        ),
    ]
    records = [base_record | override for override in overrides]
    return list(
        map(
            json.dumps,
            [[*records, "stray", None], records[::-1], records[3:], [], base_record],
        )
    )


def _make_area_price_bodies() -> list[str]:
    price_maps = [
        {"A": 0},
        {"a": 1},
        {"A": None},
        None,
        {"A": "5"},
        {"B": "x", "A": -2.5},
        7,
    ]
    full_body = json.dumps(
        {
            "currency": "EUR",
            "multiAreaEntries": [
                {},
                *({"entryPerArea": m} for m in price_maps),
                None,
                3,
            ],
        }
    )
    return [full_body, '{"multiAreaEntries": []}', full_body, "{}"]


def _make_gas_bodies() -> list[str]:
    lines = [
        "2025-10-24,1,2,3,31.5,9",
        "",
        "2025-10-25,1,2,3,,9",
        "2025-10-24,1,2,3,NaN,9",
        "2025-1-2,1,2,3,4,9",
    ]
    lines += [
        "2025-02-30,1,2,3,4,9",
        "Total,,,,99,",
        "2025-10-27,1",
        "2025-10-28,1,2,3,4",
    ]
    header = "Date,Open,High,Low,Close,Volume"
    return [
        "\n".join([header, *lines]),
        "\r\n".join([header, *lines, ""]),
        "Close,Date\r\n7.25,2025-10-25\r",
        header,
        "date,close\n2025-10-24,1",
    ]
