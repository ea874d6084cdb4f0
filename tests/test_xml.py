"""Tests that equivalent well-formed XML documents parse to the same records. All documents are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.odd_inputs import make_zip_archive, document, make_period_xml
from tests.support import at, make_dataframe, collect_sorted_rows
from voltframe.sources.markup import find_first_text, parse_document
from voltframe.sources.payloads import classify_payloads

NOTICE_XML = (
    "<mRID>7</mRID><start_DateAndOrTime.date>2025-05-01</start_DateAndOrTime.date>"
    "<end_DateAndOrTime.date>2025-05-03</end_DateAndOrTime.date>"
)
SERIES_XML = {
    "prices": make_period_xml("2025-03-29T23:00Z", "PT15M", "price.amount", (2, 17.5)),
    "storage": make_period_xml("2025-03-29T23:00Z", "P1D", "quantity", (2, 7000)),
    "outages": NOTICE_XML,
}
BASE_DOCUMENTS = {
    source: document(series).replace("<mRID>", "<note>Malmö</note><mRID>", 1)
    for source, series in SERIES_XML.items()
}
EXPECTED_RECORDS = {
    "prices": (at("2025-03-29T23:15"), 17.5, None, None, None),
    "storage": (None, 7.0, None, date(2025, 3, 30), None),
    "outages": (None, None, "7", date(2025, 5, 1), date(2025, 5, 3)),
}


def encode_with_declaration(
    xml: str, declared_encoding: str, codec: str | None = None
) -> bytes:
    return f"<?xml version='1.0' encoding='{declared_encoding}'?>{xml}".encode(
        codec or declared_encoding, "xmlcharrefreplace"
    )


def encode_with_entities(xml: str) -> bytes:
    entities = (
        '<!ENTITY seven "7"><!ENTITY o "&#246;"><!ENTITY note "<note>Malm&o;</note>">'
    )
    return f"<!DOCTYPE Doc [{entities}]>{xml.replace('7', '&seven;').replace('<note>Malmö</note>', '&note;')}".encode()


def make_equivalent_variants(xml: str) -> list[bytes]:
    encodings = (
        "ISO-8859-1",
        "UTF-16",
        "UTF-32",
        "windows-1252",
        "Shift_JIS",
        "GB18030",
        "utf8",
        "IBM500",
        "US-ASCII",
    )
    return [
        *(encode_with_declaration(xml, encoding) for encoding in encodings),
        encode_with_declaration(xml, "UTF-16", "utf-16-be"),
        encode_with_declaration(xml, "UTF-32", "utf-32-le"),
        encode_with_declaration(xml, "ISO-10646-UCS-2", "utf-16-be"),
        encode_with_entities(xml),
        encode_with_entities(xml).replace(
            b'<!ENTITY seven "7">',
            b"<!ENTITY % digits \"<!ENTITY seven '7'>\">%digits;",
        ),
        f'<?xml version="1.1"?><!DOCTYPE Doc SYSTEM "never-fetched.dtd">{xml}'.encode(),
        re.sub("<(/?)", r"<\1é:", xml).replace("xmlns=", "xmlns:é=").encode(),
        re.sub(
            r"(</(?!Doc)[^>]*>)",
            r"\1</b></a>",
            re.sub("<(?!/|Doc)", '<a><b xmlns="urn:other"><', xml),
        ).encode(),
        xml.replace(
            "Malmö", "<![CDATA[Mal]]><!-- <note/> --><?aside?>m&#xF6;"
        ).encode(),
        re.sub(
            r"</(note|position|quantity|price.amount|mRID|start|resolution)>",
            r"\g<0><\1>99</\1>",
            xml,
        ).encode(),
    ]


def make_malformed_variants(xml: str) -> list[bytes]:
    entity_bomb = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(12)
    )
    return [
        xml.encode("latin-1"),
        encode_with_declaration(xml, "UTF-16")[:-1],
        encode_with_declaration(xml, "UTF-32")[:-8],
        encode_with_declaration(xml, "UTF-16", "utf-8"),
        encode_with_declaration(xml, "no-such-encoding", "utf-8"),
        encode_with_declaration(xml, "Shift_JIS") + b"\x81",
        xml.replace("Malmö", "&undeclared;").encode(),
        f'<!DOCTYPE Doc [<!ENTITY % none "">%none;]>{xml.replace("7", "&undeclared;")}'.encode(),
        re.sub("<(/?)", r"<\1é:", xml).encode(),
        f'<!DOCTYPE Doc [<!ENTITY e0 "x">{entity_bomb}]>{xml.replace("Malmö", "&e12;")}'.encode(),
    ]


def landed(spark, make_variants):
    bodies = [
        (source, body)
        for source, xml in BASE_DOCUMENTS.items()
        for body in make_variants(xml)
    ]
    rows = [
        {"payload_id": payload_id, "source": source, "status": 200, "content": body}
        for payload_id, (source, body) in enumerate(bodies)
    ]
    return make_dataframe(spark, "payloads", rows), [
        (row["payload_id"], row["source"]) for row in rows
    ]


def test_extracts_acknowledgement_reason_across_encodings(spark):
    ack_xml = "<Acknowledgement_MarketDocument><a><text>データ</text></a></Acknowledgement_MarketDocument>"
    payloads, _ = landed(
        spark,
        lambda _: [
            encode_with_declaration(ack_xml, encoding)
            for encoding in ("UTF-16", "EUC-JP", "ISO-2022-JP")
        ],
    )
    assert collect_sorted_rows(
        classify_payloads(payloads).select("verdict", "reason").distinct()
    ) == [("no_data", "データ")]


@pytest.mark.parametrize(
    "name, codec",
    [
        ("ISO-10646-UCS-2", "utf-16"),
        ("ISO-10646-UCS-2", "utf-16-be"),
        ("UCS-2", "utf-16-le"),
        ("utf16", "utf-16"),
        ("utf8", "utf-8-sig"),
        ("ISO-10646-UCS-4", "utf-32-be"),
        ("windows-874", "cp874"),
        ("Windows-31J", "cp932"),
        ("IBM00858", "cp858"),
        ("IBM01140", "cp1140"),
        ("ISO-8859-8-I", "iso8859-8"),
    ],
)
def test_resolves_encoding_aliases(name, codec):
    assert (
        parse_document(encode_with_declaration("<a>Malmö €</a>", name, codec)).text
        == "Malmö €"
    )


@pytest.mark.parametrize(
    "name, codec", [("UTF-8", "utf-16"), ("windows-1252", "utf-16"), ("UCS-2", "utf-8")]
)
@pytest.mark.parametrize("text", ["x", "xx"])
def test_returns_none_on_declared_encoding_mismatch(name, codec, text):
    assert (
        parse_document(encode_with_declaration(f"<a>{text}</a>", name, codec)) is None
    )


def test_does_not_resolve_external_entities(tmp_path):
    (tmp_path / "other").write_text("not for the provider")
    assert (
        parse_document(
            f'<!DOCTYPE a [<!ENTITY x SYSTEM "file://{tmp_path}/other">]><a>&x;</a>'.encode()
        )
        is None
    )


@pytest.mark.parametrize("depth", [0, 20_000])
def test_finds_tag_at_any_nesting_depth(depth):
    assert (
        find_first_text(
            parse_document(
                f"<a>{'<b>' * depth}<c>found</c>{'</b>' * depth}</a>".encode()
            ),
            "c",
        )
        == "found"
    )
