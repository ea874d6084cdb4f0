"""Extract and parse the XML documents in a payload body, which is either a single document or a ZIP archive.

This is the only place where parsing runs outside the JVM. Each task holds one uncompressed document at a time, and no
shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from io import BytesIO
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from voltframe.sources.archives import (
    BATCH_BYTES,
    CORRUPT_ARCHIVE_ERRORS,
    ZIP_SIGNATURE,
    to_record_batches,
    is_archive_intact,
    iter_xml_members,
)
from voltframe.sources.markup import find_first_text, parse_document, make_record_reader
from voltframe.workspace import register_modules_by_value

register_modules_by_value(__name__)

# Root element that the market-data provider returns when it has no data for a request.
ACKNOWLEDGEMENT_TAG = "Acknowledgement_MarketDocument"
# The only source that delivers its documents in ZIP archives.
ARCHIVED_SOURCE = "outages"

_DOCUMENT_SCHEMA = pa.schema(
    {
        "payload_id": pa.int64(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "bytes": pa.binary(),
    }
)


def parse_bodies(
    content_expr: str, source_expr: str, schemas: Mapping[str, str]
) -> Column:
    """Parse each body once with its source's schema; see `markup.make_record_reader`. Null bodies return null.

    Returns a struct of `problem` (null, 'corrupt' or 'no_data'), the provider's `reason` for having no data, and an
    array named after the source with one record per document. A malformed archive member becomes a null record without
    affecting the others, but a single acknowledgement marks the whole payload as 'no_data'.
    """
    source_fields = (
        f"{name} array<struct<{schema}>>" for name, schema in schemas.items()
    )
    result_schema = StructType.fromDDL(
        ", ".join(["problem string", "reason string", *source_fields])
    )
    arrow_type = to_arrow_type(result_schema)

    def parse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        readers = {
            name: make_record_reader(arrow_type[name].type.value_type)
            for name in schemas
        }
        for bodies, sources in batches:
            parsed, batch_bytes = [], 0
            for body, source in zip(bodies, sources.to_pylist()):
                if batch_bytes >= BATCH_BYTES:
                    yield pa.array(parsed, arrow_type)
                    parsed, batch_bytes = [], 0
                result, uncompressed_bytes = (
                    _parse_body(body.as_py(), source, readers[source])
                    if body.is_valid
                    else (None, 0)
                )
                parsed.append(result)
                batch_bytes += uncompressed_bytes
            yield pa.array(parsed, arrow_type)

    return F.arrow_udf(parse, result_schema)(F.expr(content_expr), F.expr(source_expr))


def unpack_bodies(payloads: DataFrame) -> DataFrame:
    """Return (payload_id, member_no, member_name, bytes) for each document of the non-null bodies, even if malformed."""
    return payloads.select("payload_id", "content").mapInArrow(
        unpack, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Produce the record batches for `unpack_bodies`. Each archive is validated before any member is emitted."""

    def iter_documents(body: bytes) -> Iterator[tuple]:
        if not body.startswith(ZIP_SIGNATURE):
            yield 1, None, body
        elif is_archive_intact(BytesIO(body)):
            yield from iter_xml_members(BytesIO(body))

    bodies = (
        (payload_id.as_py(), body.as_py())
        for batch in batches
        for payload_id, body in zip(*batch.columns)
    )
    return to_record_batches(
        (
            (payload_id, *document)
            for payload_id, body in bodies
            for document in iter_documents(body)
        ),
        _DOCUMENT_SCHEMA,
    )


def _parse_body(
    body: bytes, source: str, read_record: Callable[[Element], tuple]
) -> tuple[dict, int]:
    """Return the `parse_bodies` fields for one body, and the uncompressed size in bytes of the data behind them."""
    is_archive = source == ARCHIVED_SOURCE and body.startswith(ZIP_SIGNATURE)
    records = []
    no_data_reasons = []
    uncompressed_bytes = 0
    try:
        for *_, document in (
            iter_xml_members(BytesIO(body)) if is_archive else [(body,)]
        ):
            root = parse_document(document)
            records.append(None if root is None else read_record(root))
            uncompressed_bytes += len(document)
            if root is not None and root.tag == ACKNOWLEDGEMENT_TAG:
                no_data_reasons.append(find_first_text(root, "text"))
    except CORRUPT_ARCHIVE_ERRORS:
        return {"problem": "corrupt"}, 0
    if no_data_reasons:
        return {
            "problem": "no_data",
            "reason": "unknown" if no_data_reasons[0] is None else no_data_reasons[0],
        }, 0
    return (
        {source: records}
        if is_archive or records[0] is not None
        else {"problem": "corrupt"}
    ), uncompressed_bytes
