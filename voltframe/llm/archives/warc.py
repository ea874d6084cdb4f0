"""Read and write WARC (ISO 28500) records: header fields, a blank line, a block of declared length, and two CRLFs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from voltframe.llm.archives.blocks import (
    CorruptArchiveError,
    parse_header_fields,
    read_nonblank_line,
    open_archive,
    read_block,
    split_http_response,
)
from voltframe.task_files import list_files

HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

# Columns that map directly to a WARC header field.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_COLUMN_TYPES = {
    "path": pa.string(),
    **dict.fromkeys(_COLUMN_TO_HEADER, pa.string()),
    "warc_headers": _HEADER_MAP_TYPE,
    "http_headers": _HEADER_MAP_TYPE,
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}
_BATCH_ROWS, _BATCH_BYTES = 2048, 8 << 20


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-256 digest of `data`, formatted for a WARC digest field."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting fields that are None and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and block, verifying hex-encoded SHA-256 digests."""
    while line := read_nonblank_line(stream):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:40]!r}")
        fields = parse_header_fields(b"".join(takewhile(bytes.strip, stream)))
        block = read_block(stream, fields.get("content-length", ""))
        expected = fields.get("warc-block-digest", "")
        actual = compute_warc_digest(block)
        if (
            expected.startswith("sha256:")
            and len(expected) == len(actual)
            and expected.lower() != actual
        ):
            raise CorruptArchiveError(
                f"the block of {fields.get('warc-record-id')} doesn't match its digest"
            )
        yield fields, block


def read_warc(
    spark: SparkSession,
    folder: str,
    columns: tuple[str, ...] = tuple(_RECORD_COLUMN_TYPES),
) -> DataFrame:
    """Read the .warc and .warc.gz files under `folder`, one row per record. A corrupt file fails the job.

    The available columns are path, record_id, record_type, date, url, refers_to, payload_digest, warc_headers,
    http_headers, payload_bytes and payload. Columns not listed in `columns` are pruned inside the read task. Revisit
    records have an empty payload; `refers_to` gives the ID of the record that contains it.
    """
    schema = pa.schema({name: _RECORD_COLUMN_TYPES[name] for name in columns})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _rows(path)
        ):
            rows.append(row)
            buffered_bytes += row["payload_bytes"]
            if len(rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return list_files(spark, folder, "*.{warc,warc.gz}").mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def _rows(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for fields, block in parse_warc(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            raw_headers, payload = (
                split_http_response(block) if is_http else (b"", block)
            )
            yield {
                "path": path,
                **{
                    column: fields.get(name)
                    for column, name in _COLUMN_TO_HEADER.items()
                },
                "warc_headers": fields,
                "http_headers": parse_header_fields(raw_headers),
                "payload_bytes": len(payload),
                "payload": payload,
            }
