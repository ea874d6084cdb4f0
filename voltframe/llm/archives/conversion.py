"""Convert legacy ARC files to WARC, deduplicating payloads.

The files are streamed twice. The first pass emits one metadata row per capture, from which Spark selects the original
capture of each duplicated payload. The second pass converts each file using its list of revisits. Payloads are never
shuffled, and each task holds only one record in memory at a time.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import batched
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltframe.files import HadoopFolder
from voltframe.llm.archives.arc import (
    UNKNOWN_IP_ADDRESS,
    UNKNOWN_CONTENT_TYPE,
    MISSING_VALUE,
    ArcRecord,
    parse_arc,
)
from voltframe.llm.archives.blocks import (
    CorruptArchiveError,
    escape_url,
    compress_gzip_member,
    parse_header_fields,
    open_archive,
    split_http_response,
)
from voltframe.llm.archives.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    format_record,
    compute_warc_digest,
)
from voltframe.task_files import create_whole, create_empty_folder, list_files
from voltframe.workspace import materialize, temporary_tables

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# ARC version 2 fields with no WARC equivalent. They are preserved as extension fields.
_EXTENSION_FIELDS = ("Result-code", "Checksum", "Location", "Offset", "Filename")
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("path", "url", "date", "digest"), pa.string()),
        **dict.fromkeys(("number", "payload_bytes"), pa.int64()),
        "http_headers": pa.map_(pa.string(), pa.string()),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "arc": pa.string(),
        "warc": pa.string(),
        "n_captures": pa.int64(),
        "n_revisits": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_BATCH_SIZE = 4096
_ARC_DATE_PATTERN = re.compile(r"(\d{4})(\d\d)(\d\d)(\d\d)?(\d\d)?(\d\d)?\d*")


class _Capture(NamedTuple):
    """An ARC record and the derived metadata needed to write it as WARC."""

    record: ArcRecord
    number: int
    url: str
    date: str
    http_head: bytes
    digest: str


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 100,
    priority: Column | str = "date",
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each .arc or .arc.gz file under `arc_folder` to a .warc.gz file in the empty `warc_folder`.

    File description records become warcinfo records, HTTP captures become response records, and all other captures
    become resource records. Record IDs are derived from the file's relative path and the record's position in it, so
    repeated conversions are byte-identical.

    Among captures with identical payloads of at least `min_revisit_bytes`, the one with the lowest `priority` keeps its
    payload and the rest become revisit records that refer to it. `priority` is an expression over url, date and
    http_headers; nulls sort last, and ties are broken by file order.

    Returns (arc, warc, n_captures, n_revisits, error) for each file. A corrupt file is converted up to the point of
    corruption, which is reported in `error`. An interrupted conversion can be rerun with the same output folder.
    """
    arc_folder = HadoopFolder(spark, arc_folder).uri()
    warc_folder = create_empty_folder(
        spark, warc_folder, job=f"WARC files converted from {arc_folder}\n"
    )

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _iter_index_rows(arc_folder, path)
        )
        for chunk in batched(rows, _INDEX_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(chunk), _INDEX_SCHEMA)

    def convert_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, revisits in (
            row for batch in batches for row in zip(batch["path"], batch["revisits"])
        ):
            originals = {
                revisit["number"]: revisit["original"]
                for revisit in revisits.as_py() or ()
            }
            report = _convert_file(
                arc_folder, path.as_py(), warc_folder, originals, gzip_level
            )
            yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)

    files = list_files(spark, arc_folder, "*.{arc,arc.gz}")
    with temporary_tables(spark) as store:
        captures = files.mapInArrow(
            index_files, from_arrow_schema(_INDEX_SCHEMA)
        ).where(F.col("payload_bytes") >= min_revisit_bytes)
        captures = captures.withColumn(
            "priority", F.col(priority) if isinstance(priority, str) else priority
        )
        captures = store(captures.drop("http_headers"), "captures")
        revisits = _group_revisits_by_file(
            captures, store(_find_original_captures(captures), "originals")
        )
        tasks = files.join(revisits, "path", "left").repartition(max(files.count(), 1))
        return materialize(
            tasks.mapInArrow(convert_files, from_arrow_schema(_REPORT_SCHEMA)),
            "conversions",
        )


def _find_original_captures(captures: DataFrame) -> DataFrame:
    """Return (digest, original) for each payload that occurs more than once."""
    sort_key = F.struct(
        F.isnull("priority").alias("last"), "priority", "path", "number", "url", "date"
    )
    payloads = captures.groupBy("digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )
    return payloads.where("copies > 1").drop("copies")


def _group_revisits_by_file(captures: DataFrame, originals: DataFrame) -> DataFrame:
    """Return (path, revisits), listing each duplicate's record number and original. The list is bounded by file size."""
    joined = captures.select("digest", "path", "number").join(originals, "digest")
    duplicates = joined.where("path <> original.path OR number <> original.number")
    revisit = F.struct(
        "number", F.col("original").dropFields("last", "priority").alias("original")
    )
    return duplicates.groupBy("path").agg(F.collect_list(revisit).alias("revisits"))


def _read_captures(arc_folder: str, path: str, errors: list[str]) -> Iterator[_Capture]:
    """Yield a file's records. On corruption, append the error message to `errors` and stop."""
    try:
        with open_archive(path) as stream:
            for number, record in enumerate(parse_arc(stream)):
                url, date = escape_url(record.fields["URL"]), _to_warc_date(
                    record.fields["Archive-date"]
                )
                raw_headers, payload = split_http_response(record.block)
                yield _Capture(
                    record, number, url, date, raw_headers, compute_warc_digest(payload)
                )
    except CorruptArchiveError as error:
        errors.append(str(error))


def _make_record_id(
    arc_folder: str, digest: str, path: str, number: int, url: str, date: str
) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'arc:{path.removeprefix(arc_folder)}#{number} {date} {url} {digest}').urn}>"


def _to_warc_date(arc_date: str) -> str:
    """Convert yyyyMMddHHmmss to ISO 8601. Some crawlers omit the seconds or the time; others add fractional seconds."""
    if match := _ARC_DATE_PATTERN.fullmatch(arc_date):
        try:
            return f"{datetime(*map(int, match.groups('0'))).isoformat()}Z"
        except ValueError as error:
            raise CorruptArchiveError(
                f"{arc_date[:40]} is not a date: {error}"
            ) from error
    raise CorruptArchiveError(f"{arc_date[:40]!r} is not a date")


def _iter_index_rows(arc_folder: str, path: str) -> Iterator[dict]:
    for capture in _read_captures(arc_folder, path, errors=[]):
        if not capture.record.describes_file:
            yield {
                "path": path,
                **{
                    name: getattr(capture, name)
                    for name in ("number", "url", "date", "digest")
                },
                "payload_bytes": len(capture.record.block) - len(capture.http_head),
                "http_headers": parse_header_fields(capture.http_head),
            }


def _convert_file(
    arc_folder: str,
    path: str,
    warc_folder: str,
    originals: dict[int, dict],
    gzip_level: int,
) -> dict:
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    # Append a hash of the relative path, since files in different subfolders may have the same name.
    file_name = f"{stem}-{uuid5(NAMESPACE_URL, path.removeprefix(arc_folder)).hex[-12:]}.warc.gz"
    errors, warcinfo_id, n_captures = [], None, 0
    with create_whole(f"{warc_folder}/{file_name}") as stream:
        for capture in _read_captures(arc_folder, path, errors):
            record_id = _make_record_id(
                arc_folder,
                capture.digest,
                path,
                capture.number,
                capture.url,
                capture.date,
            )
            if capture.record.describes_file:
                record, warcinfo_id = (
                    _format_warcinfo_record(capture, record_id, file_name),
                    record_id,
                )
            else:
                if original := originals.get(capture.number):
                    original = {
                        **original,
                        "record_id": _make_record_id(
                            arc_folder, capture.digest, **original
                        ),
                    }
                record = _format_capture_record(
                    capture, record_id, warcinfo_id, original
                )
                n_captures += 1
            stream.write(compress_gzip_member(record, gzip_level))
    counts = {"n_captures": n_captures, "n_revisits": len(originals)}
    return {
        "arc": path,
        "warc": f"{warc_folder}/{file_name}",
        **counts,
        "error": errors[0] if errors else None,
    }


def _format_warcinfo_record(capture: _Capture, record_id: str, file_name: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": capture.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    lines = (
        "software: voltframe",
        "format: WARC File Format 1.1",
        f"description: converted from {capture.url}",
        f"arc-version-line: {capture.record.block.splitlines()[0].decode(errors='replace')}",
    )
    return format_record(fields, "".join(f"{line}\r\n" for line in lines).encode())


def _format_capture_record(
    capture: _Capture, record_id: str, warcinfo_id: str, original: dict | None
) -> bytes:
    placeholders = (UNKNOWN_IP_ADDRESS, UNKNOWN_CONTENT_TYPE, MISSING_VALUE)
    arc_fields = {
        name: value
        for name, value in capture.record.fields.items()
        if value not in placeholders
    }
    fields = {
        "WARC-Type": "response" if capture.http_head else "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-IP-Address": arc_fields.get("IP-address"),
        "WARC-Payload-Digest": capture.digest,
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if capture.http_head
            else arc_fields.get("Content-type", "application/octet-stream")
        ),
        **{f"ARC-{name}": arc_fields.get(name) for name in _EXTENSION_FIELDS},
    }
    if original is None:
        return format_record(fields, capture.record.block)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return format_record(fields, capture.http_head)
