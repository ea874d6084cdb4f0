"""Reader and writer for the ARC format, versions 1 and 2.

A record is a header line, whose last field is a length, followed by a block of that many bytes. The first record of
a file has a filedesc: URL, and its block starts with the version, which determines the fields of all header lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.archives.blocks import (
    CorruptArchiveError,
    escape_url,
    compress_gzip_member,
    read_nonblank_line,
    read_block,
)
from voltframe.task_files import create_whole, create_empty_folder

# Header fields by version, named as in the ARC specification.
FIELDS_BY_VERSION = {
    1: "URL IP-address Archive-date Content-type Archive-length".split(),
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length".split(),
}
UNKNOWN_IP_ADDRESS = "0.0.0.0"
UNKNOWN_CONTENT_TYPE = "no-type"
MISSING_VALUE = "-"

_FIELD_DEFAULTS = {
    "url": "about:blank",
    "ip": UNKNOWN_IP_ADDRESS,
    "date": "19700101000000",
    "content_type": UNKNOWN_CONTENT_TYPE,
}
_BATCH_SIZE = 256


class ArcRecord(NamedTuple):
    """A record's header fields and content block. `describes_file` marks the filedesc record that declares the version."""

    fields: dict[str, str]
    block: bytes
    describes_file: bool


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of a decompressed ARC file, or of several concatenated files.

    Records are delimited only by their declared lengths, so a block may contain arbitrary bytes. Header lines are
    split from the right because old crawlers wrote URLs containing spaces.
    """
    version = None
    while line := read_nonblank_line(stream).decode(errors="replace").rstrip(" "):
        block = read_block(stream, line.rpartition(" ")[2])
        if stream.peek(1)[:1] not in (b"", b"\r", b"\n") and not line.startswith(
            "filedesc:"
        ):
            raise CorruptArchiveError(
                f"a record is not as long as declared: {line[:200]}"
            )
        if is_filedesc := line.startswith("filedesc:") and block[:1].isdigit():
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
        if version is None:
            raise CorruptArchiveError("the file doesn't declare ARC version 1 or 2")
        values = line.rsplit(" ", len(FIELDS_BY_VERSION[version]) - 1)
        if len(values) < len(FIELDS_BY_VERSION[version]):
            raise CorruptArchiveError(
                f"not a header line of version {version}: {line[:200]}"
            )
        yield ArcRecord(
            dict(zip(FIELDS_BY_VERSION[version], values)), block, is_filedesc
        )


def write_arc(
    captures: DataFrame, folder: str, version: int = 1, file_bytes: int = 100 << 20
) -> int:
    """Write (url, ip, date, content_type, block) rows as .arc.gz files to an empty directory and return the row count.

    `date` is formatted as yyyyMMddHHmmss in UTC. Null or empty fields get the format's placeholders, and a null block
    is written as empty. Each task writes its own files of about `file_bytes` uncompressed, so no shuffle is needed.
    """
    if version not in FIELDS_BY_VERSION:
        raise ValueError("the ARC versions are 1 and 2")
    folder = create_empty_folder(captures.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _BATCH_SIZE]
            for batch in batches
            for start in range(0, len(batch), _BATCH_SIZE)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for file_index, first_row in enumerate(rows):
            file_name = (
                f"v{version}-{TaskContext.get().partitionId():08}-{file_index:06}.arc"
            )
            with create_whole(f"{folder}/{file_name}.gz") as stream:
                num_written = _write_file(
                    stream, file_name, chain([first_row], rows), version, file_bytes
                )
            yield pa.record_batch({"n_records": [num_written]})

    header_columns = (
        F.coalesce(F.nullif(name, F.lit("")), F.lit(default)).alias(name)
        for name, default in _FIELD_DEFAULTS.items()
    )
    record_counts = captures.select(
        *header_columns, F.coalesce("block", F.lit(b"")).alias("block")
    ).mapInArrow(write_partition, "n_records long")
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def _write_file(
    stream: BinaryIO,
    file_name: str,
    captures: Iterator[dict],
    version: int,
    file_bytes: int,
) -> int:
    version_block = (
        f"{version} 0 voltframe\n{' '.join(FIELDS_BY_VERSION[version])}\n".encode()
    )
    filedesc = _FIELD_DEFAULTS | {
        "url": f"filedesc://{file_name}",
        "content_type": "text/plain",
        "block": version_block,
    }
    offset = 0
    for num_written, capture in enumerate(chain([filedesc], captures)):
        record = _format_record(capture, version, file_name, offset)
        stream.write(compress_gzip_member(record, 1))
        offset += len(record)
        if num_written and offset >= file_bytes:
            break
    return num_written


def _format_record(capture: dict, version: int, file_name: str, offset: int) -> bytes:
    block = capture["block"]
    values = [escape_url(capture[name]) for name in _FIELD_DEFAULTS]
    if version == 2:
        status = (
            block[9:12].decode()
            if block.startswith(b"HTTP/") and block[9:12].isdigit()
            else MISSING_VALUE
        )
        values += [
            status,
            hashlib.md5(block, usedforsecurity=False).hexdigest(),
            MISSING_VALUE,
            str(offset),
            file_name,
        ]
    return b"%s %d\n%s\n" % (" ".join(values).encode(), len(block), block)
