"""Streaming extraction of ZIP archives, one member at a time. Any corruption invalidates the whole archive."""

from __future__ import annotations

import lzma
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa

from voltframe.workspace import register_modules_by_value

register_modules_by_value(__name__)

ZIP_SIGNATURE = b"PK"
WHOLE_FILE_RANGE = range(-(1 << 80), 1 << 80)
BATCH_BYTES = 8 << 20
# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 1 << 20
# Estimated per-row overhead, so that batches of tiny documents also reach the size limit.
_ROW_BYTES = 512


def is_archive_intact(file: BinaryIO, offsets: range = WHOLE_FILE_RANGE) -> bool:
    """Return whether the central directory and every entry starting within `offsets`, XML or not, are readable."""
    try:
        with ZipFile(file) as archive:
            for entry in archive.infolist():
                if entry.header_offset in offsets:
                    _verify_entry(archive, entry)
    except CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def iter_xml_members(
    file: BinaryIO, offsets: range = WHOLE_FILE_RANGE
) -> Iterator[tuple[int, str, bytes]]:
    """Yield (member number, name, content) for each XML member starting within `offsets`.

    XML members are numbered across the whole archive. Non-XML members are read and discarded, so corruption in any
    member within the range raises one of CORRUPT_ARCHIVE_ERRORS.
    """
    with ZipFile(file) as archive:
        member_no = 0
        for entry in archive.infolist():
            member_no += (is_xml := entry.filename.endswith(".xml"))
            if entry.header_offset not in offsets:
                continue
            if is_xml:
                yield member_no, entry.filename, archive.read(entry)
            else:
                _verify_entry(archive, entry)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of about BATCH_BYTES. The last field of each row must be the document content."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1]) + _ROW_BYTES
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _verify_entry(archive: ZipFile, entry: ZipInfo) -> None:
    with archive.open(entry) as file:
        while file.read(_CHUNK_BYTES):
            pass
