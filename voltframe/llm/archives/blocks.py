"""Shared I/O helpers for ARC and WARC records, which both hold a length-prefixed block that is often an HTTP response."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from voltframe.task_files import open_seekable

_MAX_LINE_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 24
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE_PATTERN = re.compile(r"\n[ \t]+")
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_FILE_BUFFER_BYTES = 1 << 20
_GZIP_WBITS = 31
# Kept small because zlib copies the unused input at the end of each member. A chunk decompresses to at most 8 MB.
_GZIP_CHUNK_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when an archive file is malformed or truncated."""


class _ChunkStream(io.RawIOBase):
    """A read-only file-like wrapper around an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file for sequential reading, decompressing it if its name ends in .gz."""
    with io.BufferedReader(open_seekable(uri), _FILE_BUFFER_BYTES) as file:
        yield (
            io.BufferedReader(_ChunkStream(_decompress_gzip_members(file)))
            if uri.endswith(".gz")
            else file
        )


def read_nonblank_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line without its line ending, or empty bytes at EOF."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line := line.rstrip(b"\r\n"):
            break
    return line


def read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly `declared_length` bytes, in chunks so that a corrupt length cannot trigger a huge allocation."""
    if not (
        declared_length.isascii()
        and declared_length.isdigit()
        and len(declared_length) < 20
    ):
        raise CorruptArchiveError(f"{declared_length[:40]!r} is not a length")
    chunks, remaining = [], int(declared_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError(
                f"the file ends {remaining} bytes before its last record does"
            )
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the trailing blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = match.end() if (match := _HEADER_END.search(block)) else len(block)
    return block[:header_end], block[header_end:]


def parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse `Name: value` lines into a dict keyed by lowercase name, joining folded lines. Duplicates keep the last value."""
    lines = _FOLDED_LINE_PATTERN.sub(
        " ", raw_headers.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")
    fields = [line.partition(":") for line in lines]
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member, so that an index can point to its offset in the compressed file."""
    return zlib.compress(record, level, _GZIP_WBITS)


def escape_url(url: str) -> str:
    """Percent-encode the spaces and control characters that would break a header line."""
    return _UNSAFE_URL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _decompress_gzip_members(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks from concatenated gzip members, skipping any zero padding around them."""
    decompressor = None
    while chunk := file.read(_GZIP_CHUNK_BYTES):
        while chunk := chunk if decompressor else chunk.lstrip(b"\0"):
            decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(f"not valid gzip: {error}") from error
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise CorruptArchiveError("the file ends inside a gzip member")
