"""Tests for the payload readers against brute-force references, using sample and synthetic malformed responses."""

from __future__ import annotations

import tracemalloc
import zipfile
from datetime import date
from hashlib import sha256

import pyarrow as pa
import pytest

from tests import odd_inputs
from tests.support import at, read_input, collect_sorted_rows
from voltframe.sinks.tables import Table
from voltframe.sources.members import unpack


@pytest.fixture
def landed(data_dir) -> list[dict]:
    return read_input(data_dir, "payloads").to_pylist()


def test_highly_compressible_archives_are_fully_unpacked_in_bounded_memory():
    document = f"<Doc>{' ' * (4 << 20)}</Doc>"
    small_archive = odd_inputs.make_zip_archive(
        {"1.xml": document, "2.xml": "<Doc/>"}, zipfile.ZIP_DEFLATED
    )
    files = {"1.xml": document, "pad.txt": " " * (128 << 20), "2.xml": "<Doc/>"}
    padded_archive = odd_inputs.make_zip_archive(files, zipfile.ZIP_DEFLATED)
    payload_batch = pa.record_batch(
        {"payload_id": range(61), "content": [small_archive] * 60 + [padded_archive]}
    )
    tracemalloc.start()
    member_sizes = [
        len(member.as_buffer())
        for batch in unpack(iter([payload_batch]))
        for member in batch["bytes"]
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert member_sizes == [len(document), 6] * len(payload_batch)
    assert peak_bytes < 48 << 20
