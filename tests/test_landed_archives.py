"""Tests for streaming archives from a directory in input splits. All notices and corrupt files are synthetic."""

from __future__ import annotations

import io
import tracemalloc
import zipfile
from hashlib import sha256
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from tests.odd_inputs import make_zip_archive, document
from tests.support import collect_sorted_rows
from voltframe.sources import landed_archives
from voltframe.sources.archives import is_archive_intact
from voltframe.sources.landed_archives import LandedDocumentsDataSource, StorageError

DATES_XML = "".join(
    f"<{bound}_DateAndOrTime.date>2025-5-1</{bound}_DateAndOrTime.date>"
    for bound in ("start", "end")
)
NOTICES = {f"{i}.xml": document(f"<mRID>n{i}</mRID>{DATES_XML}") for i in range(300)}


def write_file(base_dir: Path, name: str, content: bytes) -> Path:
    (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / name).write_bytes(content)
    return base_dir / name


def test_large_archive_is_fully_read_in_bounded_memory(tmp_path):
    with zipfile.ZipFile(
        write_file(tmp_path, "outages/X/years.zip", b""), "w"
    ) as writer:
        for i in range(400):
            writer.writestr(f"{i}.xml", f"<Doc>{' ' * (1 << 19)}</Doc>")

    def read_member_numbers(mode: str) -> list[int]:
        options = {
            "folder": str(tmp_path),
            "sources": "outages",
            "split_bytes": 1 << 40,
            "wanted": mode,
        }
        reader = LandedDocumentsDataSource(options).reader(None)
        (partition,) = reader.partitions()
        return [
            member_no
            for batch in reader.read(partition)
            for member_no in batch["member_no"].to_pylist()
        ]

    tracemalloc.start()
    assert (read_member_numbers("damage"), read_member_numbers("documents")) == (
        [],
        list(range(1, 401)),
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 << 20


def test_corrupt_archives_do_not_fail_tasks(tmp_path):
    rng = Random(0)
    valid_archive = make_zip_archive(dict(list(NOTICES.items())[:2]))
    for i in range(500):
        corrupt_archive = bytearray(
            valid_archive[
                : rng.choice([None, None, rng.randrange(3, len(valid_archive))])
            ]
        )
        corrupt_archive[rng.randrange(2, len(corrupt_archive))] = rng.choice(
            [0, 12, 14, 255]
        )
        write_file(tmp_path, f"outages/X/{i}.zip", corrupt_archive)
    row_counts = {}
    for mode in ("damage", "documents"):
        options = {
            "folder": str(tmp_path),
            "sources": "outages",
            "split_bytes": 100,
            "wanted": mode,
        }
        reader = LandedDocumentsDataSource(options).reader(None)
        row_counts[mode] = sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
    assert min(row_counts.values()) > 100


def test_storage_error_is_not_treated_as_archive_corruption():
    unreachable_file = Mock(
        **{"size.return_value": 1000, "read_at.side_effect": OSError("timed out")}
    )
    with pytest.raises(StorageError, match="timed out"):
        is_archive_intact(
            io.BufferedReader(landed_archives._StorageFileWrapper(unreachable_file))
        )
