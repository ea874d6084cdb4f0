"""A Python data source that streams XML documents from landed files, including archives of any size.

As in Spark's built-in file sources, files are divided into splits by size. Each archive member belongs to the split in
which it starts. A task reads the archive's central directory and then its own members one at a time, so no task loads
or extracts a whole large archive, and a task retry re-reads only one split.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from voltframe.files import HadoopFolder
from voltframe.sources.archives import (
    CORRUPT_ARCHIVE_ERRORS,
    WHOLE_FILE_RANGE,
    ZIP_SIGNATURE,
    to_record_batches,
    is_archive_intact,
    iter_xml_members,
)
from voltframe.task_files import resolve_filesystem
from voltframe.workspace import materialize, register_modules_by_value

register_modules_by_value(__name__)

SPLIT_BYTES = 32 << 20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 256 << 10
_DOCUMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "content": pa.binary(),
    }
)


def stream_documents(
    spark: SparkSession,
    folder: str,
    sources: Sequence[str],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the sources' SOURCE/SERIES/NAME files as (path, modificationTime, member_no, member_name, content) rows.

    An archive yields one row per XML member; any other file yields a single row with a null `member_name`. All splits
    are validated first, and an archive with corruption in any split is excluded entirely.
    """
    spark.dataSource.register(LandedDocumentsDataSource)
    options = {
        "folder": HadoopFolder(spark, folder).uri(),
        "sources": ",".join(sources),
        "split_bytes": split_bytes,
    }

    def scan(mode: str) -> DataFrame:
        return (
            spark.read.format(LandedDocumentsDataSource.name())
            .options(**options, wanted=mode)
            .load()
        )

    return scan("documents").join(
        materialize(scan("damage").select("path"), "damaged-archives"),
        "path",
        "left_anti",
    )


class LandedDocumentsDataSource(DataSource):
    """Reads landed files by split. The `wanted` option selects 'documents' or 'damage' (one row per corrupt split)."""

    @classmethod
    def name(cls) -> str:
        return "landed_documents"

    def schema(self) -> StructType:
        return from_arrow_schema(_DOCUMENT_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SplitReader(dict(self.options))


class StorageError(Exception):
    """A storage read failed. This does not imply a corrupt file, so the task must fail and be retried."""


class _Split(NamedTuple):
    path: str
    modified: datetime
    offsets: range


class _SplitReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._options = options

    def partitions(self) -> list[InputPartition]:
        """Plan input partitions, splitting large files and packing small ones together."""
        split_bytes = int(self._options["split_bytes"])
        sources = self._options["sources"].split(",")
        file_system, root = resolve_filesystem(self._options["folder"])
        split_groups, group_bytes = [[]], 0
        for file in sorted(
            file_system.get_file_info(FileSelector(root, recursive=True)),
            key=lambda file: file.path,
        ):
            is_hidden = any(
                segment.startswith((".", "_"))
                for segment in file.path.removeprefix(root).split("/")
            )
            if (
                is_hidden
                or not file.size
                or f"//{file.path}".split("/")[-3] not in sources
            ):
                continue
            for bounds in pairwise(
                [
                    WHOLE_FILE_RANGE.start,
                    *range(split_bytes, file.size, split_bytes),
                    WHOLE_FILE_RANGE.stop,
                ]
            ):
                if group_bytes >= split_bytes:
                    split_groups.append([])
                    group_bytes = 0
                split_groups[-1].append(_Split(file.path, file.mtime, range(*bounds)))
                group_bytes += min(file.size, split_bytes) + _OPEN_COST_BYTES
        return [InputPartition(splits) for splits in split_groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return to_record_batches(self._rows(partition.value), _DOCUMENT_SCHEMA)

    def _rows(self, splits: list[_Split]) -> Iterator[tuple]:
        file_system, _ = resolve_filesystem(self._options["folder"])
        read_split = (
            _detect_corruption
            if self._options["wanted"] == "damage"
            else _read_documents
        )
        for path, modified_at, offsets in splits:
            with file_system.open_input_file(path) as input_file:
                for row in read_split(
                    io.BufferedReader(
                        _StorageFileWrapper(input_file), _OPEN_COST_BYTES
                    ),
                    offsets,
                ):
                    yield path, modified_at, *row


def _detect_corruption(file: BinaryIO, offsets: range) -> Iterator[tuple]:
    if file.read(len(ZIP_SIGNATURE)) == ZIP_SIGNATURE and not is_archive_intact(
        file, offsets
    ):
        yield None, None, b""


def _read_documents(file: BinaryIO, offsets: range) -> Iterator[tuple]:
    if (magic_bytes := file.read(len(ZIP_SIGNATURE))) == ZIP_SIGNATURE:
        try:
            yield from iter_xml_members(file, offsets)
        except CORRUPT_ARCHIVE_ERRORS:
            return
    elif 0 in offsets:
        yield 1, None, magic_bytes + file.read()


class _StorageFileWrapper(io.RawIOBase):
    """Raises StorageError on storage failures to distinguish them from corrupt-archive errors such as invalid seeks."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        size = min(len(buffer), self._size - self._position)
        try:
            data = self._file.read_at(size, self._position) if size > 0 else b""
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
