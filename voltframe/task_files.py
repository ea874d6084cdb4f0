"""Streaming file I/O between Spark tasks and a shared folder.

Spark lists the files and PyArrow opens them, so the folder must be on a file system that both support: a shared mount,
HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from voltframe.files import HadoopFolder
from voltframe.workspace import register_modules_by_value

register_modules_by_value(__name__)

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20
_JOB_MARKER_FILE = "_job"


def create_empty_folder(spark: SparkSession, path: str, job: str | None = None) -> str:
    """Create an output folder and return its full URI. Raises FileExistsError if the folder is not empty.

    A job that always writes the same files can pass an identifier as `job`. It is stored in a marker file, which lets
    the same job reuse the folder when it is rerun after an interruption.
    """
    folder = HadoopFolder(spark, path)
    if (
        job
        and folder.exists(_JOB_MARKER_FILE)
        and folder.read_text(_JOB_MARKER_FILE) == job
    ):
        return folder.uri()
    if folder.children("."):
        raise FileExistsError(f"{path} is not empty")
    folder.make(".")
    if job:
        folder.create_text(_JOB_MARKER_FILE, job)
    return folder.uri()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the `path` of each matching file, partitioned by file size. No content is read."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(folder).select("path")


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it based on its extension."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_stream(path, buffer_size=_BUFFER_BYTES)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_whole(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on completion, replacing any existing file at the target.

    A failed task leaves at most a hidden temporary file, and its retry writes to the same target paths.
    """
    file_system, path = resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.draft")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and the path within it."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(path)}"
    )
