"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
from bisect import bisect_left
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration. Method paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """List the entries of a subdirectory in sorted order, or return an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._fs.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises FileExistsError if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def stamp(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, if the file system supports it."""
        self._fs.setTimes(self._at(name), epoch_millis, -1)

    def claim(self, parent: str) -> str:
        """Reserve and return a unique path under `parent` for the caller to write to."""
        name = f"{parent}/{uuid4().hex}"
        self._claimed.add(name)
        return name

    def release_all_but(self, retained_paths: set[str]) -> None:
        """Delete the paths reserved by this instance, except `retained_paths`. Other paths are never deleted."""
        for name in self._claimed - retained_paths:
            self._fs.delete(self._at(name), True)
        self._claimed &= retained_paths

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, so readers never see a partial write."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class CommitLog:
    """An append-only log of numbered JSON entries. Appending commits a write; the latest entry is the current state."""

    def __init__(self, folder: HadoopFolder) -> None:
        self._folder = folder
        # Entry numbers are contiguous, so binary search finds the latest one quickly even in a long log.
        upper_bound = next(
            1 << power
            for power in count()
            if not folder.exists(_log_entry_path(1 << power))
        )
        num_entries = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not folder.exists(_log_entry_path(number)),
        )
        self._number = max(num_entries - 1, 0)
        self._entry: dict[str, Any] | None = None
        self.current()

    def current(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the log is empty."""
        while self._folder.exists(self._next_name()):
            self._entry = json.loads(self._folder.read_text(self._next_name()))
            self._number += 1
        return self._entry

    def add(self, entry: dict[str, Any]) -> None:
        """Append an entry. Fails if another writer has committed since the log was last read."""
        self._folder.create_text(self._next_name(), json.dumps(entry))
        self._entry = entry
        self._number += 1

    def _next_name(self) -> str:
        return _log_entry_path(self._number + 1)


def _log_entry_path(number: int) -> str:
    return f"journal/{number:012}.json"
