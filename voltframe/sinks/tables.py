"""Merge-on-read Parquet tables with atomic commits and write costs proportional to the changed data.

Each write stores its rows in a new folder, called a layer, and then adds a commit log entry listing the table's layers.
Until that entry exists, readers and reruns see the previous version. In a keyed table, each key's rows come from the
newest layer containing that key. Layers are compacted once the newer ones together are at least as large as an older
one, so the layer count grows logarithmically with table size. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltframe.files import HadoopFolder, CommitLog
from voltframe.sinks.pruning import (
    BUCKET_COLUMN,
    PAGE_ROWS,
    Scan,
    hash_bucket_expr,
    build_pruned_scan,
)
from voltframe.workspace import cached

# A DataFrame read from a table remains valid for this many subsequent commits.
_RETAINED_VERSIONS = 16
_MIN_LAYERS_TO_COMPACT = 4
# Tombstone flag: marks a key-only row that deletes older rows with the same key.
_DROPPED = "_dropped"

_Layer = dict[str, Any]


def month_partition_expr(date_col: str) -> str:
    """Build a yyyyMM partition expression for history tables, where most lookups target recent dates."""
    return f"year({date_col}) * 100 + month({date_col})"


class Table:
    """A folder of Parquet files, optionally partitioned by an integer expression of bounded cardinality.

    `sort_by` names the series column and, optionally, the time column. If a time column is given, the partition must be
    derived from it. Files are sorted accordingly, so `lookup` can skip most unrelated series; see `pruning`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.path = str(path).rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self._spark = spark
        self._partition_by = partition_by
        self._sort_by = list(sort_by)
        self._folder = HadoopFolder(spark, path)
        self._journal = CommitLog(self._folder)
        self._recently_used: deque[set[str]] = deque(maxlen=_RETAINED_VERSIONS + 1)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.current() is not None

    def partitions(self) -> list[int]:
        """Return the partitions that have been written to."""
        return sorted(
            {
                partition
                for layer in self._layers()
                for partition in layer["partitions"] or ()
            }
        )

    def partitions_of(self, rows: DataFrame) -> list[int] | None:
        """Return the partitions that `rows` belong to, or None if the table is unpartitioned."""
        return self._partition_by and sorted(
            rows.selectExpr(f"collect_set({self._partition_by})").first()[0]
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later writes don't affect the returned DataFrame."""
        return self._read(Scan(partitions))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching `keys`, scanning only the partitions and pages that may contain them."""
        scan = (
            build_pruned_scan(keys, self._partition_by, *self._sort_by)
            if self._sort_by
            else Scan(self.partitions_of(keys))
        )
        return self._read(scan).join(keys, keys.columns, "left_semi")

    def overwrite(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the table. Set `gathered` to skip the shuffle if each task's rows span few table partitions."""
        self._commit(
            schema=rows.schema.jsonValue(), layers=[self._write(rows, gathered)]
        )

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch idempotently, skipping it if it was already committed."""
        if batch_id > self._entry().get("batch_id", -1):
            self._add(rows, schema=rows.schema.jsonValue(), batch_id=batch_id)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        dropped: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Replace all stored rows that share a key with `rows`, and delete the keys in `dropped`.

        Only the changed rows are written. The key columns must determine the partition and be the same in every upsert.
        See `overwrite` for `gathered`.
        """
        schema = rows.schema.jsonValue()
        if dropped is not None:
            rows = rows.unionByName(
                dropped.selectExpr(*keys, f"true AS {_DROPPED}"),
                allowMissingColumns=True,
            )
        self._add(rows, gathered, schema=schema, keys=list(keys))

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        resolve_conflicts: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union `rows` with the stored rows that have the same keys, apply `resolve_conflicts` and upsert the result."""
        if not self.exists():
            self.overwrite(resolve_conflicts(rows))
            return
        with cached(resolve_conflicts(rows)) as updates_df:
            self.upsert(
                resolve_conflicts(
                    self.lookup(updates_df.selectExpr(*keys)).unionByName(updates_df)
                ),
                keys,
            )

    def leftovers(self) -> list[str]:
        """List data folders the table no longer references. Those from earlier runs must be removed manually."""
        folders = {f"data/{name}" for name in self._folder.children("data")}
        return sorted(
            f"{self.path}/{name}"
            for name in folders - {layer["folder"] for layer in self._layers()}
        )

    def _entry(self) -> dict[str, Any]:
        return self._journal.current() or {}

    def _layers(self) -> list[_Layer]:
        return self._entry().get("layers", [])

    def _read(self, scan: Scan) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return (
            self._resolve(self._layers(), scan)
            .where(f"{_DROPPED} IS NULL")
            .drop(_DROPPED)
        )

    def _resolve(self, layers: list[_Layer], scan: Scan = Scan()) -> DataFrame:
        """Union the layers, excluding rows whose key is superseded by a newer layer."""
        schema = StructType.fromJson(self._entry()["schema"]).add(_DROPPED, "boolean")
        keys = self._entry().get("keys")
        reader = self._spark.read.schema(
            StructType([*schema]).add(BUCKET_COLUMN, "integer")
        )
        layer_dfs = [
            reader.parquet(*paths).where(
                scan.condition if layer.get("sort_by") == self._sort_by else "true"
            )
            for layer in layers
            if (paths := self._paths(layer, scan.partitions))
        ] or [reader.parquet()]
        for i in range(len(layer_dfs) - 1 if keys else 0):
            newer_keys_df = reduce(DataFrame.union, layer_dfs[i + 1 :]).selectExpr(
                *keys
            )
            layer_dfs[i] = layer_dfs[i].join(newer_keys_df, keys, "left_anti")
        return reduce(DataFrame.unionByName, layer_dfs).select(*schema.names)

    def _paths(self, layer: _Layer, partitions: Collection[int] | None) -> list[str]:
        folder = f"{self.path}/{layer['folder']}"
        if layer["partitions"] is None:
            return [folder]
        return [
            f"{folder}/part={partition}"
            for partition in layer["partitions"]
            if partitions is None or partition in partitions
        ]

    def _write(self, rows: DataFrame, gathered: bool = False) -> _Layer:
        layer_folder = self._folder.claim("data")
        partitions = None
        partition_cols = ["part"] if self._partition_by else []
        if partition_cols:
            rows = rows.selectExpr("*", f"{self._partition_by} AS part")
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            rows = rows if gathered else rows.hint("rebalance", "part")
        if self._sort_by:
            bucketed_df = rows.selectExpr(
                "*", f"{hash_bucket_expr(self._sort_by[0])} AS {BUCKET_COLUMN}"
            )
            rows = bucketed_df.sortWithinPartitions(
                *partition_cols, BUCKET_COLUMN, *self._sort_by
            )
        rows.write.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
            partition_cols
        ).parquet(f"{self.path}/{layer_folder}")
        if partition_cols:
            partition_folders = (
                child
                for child in self._folder.children(layer_folder)
                if child.startswith("part=")
            )
            partitions = [
                int(child.removeprefix("part=")) for child in partition_folders
            ]
        return {
            "folder": layer_folder,
            "partitions": partitions,
            "sort_by": self._sort_by,
            "bytes": self._folder.size(layer_folder),
        }

    def _add(self, rows: DataFrame, gathered: bool = False, **metadata: Any) -> None:
        layers = [*self._layers(), self._write(rows, gathered)]
        self._commit(layers=layers, **metadata)
        layer_sizes = [layer["bytes"] for layer in layers]
        for start in range(len(layers) - _MIN_LAYERS_TO_COMPACT + 1):
            if layer_sizes[start] <= sum(layer_sizes[start + 1 :]):
                compacted_df = self._resolve(layers[start:]) if start else self.read()
                self._commit(layers=[*layers[:start], self._write(compacted_df)])
                return

    def _commit(self, **metadata: Any) -> None:
        self._journal.add(self._entry() | metadata)
        self._recently_used.append({layer["folder"] for layer in metadata["layers"]})
        self._folder.release_all_but(set().union(*self._recently_used))


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return the stored rows."""
    table = Table(rows.sparkSession, path)
    table.overwrite(rows)
    return table.read()
