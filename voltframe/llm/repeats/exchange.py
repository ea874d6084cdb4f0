"""Shuffles fixed-width NumPy records.

One Spark row per suffix would cost several times the size of the suffix itself. Instead, each row is a packet: all the
records sent from one group (`source`) to another (`target`), as a single compressed binary value. `ShuffleRoute` keeps
packets large regardless of the number of groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from voltframe.llm.common.arrays import run_start_mask, splitmix64_mix
from voltframe.session import get_shuffle_partitions

PACKET_SCHEMA = "source long, target long, records binary"

_MIN_TARGET_RECORDS = 1 << 15
_MAX_TARGET_RECORDS = 1 << 18
# Targets are hash-partitioned, so several are needed per partition to keep partitions balanced.
_TARGETS_PER_PARTITION = 4
_MAX_FAN_OUT = 1 << 10


def choose_target_count(spark: SparkSession, n_records: float) -> int:
    """Choose a target count that bounds target size and uses all partitions, without creating near-empty targets."""
    balanced_count = min(
        _TARGETS_PER_PARTITION * get_shuffle_partitions(spark),
        n_records / _MIN_TARGET_RECORDS,
    )
    return ceil(max(balanced_count, n_records / _MAX_TARGET_RECORDS, 1))


def pack_records(
    source: int, targets: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one packet per distinct target, preserving their input order within each packet."""
    order = np.argsort(targets, kind="stable")
    targets = targets[order].astype(np.int64)
    group_starts = np.flatnonzero(run_start_mask(targets))
    chunks = np.split(
        records.take(order).view(np.uint8).reshape(-1, records.itemsize), group_starts
    )[1:]
    # Transpose into byte planes (all first bytes, then all second bytes, ...): similar bytes compress far better together.
    payloads = pa.array(
        [zstandard.compress(chunk.T.ravel(), 1) for chunk in chunks], pa.binary()
    )
    return pa.record_batch(
        {
            "source": np.full(len(group_starts), source),
            "target": targets[group_starts],
            "records": payloads,
        }
    )


def unpack_records(packets: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack packets into (sources, records), ordered by source and then by packing order."""
    packets = packets.sort_by("source")
    buffers = (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        for payload in packets["records"].to_pylist()
    )
    chunks = [buffer.reshape(kind.itemsize, -1).T for buffer in buffers]
    records = np.empty(sum(map(len, chunks)), kind)
    if chunks:
        np.concatenate(chunks, out=records.view(np.uint8).reshape(-1, kind.itemsize))
    return np.repeat(packets["source"].to_numpy(), list(map(len, chunks))), records


class ShuffleRoute:
    """Shuffles records of dtype `kind` to about `n_targets` targets, with a bounded number of packets per group.

    With one packet per source-target pair, a large corpus would degrade to one packet per record. When there are many
    targets, records therefore pass through relays, as in a butterfly network. Each hop resolves one more digit of the
    target's hash and has as many relays as there are targets, so a relay holds about as much data as a target.
    """

    def __init__(self, kind: np.dtype, n_targets: int) -> None:
        self._kind = kind
        self._targets = max(n_targets, 2)
        self._envelope = np.dtype(
            [("source", "<i8"), ("target", "<i8"), ("record", kind)]
        )
        self._hops = ceil(log(self._targets, _MAX_FAN_OUT))
        self._fan_out = ceil(self._targets ** (1 / self._hops))

    def send(
        self, source: int, targets: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a source's records into packets for the first hop."""
        if self._hops == 1:
            return pack_records(source, targets, records)
        envelopes = np.empty(len(records), self._envelope)
        envelopes["source"], envelopes["target"], envelopes["record"] = (
            source,
            targets,
            records,
        )
        return self._forward(1, source, envelopes)

    def receive(
        self,
        packets: DataFrame,
        handler: Callable[[int, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `handler(target, sources, records)` to each target, with records ordered by source, then send order."""

        def process_target(group: pa.Table) -> pa.Table:
            return handler(group["target"][0].as_py(), *self._open(group))

        for hop in range(2, self._hops + 1):
            packets = self._relay(packets, hop)
        return packets.groupBy("target").applyInArrow(process_target, schema)

    def _relay(self, packets: DataFrame, hop: int) -> DataFrame:
        def forward_group(group: pa.Table) -> pa.Table:
            _, envelopes = unpack_records(group, self._envelope)
            return pa.Table.from_batches(
                [self._forward(hop, group["target"][0].as_py(), envelopes)]
            )

        return packets.groupBy("target").applyInArrow(forward_group, PACKET_SCHEMA)

    def _forward(self, hop: int, sender: int, envelopes: np.ndarray) -> pa.RecordBatch:
        if hop == self._hops:
            return pack_records(sender, envelopes["target"], envelopes)
        n_buckets = self._fan_out**hop
        relay_in_bucket = splitmix64_mix(np.array([sender], np.uint64)) % ceil(
            self._targets / n_buckets
        )
        bucket = splitmix64_mix(envelopes["target"].astype(np.uint64)) % n_buckets
        return pack_records(sender, relay_in_bucket * n_buckets + bucket, envelopes)

    def _open(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if self._hops == 1:
            return unpack_records(packets, self._kind)
        _, envelopes = unpack_records(packets, self._envelope)
        # All records for a source-target pair follow the same path, so their order is preserved.
        order = np.argsort(envelopes["source"], kind="stable")
        return envelopes["source"].take(order), envelopes["record"].take(order)


def scatter_gather(
    packets: DataFrame,
    scatter_route: ShuffleRoute,
    result_fn: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]],
    gather_route: ShuffleRoute,
) -> DataFrame:
    """Group records by target, apply `result_fn`, and send the results back to their sources via `gather_route`.

    `result_fn(target, records)` returns the indices of the records that have a result, and one result record for each.
    """

    def send_results(target: int, sources: np.ndarray, records: np.ndarray) -> pa.Table:
        indices, results = result_fn(target, records)
        return pa.Table.from_batches(
            [gather_route.send(target, sources[indices], results)]
        )

    return scatter_route.receive(packets, send_results, PACKET_SCHEMA)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as dicts, converting one at a time because their values can be large."""
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
