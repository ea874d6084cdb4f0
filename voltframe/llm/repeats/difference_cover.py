"""The difference-cover algorithm DC3 (Kärkkäinen and Sanders, 2003), distributed as by Kulla and Sanders (2007).

The text is split into blocks, one per row. Each level of the recursion

1. sorts the triples at the sampled offsets, 1 and 2 modulo 3, and assigns them lexicographic names;
2. recurses on the string of these names, two thirds as long, to rank the sampled suffixes;
3. merges the non-sampled suffixes with the sampled ones, and compares the prefixes of adjacent suffixes.

Only the first `depth` symbols of a suffix matter, and each name encodes three symbols, so the recursion ends after a
few levels for any input. Triples of up to nine bytes are used directly as their own names and need no sort.

Every sort is a global sample sort: one Spark shuffle range-partitions the records, and another returns the results to
their blocks. To handle skew, a prefix frequent enough to become a splitter is salted: its duplicates need no sorting,
so they are spread over a number of tasks proportional to their count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.steps import stored_steps
from voltframe.llm.repeats.exchange import (
    PACKET_SCHEMA,
    ShuffleRoute,
    scatter_gather,
    choose_target_count,
    iter_rows,
    pack_records,
    unpack_records,
)
from voltframe.llm.repeats.suffix_order import (
    MAX_DIRECT_DEPTH,
    RANK_BYTES,
    DirectOrder,
    MergeOrder,
    gather_symbols,
    next_sampled_offsets,
    sample_offsets,
)
from voltframe.workspace import Materializer

OFFSET_DTYPE = np.dtype("<u4")

_RANK_DTYPE = np.dtype([("offset", OFFSET_DTYPE), ("slot", ">u4"), ("place", ">u4")])
_MAX_INLINE_NAME_BYTES = 9
_SAMPLES_PER_RANGE = 32
# Caps the collected and broadcast sample at about 160 MB. Past the cap, ranges get larger; no records are dropped.
_MAX_SAMPLES = 1 << 21
_SALT_BITS = 24


class _Block(NamedTuple):
    """A block at one level: a row of bytes per symbol, the offsets of the suffixes to sort, and a rank per offset."""

    symbols: np.ndarray
    starts: np.ndarray
    ranks: np.ndarray | None = None


class _RecursionLevel(NamedTuple):
    """The text at one level. `decode` converts a row to a `_Block`; `size` estimates the number of suffixes to sort."""

    rows: DataFrame
    decode: Callable[[dict], _Block]
    width: int
    size: float
    n_blocks: int


class _Splitters(NamedTuple):
    """Sorted records with distinct prefixes, the block of each, and the number of salt buckets for its duplicates."""

    records: np.ndarray
    blocks: np.ndarray
    shares: np.ndarray


def find_duplicate_suffixes(
    blocks: DataFrame, depth: int, materialize: Materializer
) -> DataFrame:
    """Find the suffixes whose first `depth` bytes match those of an earlier suffix, in (block, offset) order.

    `blocks` has the columns block, text, starts and n_starts. `starts` is a bitmap of the offsets of the suffixes to
    compare, each of which must have `depth` bytes left in its block. Returns (block, records), where `records` holds
    the offsets of the duplicates. The result is persisted with `materialize`.
    """

    def decode(row: dict) -> _Block:
        starts = np.flatnonzero(np.unpackbits(np.frombuffer(row["starts"], np.uint8)))
        return _Block(np.frombuffer(row["text"], np.uint8)[:, None], starts)

    n_suffixes, n_blocks = blocks.agg(F.sum("n_starts"), F.count("*")).first()
    level = _RecursionLevel(
        blocks.select("block", "text", "starts"), decode, 1, n_suffixes or 0, n_blocks
    )
    return _sort_suffixes(level, depth, _select_duplicates, materialize)


def _sort_suffixes(
    level: _RecursionLevel, depth: int, result_fn: Callable, materialize: Materializer
) -> DataFrame:
    """Sort a level's suffixes by their first `depth` symbols, and materialize the results as (block, records)."""
    if depth <= MAX_DIRECT_DEPTH or not level.size:
        return materialize(
            _sample_sort(level, DirectOrder(depth, level.width), result_fn), "sorted"
        )
    n_triples = (depth - 2) // 3
    with stored_steps(level.rows.sparkSession) as materialize_temp:
        sample_ranks = _sort_suffixes(
            _build_next_level(level, n_triples, materialize_temp),
            n_triples,
            _assign_ranks,
            materialize_temp,
        )
        merged = _sample_sort(
            _with_ranks(level, sample_ranks),
            MergeOrder(depth, 3 * n_triples, level.width),
            result_fn,
        )
        return materialize(merged, "merged")


def _build_next_level(
    level: _RecursionLevel, n_triples: int, materialize: Materializer
) -> _RecursionLevel:
    """Build the reduced text: per block, the names of the triples at offsets 1, 4, 7, ... and then at 2, 5, 8, ..."""
    decode = level.decode
    rows = level.rows
    width = 3 * level.width
    names_column = f"names_{n_triples}"

    def decode_required_triples(row: dict) -> _Block:
        block = decode(row)
        is_required = _sample_mask(block)
        for _ in range(n_triples - 1):
            is_required[3:] |= is_required[:-3].copy()
        return _Block(block.symbols, np.flatnonzero(is_required))

    def decode_reduced(row: dict) -> _Block:
        block = decode(row)
        offsets = sample_offsets(len(block.symbols))
        if names_column in row:
            names = _ranks_by_offset(row[names_column], len(block.symbols)).take(
                offsets, axis=0
            )
        else:
            names = gather_symbols(block.symbols, offsets, 3)
        return _Block(names, np.flatnonzero(_sample_mask(block)[offsets]))

    if width > _MAX_INLINE_NAME_BYTES:
        names = _sample_sort(
            level._replace(decode=decode_required_triples),
            DirectOrder(3, level.width),
            _assign_ranks,
        )
        rows = _join_block_results(rows, materialize(names, "names"), names_column)
        width = RANK_BYTES
    return _RecursionLevel(
        rows, decode_reduced, width, level.size * 2 / 3, level.n_blocks
    )


def _with_ranks(level: _RecursionLevel, sample_ranks: DataFrame) -> _RecursionLevel:
    """Return the level with the next level's suffix ranks attached at the corresponding sampled offsets."""
    decode = level.decode

    def decode_with_ranks(row: dict) -> _Block:
        block = decode(row)
        size = len(block.symbols)
        return block._replace(
            ranks=_ranks_by_offset(row["ranks"], size, sample_offsets(size))
        )

    return level._replace(
        rows=_join_block_results(level.rows, sample_ranks, "ranks"),
        decode=decode_with_ranks,
    )


def _join_block_results(rows: DataFrame, results: DataFrame, column: str) -> DataFrame:
    return rows.join(
        results.withColumnRenamed("records", column).hint("merge"), "block"
    )


def _sample_mask(block: _Block) -> np.ndarray:
    """Return a mask of the sampled offsets whose ranks are needed to sort the block's suffixes."""
    mask = np.zeros(len(block.symbols), bool)
    for offsets in next_sampled_offsets(block.starts):
        mask[offsets] = True
    return mask


def _ranks_by_offset(
    rank_buffer: bytes, length: int, offsets: np.ndarray | None = None
) -> np.ndarray:
    records = np.frombuffer(rank_buffer, [("offset", OFFSET_DTYPE), ("rank", "u8")])
    ranks = np.zeros(length, np.uint64)
    ranks[records["offset"] if offsets is None else offsets[records["offset"]]] = (
        records["rank"]
    )
    return ranks.view(np.uint8).reshape(length, RANK_BYTES)


def _assign_ranks(
    target: int, records: np.ndarray, order: np.ndarray, differs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ranks that preserve order and ties. Gaps are allowed, so each range can be ranked independently."""
    ranks = np.empty(len(records), _RANK_DTYPE)
    ranks["offset"], ranks["slot"] = records["offset"], target >> _SALT_BITS
    ranks["place"][order] = np.cumsum(differs)
    return np.arange(len(records)), ranks


def _select_duplicates(
    target: int, records: np.ndarray, order: np.ndarray, differs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select all but the earliest suffix with each prefix. Salted ranges contain only duplicates of a splitter."""
    is_duplicate = np.ones(len(records), bool)
    if target % (1 << _SALT_BITS) == 0:
        is_duplicate[np.minimum.reduceat(order, np.flatnonzero(differs))] = False
    return np.flatnonzero(is_duplicate), records["offset"][is_duplicate]


def _sample_sort(
    level: _RecursionLevel, order: DirectOrder | MergeOrder, result_fn: Callable
) -> DataFrame:
    """Range-partition the suffixes, sort each range, and gather the output of `result_fn` as (block, records)."""
    decode = level.decode
    n_ranges = choose_target_count(level.rows.sparkSession, level.size)
    scatter_route = ShuffleRoute(order.kind, n_ranges)
    gather_route = ShuffleRoute(
        _RANK_DTYPE if result_fn is _assign_ranks else OFFSET_DTYPE, level.n_blocks
    )
    broadcast_splitters = level.rows.sparkSession.sparkContext.broadcast(
        tuple(_choose_splitters(level, order, n_ranges))
    )

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitters = _Splitters(*broadcast_splitters.value)
        for row in iter_rows(batches):
            records = order.records(*decode(row))
            slots = order.slots(records, splitters.records)
            yield scatter_route.send(
                row["block"], _targets(row["block"], records, slots, splitters), records
            )

    def sort_range(target: int, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return result_fn(target, records, *order.sort(records))

    def gather_block_results(
        block: int, sources: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        return pa.table({"block": [block], "records": [records.tobytes()]})

    result_packets = scatter_gather(
        level.rows.mapInArrow(partition_records, PACKET_SCHEMA),
        scatter_route,
        sort_range,
        gather_route,
    )
    return gather_route.receive(
        result_packets, gather_block_results, "block long, records binary"
    )


def _targets(
    block: int, records: np.ndarray, slots: np.ndarray, splitters: _Splitters
) -> np.ndarray:
    """Return each record's shuffle target, which combines its slot and salt.

    Records that equal a splitter and occur after it cannot be the first occurrence, so they are salted to reduce skew.
    """
    targets = slots << _SALT_BITS
    match_indices = np.flatnonzero(slots & 1)
    splitter_indices = slots[match_indices] // 2
    offsets = records["offset"][match_indices]
    is_later_in_block = (block == splitters.blocks[splitter_indices]) & (
        offsets > splitters.records["offset"][splitter_indices]
    )
    salts = (
        1
        + (match_indices + hash((block,)) % (1 << _SALT_BITS))
        % splitters.shares[splitter_indices]
    )
    targets[match_indices] += np.where(
        (block > splitters.blocks[splitter_indices]) | is_later_in_block, salts, 0
    )
    return targets


def _choose_splitters(
    level: _RecursionLevel, order: DirectOrder | MergeOrder, n_ranges: int
) -> _Splitters:
    """Choose evenly spaced prefixes from a random sample, each represented by its earliest occurrence in the sample."""
    decode = level.decode
    sample_rate = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / max(level.size, 1)

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            block = decode(row)
            rng = np.random.default_rng(row["block"])
            eligible = order.may_split(block.starts)
            count = min(rng.poisson(sample_rate * len(block.starts)), len(eligible))
            sampled_starts = np.sort(rng.choice(eligible, count, replace=False))
            yield pack_records(
                row["block"],
                np.zeros(count),
                order.records(*block._replace(starts=sampled_starts)),
            )

    blocks, sample = unpack_records(
        level.rows.mapInArrow(sample_records, PACKET_SCHEMA).toArrow(), order.kind
    )
    sort_indices, differs = order.sort(sample)
    earliest = np.minimum.reduceat(sort_indices, np.flatnonzero(differs))
    prefix_ids, salt_counts = np.unique(
        (np.cumsum(differs) - 1)[:: max(len(sample) // n_ranges, 1)], return_counts=True
    )
    return _Splitters(
        sample.take(earliest[prefix_ids]), blocks[earliest[prefix_ids]], salt_counts
    )
