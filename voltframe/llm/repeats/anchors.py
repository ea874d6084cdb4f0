"""Minimizer-based prefilter that excludes suffixes with a provably unique prefix from the suffix array.

A window is the `length` bytes at some offset. Its anchor (minimizer) is its lowest-hashing substring of about two
thirds that length. Consecutive windows with the same anchor at the same position form a phrase. Equal windows have
equal anchors and are never in the same phrase, so a phrase with a unique anchor contains only unique windows.

Hashes are used only for filtering. A collision just passes some unique suffixes to the sort, which finds them unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.arrays import (
    SpanHasher,
    flatten_bytes,
    merge_ranges,
    run_start_mask,
    splitmix64_mix,
)
from voltframe.llm.repeats.exchange import (
    PACKET_SCHEMA,
    ShuffleRoute,
    scatter_gather,
    choose_target_count,
)

_PHRASE_DTYPE = np.dtype(
    [("anchor", "<u4"), ("offset", "<u4"), ("windows", "u1"), ("shared", "?")]
)
_WINDOWS_DTYPE = np.dtype([("offset", "<u4"), ("windows", "u1")])
_MAX_PHRASE_WINDOWS = 128


def find_candidate_windows(corpus: DataFrame, length: int) -> DataFrame:
    """Return (block, start, end) offset ranges that cover every duplicated window, including first occurrences.

    `corpus` has one (block, offset, size, text) row per document, where `offset` is the text's position in its block.
    """
    span = min(length // 3 + 1, _MAX_PHRASE_WINDOWS)
    total_size, n_blocks = corpus.agg(
        F.sum("size"), F.approx_count_distinct("block")
    ).first()
    n_buckets = choose_target_count(
        corpus.sparkSession, 2 * (total_size or 0) / (span + 1)
    )
    scatter_route = ShuffleRoute(_PHRASE_DTYPE, n_buckets)
    gather_route = ShuffleRoute(_WINDOWS_DTYPE, n_blocks)

    def partition_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            blocks = batch["block"].to_numpy()
            offsets = batch["offset"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(blocks)), len(blocks)]
            ):
                anchors, phrases = _parse_phrases(
                    batch["text"][start:end], offsets[start:end], length, span, hasher
                )
                block_hash = splitmix64_mix(blocks[start : start + 1].view(np.uint64))
                phrases["shared"], is_first = _mark_duplicate_anchors(anchors)
                # One phrase per block is enough to detect a shared anchor, so spread the rest to avoid bucket skew.
                keys = np.where(
                    is_first, anchors >> 32, block_hash + (phrases["offset"] >> 14)
                )
                yield scatter_route.send(
                    blocks[start],
                    (keys % n_buckets).astype(np.min_scalar_type(n_buckets)),
                    phrases,
                )

    packets = corpus.select("block", "offset", "text").mapInArrow(
        partition_phrases, PACKET_SCHEMA
    )
    return gather_route.receive(
        scatter_gather(packets, scatter_route, _find_shared_phrases, gather_route),
        _build_window_ranges,
        "block long, start long, end long",
    )


def _parse_phrases(
    texts: pa.Array, offsets: np.ndarray, length: int, span: int, hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hashes and phrases, in order, for the documents at the given offsets of one block."""
    data, bounds = flatten_bytes(texts)
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, _PHRASE_DTYPE)
    anchor_length = length - span + 1
    anchor_positions = _find_minimizers(hasher.load(data).windows(anchor_length), span)
    window_limits = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    splits = np.zeros(len(data) + 1, bool)
    splits[: len(anchor_positions)] = run_start_mask(anchor_positions)
    splits[bounds] = splits[window_limits] = True
    splits = np.flatnonzero(splits)
    doc_indices = np.searchsorted(bounds, splits[:-1], "right") - 1
    fits_in_doc = splits[:-1] < window_limits[doc_indices]
    starts = splits[:-1][fits_in_doc]
    ends = splits[1:][fits_in_doc]
    doc_indices = doc_indices[fits_in_doc]

    anchor_positions = anchor_positions[starts].astype(np.int64)
    anchors = hasher.spans(anchor_positions, anchor_positions + anchor_length)
    phrases = np.zeros(len(starts), _PHRASE_DTYPE)
    phrases["anchor"], phrases["windows"] = anchors, ends - starts
    phrases["offset"] = starts - bounds[doc_indices] + offsets[doc_indices]
    return anchors, phrases


def _find_minimizers(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `span` hashes, comparing the upper 32 bits."""
    chunk_size = 1 << 15
    positions = np.empty(len(hashes) - span + 1, np.uint32)
    for start in range(0, len(positions), chunk_size):
        chunk = hashes[start : start + chunk_size + span - 1]
        minima = (chunk >> 32 << 32) | np.arange(
            start, start + len(chunk), dtype=np.uint64
        )
        covered = 1
        while covered < span:
            shift = min(covered, span - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        positions[start : start + chunk_size] = minima
    return positions


def _mark_duplicate_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: anchors that occur more than once, and the first occurrence of each value."""
    unique = np.unique_all(anchors)
    return unique.counts[unique.inverse_indices] > 1, unique.indices[
        unique.inverse_indices
    ] == np.arange(len(anchors))


def _find_shared_phrases(
    bucket: int, phrases: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shared_indices = np.flatnonzero(
        phrases["shared"] | _mark_duplicate_anchors(phrases["anchor"])[0]
    )
    return shared_indices, phrases.take(shared_indices)[
        list(_WINDOWS_DTYPE.names)
    ].astype(_WINDOWS_DTYPE)


def _build_window_ranges(
    block: int, buckets: np.ndarray, phrases: np.ndarray
) -> pa.Table:
    offsets = phrases["offset"].astype(np.int64)
    starts, ends = merge_ranges(offsets, offsets + phrases["windows"])
    return pa.table(
        {"block": np.full(len(starts), block), "start": starts, "end": ends}
    )
