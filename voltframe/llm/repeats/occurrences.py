"""Sorts a corpus's suffixes to find those whose prefix also occurs earlier.

Like an aggregation with a map-side combine, the difference-cover sort runs twice: within tasks, then across them.

1. Text segments are partitioned so that similar ones are co-located, and a suffix array is built for each block of
   segments. Only the earliest suffix in each run of equal prefixes is passed on. A passage with a million copies thus
   spans many blocks, but each block emits it only once.
2. The remaining suffixes are sorted globally, which finds equal prefixes that landed in different blocks.

The partitioning affects only how work is divided between the two stages. Both mark a suffix as a duplicate only if it
is adjacent to one with an equal prefix in a suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltframe.llm.common.arrays import (
    SpanHasher,
    flatten_bytes,
    merge_ranges,
    sizes_to_offsets,
    expand_ranges,
    run_start_mask,
    splitmix64_mix,
    split_bytes,
)
from voltframe.llm.common.blocks import iter_text_blocks
from voltframe.llm.common.steps import stored_steps
from voltframe.llm.repeats.anchors import find_candidate_windows
from voltframe.llm.repeats.block_sort import build_suffix_array
from voltframe.llm.repeats.difference_cover import OFFSET_DTYPE, find_duplicate_suffixes
from voltframe.workspace import Materializer

# Small read batches for the steps in which each row holds a whole block.
_BLOCK_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SEGMENT_SCHEMA = "likeness long, block long, offset long, text binary"
_COMBINED_SCHEMA = "block long, offset long, windows long, later boolean, text binary"
_DICTIONARY_SCHEMA = (
    "block long, text binary, starts binary, n_starts long, origins binary"
)
# Sorting needs more memory per byte, so each sort block is a fraction of a corpus block.
_SORTS_PER_BLOCK = 8
_MAX_SEGMENT_WINDOWS = 1 << 12


def find_repeat_occurrences(
    corpus: DataFrame, length: int, materialize: Materializer, block_bytes: int
) -> DataFrame:
    """Return (block, start, end) ranges of offsets whose next `length` bytes, within their document, occur earlier.

    `corpus` has one row (block, offset, size, text) per document, and "earlier" refers to (block, offset) order. The
    result is persisted with `materialize`.
    """

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, segments in iter_text_blocks(
            batches, max(block_bytes // _SORTS_PER_BLOCK, 1)
        ):
            yield _combine_block(segments, length)

    spark = corpus.sparkSession
    with stored_steps(spark) as materialize_temp, stored_steps(
        spark, _BLOCK_READ_SETTINGS
    ) as materialize_blocks:
        segments = materialize_temp(
            _extract_candidate_windows(
                corpus, length, _build_segments, _SEGMENT_SCHEMA, materialize_temp
            ),
            "stretches",
        )
        clustered = segments.repartitionByRange(
            "likeness", "block", "offset"
        ).sortWithinPartitions("likeness")
        combined = clustered.mapInArrow(combine_partition, _COMBINED_SCHEMA)
        combined = materialize_temp(
            combined.repartition("block").sortWithinPartitions("block", "offset"),
            "combined",
        )

        first_occurrences = combined.where("NOT later").selectExpr(
            "block", "offset", "bigint(length(text)) AS size", "text"
        )
        dictionary = materialize_blocks(
            _extract_candidate_windows(
                first_occurrences,
                length,
                _build_dictionary_block,
                _DICTIONARY_SCHEMA,
                materialize_temp,
            ),
            "dictionary",
        )
        global_duplicates = find_duplicate_suffixes(
            dictionary, length, materialize_blocks
        )
        global_duplicates = dictionary.select("block", "origins").join(
            global_duplicates.hint("merge"), "block"
        )
        global_duplicates = materialize_temp(
            global_duplicates.mapInArrow(
                _to_corpus_ranges, "block long, start long, end long"
            ),
            "across",
        )

        local_duplicates = combined.where("later").selectExpr(
            "block", "offset AS start", "offset + windows AS end"
        )
        return materialize(local_duplicates.unionByName(global_duplicates), "later")


def _extract_candidate_windows(
    texts: DataFrame,
    length: int,
    build_rows: Callable,
    schema: str,
    materialize: Materializer,
) -> DataFrame:
    """Find the windows that may have a duplicate, and apply `build_rows` to each block's text and window ranges."""

    def extract_block(rows: pa.Table, ranges: pa.Table) -> pa.Table:
        offsets = rows["offset"].to_numpy()
        sizes = rows["size"].to_numpy()
        data = bytearray((offsets + sizes).max())
        for offset, text in zip(offsets, rows["text"].to_pylist()):
            data[offset : offset + len(text)] = text
        starts = ranges["start"].to_numpy()
        ends = ranges["end"].to_numpy()
        return build_rows(
            rows["block"][0].as_py(),
            np.frombuffer(data, np.uint8),
            starts,
            ends,
            length,
        )

    windows = materialize(find_candidate_windows(texts, length), "windows")
    return (
        texts.groupBy("block")
        .cogroup(windows.groupBy("block"))
        .applyInArrow(extract_block, schema)
    )


def _build_segments(
    block: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> pa.Table:
    """Split the text covered by the window ranges into segments of bounded size.

    `likeness` is a MinHash of the segment's windows, so segments with mostly the same text tend to share it.
    """
    segment_counts = -((starts - ends) // _MAX_SEGMENT_WINDOWS)
    starts = np.repeat(starts, segment_counts) + _MAX_SEGMENT_WINDOWS * expand_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    window_counts = np.minimum(
        np.repeat(ends, segment_counts) - starts, _MAX_SEGMENT_WINDOWS
    )
    texts = _gather_byte_slices(data, starts, window_counts + length - 1)
    segment_bytes, bounds = flatten_bytes(texts)
    hashes = (
        SpanHasher()
        .load(segment_bytes)
        .windows(length)[expand_ranges(bounds[:-1], bounds[:-1] + window_counts)]
    )
    minhashes = splitmix64_mix(
        np.minimum.reduceat(hashes, sizes_to_offsets(window_counts)[:-1])
    ).view(np.int64)
    return pa.table(
        {
            "likeness": minhashes,
            "block": np.full(len(starts), block),
            "offset": starts,
            "text": texts,
        }
    )


def _combine_block(segments: pa.Table, length: int) -> pa.RecordBatch:
    """Split segments into runs of local duplicates and runs of first occurrences. Only the latter keep their text."""
    segments = segments.sort_by([("block", "ascending"), ("offset", "ascending")])
    data, bounds = flatten_bytes(segments["text"])
    start_limits = bounds[1:] - length + 1
    is_full_window = np.ones(len(data), bool)
    is_full_window[expand_ranges(start_limits, bounds[1:])] = False

    order, differs = build_suffix_array(data, length)
    is_valid_suffix = is_full_window[order]
    order = order[is_valid_suffix]
    prefix_ids = np.cumsum(differs)[is_valid_suffix]
    is_duplicate = is_full_window.copy()
    is_duplicate[
        np.minimum.reduceat(order, np.flatnonzero(run_start_mask(prefix_ids)))
    ] = False

    run_bounds = np.union1d(
        np.flatnonzero(run_start_mask(is_full_window, is_duplicate)), bounds
    )
    starts = run_bounds[:-1][is_full_window[run_bounds[:-1]]]
    window_counts = np.diff(run_bounds)[is_full_window[run_bounds[:-1]]]
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "block": segments["block"].to_numpy()[row_indices],
            "offset": segments["offset"].to_numpy()[row_indices]
            + starts
            - bounds[row_indices],
            "windows": window_counts,
            "later": is_duplicate[starts],
            "text": _gather_byte_slices(
                data,
                starts,
                np.where(is_duplicate[starts], 0, window_counts + length - 1),
            ),
        }
    )


def _gather_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return split_bytes(
        data[expand_ranges(starts, starts + sizes)], sizes_to_offsets(sizes)
    )


def _build_dictionary_block(
    block: int, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> pa.Table:
    """Concatenate the segments covered by the window ranges into one row, or return no rows if there are none.

    `origins` holds two rows of int64: each segment's start offset in the concatenated text, and in the original block.
    """
    segment_starts, segment_ends = merge_ranges(starts, ends + length - 1)
    is_start = np.zeros(len(data), bool)
    is_start[expand_ranges(starts, ends)] = True
    covered_offsets = expand_ranges(segment_starts, segment_ends)
    row = {
        "block": block,
        "text": data[covered_offsets].tobytes(),
        "starts": np.packbits(is_start[covered_offsets]).tobytes(),
        "n_starts": int((ends - starts).sum()),
        "origins": np.stack(
            [sizes_to_offsets(segment_ends - segment_starts)[:-1], segment_starts]
        ).tobytes(),
    }
    return pa.Table.from_pylist([row])[: len(starts)]


def _to_corpus_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map dictionary offsets back to ranges of window offsets in the corpus blocks."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        dictionary_starts, block_starts = np.frombuffer(
            row["origins"], np.int64
        ).reshape(2, -1)
        offsets = np.frombuffer(row["records"], OFFSET_DTYPE).astype(np.int64)
        offsets += (block_starts - dictionary_starts)[
            np.searchsorted(dictionary_starts, offsets, "right") - 1
        ]
        starts, ends = merge_ranges(offsets, offsets + 1)
        yield pa.record_batch(
            {"block": np.full(len(starts), row["block"]), "start": starts, "end": ends}
        )
