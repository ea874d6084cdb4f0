"""Document fingerprints based on locally consistent parsing.

A text's UTF-8 bytes are split into short phrases, each phrase is hashed, and the hashes are parsed again, level by
level, until a single root hash remains. Phrase boundaries are chosen by deterministic coin tossing (Cole and Vishkin,
1986) and depend only on a few neighbouring symbols. Equal substrings therefore produce the same phrases and hashes
regardless of position, except near their ends (Mehlhorn, Sundar and Uhrig, 1997).

A fingerprint is the root hash followed by a one-permutation MinHash sketch of the phrase hashes. All work is per row,
so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.arrays import (
    SpanHasher,
    flatten_bytes,
    sizes_to_offsets,
    run_start_mask,
    split_bytes,
    iter_text_slices,
)

_ROOT_BYTES = 8
_BIN_BYTES = 2
# Four rounds reduce 64-bit symbols to labels below 128, 14, 8 and finally 6.
_COIN_TOSS_ROUNDS = 4
_EMPTY_BIN = np.iinfo(np.uint64).max


class _ParseLevel(NamedTuple):
    """The phrases at one parse level, concatenated across texts.

    `names` and `sizes` hold each phrase's hash and byte length. `rows` and `counts` hold each text's row index and
    phrase count.
    """

    names: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def fingerprint(text: Column, bins: int = 128, min_phrase_bytes: int = 8) -> Column:
    """Compute a text's binary fingerprint: an 8-byte root hash followed by 2 bytes per sketch bin.

    Equal texts have equal fingerprints, and null or empty texts yield all zeros. Phrases shorter than
    `min_phrase_bytes` are excluded from the sketch because unrelated texts share them; the root hash is always
    included. A task processes each text whole, using roughly 40x its size in memory.
    """

    # Avoid an iterator UDF: Spark would start a separate Python worker for each fingerprinted column in a task.
    def compute_fingerprints(batch: pa.Array) -> pa.Array:
        hasher = SpanHasher()
        sketches = [
            _compute_sketches(texts, hasher, bins, min_phrase_bytes)
            for texts in iter_text_slices(batch)
        ]
        return pa.chunked_array(sketches, pa.binary()).combine_chunks()

    return F.arrow_udf(compute_fingerprints, "binary")(text.cast("binary"))


def likeness(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints. Equal texts score 1."""
    empty_bin = F.lit(bytes(_BIN_BYTES))

    def estimate_similarity(pair: Column) -> Column:
        bin_positions = F.sequence(
            F.lit(_ROOT_BYTES + 1), F.length(pair[0]), F.lit(_BIN_BYTES)
        )

        def count_bins(predicate: Callable[[Column, Column], Column]) -> Column:
            return F.size(
                F.filter(
                    bin_positions,
                    lambda pos: predicate(
                        *(F.substring(pair[i], pos, _BIN_BYTES) for i in (0, 1))
                    ),
                )
            )

        num_matching = count_bins(lambda a, b: (a == b) & (a != empty_bin))
        num_nonempty = count_bins(lambda a, b: (a != empty_bin) | (b != empty_bin))
        return F.when(pair[0] == pair[1], 1.0).otherwise(num_matching / num_nonempty)

    # Spark does not allow Python UDFs inside a lambda, so both fingerprints are passed in as the lambda's argument.
    return F.transform(F.array(F.array(first, second)), estimate_similarity)[0]


def fingerprint_documents(
    docs: DataFrame, bins: int = 128, min_phrase_bytes: int = 8
) -> DataFrame:
    """Return (doc_id, fingerprint) for every row, including rows with null or duplicate ids. See `fingerprint`."""
    return docs.select(
        "doc_id",
        fingerprint(F.col("text"), bins, min_phrase_bytes).alias("fingerprint"),
    )


def phrase_signatures(docs: DataFrame, min_phrase_bytes: int = 64) -> DataFrame:
    """Return (doc_id, level, start, end, signature) for each phrase of at least `min_phrase_bytes` bytes.

    `start` and `end` are byte offsets. Join two corpora on `signature` to locate their shared passages. Null and empty
    texts produce no rows.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"]):
                for level_number, level in enumerate(_parse_levels(texts, hasher), 1):
                    offsets = sizes_to_offsets(level.sizes)[:-1]
                    starts = offsets - np.repeat(
                        offsets[sizes_to_offsets(level.counts)[:-1]], level.counts
                    )
                    columns = {
                        "doc_id": doc_ids.take(np.repeat(level.rows, level.counts)),
                        "level": np.full(len(starts), level_number, np.int32),
                        "start": starts,
                        "end": starts + level.sizes,
                        "signature": level.names.view(np.int64),
                    }
                    yield pa.record_batch(columns).filter(
                        level.sizes >= min_phrase_bytes
                    )
                doc_ids = doc_ids[len(texts) :]

    binary_docs = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    return binary_docs.mapInArrow(
        extract_phrases, "doc_id long, level int, start long, end long, signature long"
    )


def _parse_levels(texts: pa.Array, hasher: SpanHasher) -> Iterator[_ParseLevel]:
    """Yield the parse levels of all texts together, bottom-up. A text drops out once a single phrase covers it."""
    symbols, offsets = flatten_bytes(texts)
    rows = np.flatnonzero(np.diff(offsets))
    counts = np.diff(offsets)[rows]
    sizes = None
    while len(rows):
        text_offsets = sizes_to_offsets(counts)
        starts = _find_phrase_starts(symbols, text_offsets[:-1])
        ends = np.append(starts[1:], len(symbols))
        symbols = hasher.load(symbols).spans(starts, ends)
        sizes = ends - starts if sizes is None else np.add.reduceat(sizes, starts)
        counts = np.diff(np.searchsorted(starts, text_offsets))
        yield _ParseLevel(symbols, sizes, rows, counts)
        if (finished := counts == 1).any():
            remaining = np.repeat(~finished, counts)
            symbols = symbols[remaining]
            sizes = sizes[remaining]
            rows = rows[~finished]
            counts = counts[~finished]


def _find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the start offsets of each text and of each run of equal symbols whose label is a local maximum."""
    is_run_start = run_start_mask(symbols)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    first_run_indices = np.searchsorted(run_starts, text_starts)
    labels = symbols[run_starts]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _coin_toss_relabel(labels, first_run_indices)
    is_boundary = np.zeros(len(run_starts), bool)
    is_boundary[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # A text's last run has no right neighbour in the same text, so it cannot be a local maximum.
    is_boundary[first_run_indices - 1] = False
    is_boundary[first_run_indices] = True
    return run_starts[is_boundary]


def _coin_toss_relabel(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit in which it differs from its left neighbour.

    Distinct neighbours stay distinct, while the alphabet size shrinks to twice the labels' bit width.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & (~diff_bits + 1)
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _compute_sketches(
    texts: pa.Array, hasher: SpanHasher, bins: int, min_phrase_bytes: int
) -> pa.Array:
    min_hashes = np.full(len(texts) * bins, _EMPTY_BIN)
    result = np.zeros(len(texts), [("root", ">u8"), ("bins", ">u2", (bins,))])
    for level in _parse_levels(texts, hasher):
        rows = np.repeat(level.rows, level.counts)
        root_indices = sizes_to_offsets(level.counts)[:-1][level.counts == 1]
        result["root"][rows[root_indices]] = level.names[root_indices]
        in_sketch = level.sizes >= min_phrase_bytes
        in_sketch[root_indices] = True
        hashes = level.names[in_sketch]
        np.minimum.at(
            min_hashes,
            rows[in_sketch] * bins + ((hashes >> 16) % bins).astype(np.int64),
            hashes,
        )
    result["bins"] = np.where(
        min_hashes == _EMPTY_BIN, 0, np.maximum(min_hashes & 0xFFFF, 1)
    ).reshape(-1, bins)
    return split_bytes(result, np.arange(len(texts) + 1) * result.itemsize)
