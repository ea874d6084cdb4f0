"""Exact substring deduplication: removes all but the first occurrence of each long substring (Lee et al., 2022).

Documents are assigned to blocks in id order. `anchors` filters out the suffixes that cannot have a duplicate, and
`occurrences` sorts the rest with the difference-cover algorithm, where runs of adjacent equal prefixes identify the
duplicates. The bytes these cover are then removed from each block's documents. Removal is always based on exact
comparison, never on a hash match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common.arrays import (
    flatten_bytes,
    merge_ranges,
    sizes_to_offsets,
    split_bytes,
)
from voltframe.llm.common.documents import document_key
from voltframe.llm.common.steps import materialize_to_session, stored_steps
from voltframe.llm.repeats.occurrences import find_repeat_occurrences

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, length: int = 100, block_bytes: int = 2 << 20
) -> DataFrame:
    """Remove repeated substrings and return (doc_id, n_bytes, spans, kept) for every input row.

    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a `length`-byte substring of its document
    that also starts earlier in the input: in a document with a smaller id, or at a smaller offset in the same one.
    `spans` lists the maximal removed byte ranges, and `kept` holds the remaining bytes. A span boundary may split a
    character, so `kept` is binary; use `make_valid_utf8` to convert it to text.

    Null texts are treated as empty, and null ids sort last. Rows with the same id are treated as separate documents,
    ordered deterministically by their texts, so one copy of a duplicated row is retained.

    `block_bytes` does not affect the result. A task holds that much text, or one longer document, and needs about 40x
    its size in memory, or 200x if all of it is repeated. Cost scales with the amount of repeated text, so it is best
    to drop exact duplicate documents first. The call runs eagerly and leaves only its result in the shared directory.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession

    def deduplicate_block(documents: pa.Table, ranges: pa.Table) -> pa.Table:
        return _remove_block_repeats(documents, ranges, length)

    with stored_steps(spark) as materialize:
        corpus = materialize(_assign_block_offsets(docs, block_bytes), "corpus")
        duplicate_ranges = find_repeat_occurrences(
            corpus, length, materialize, block_bytes
        )
        by_block = corpus.groupBy("block").cogroup(duplicate_ranges.groupBy("block"))
        return materialize_to_session(
            by_block.applyInArrow(deduplicate_block, _RESULT_SCHEMA),
            spark,
            "without-repeats",
        )


def _assign_block_offsets(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return (block, offset, size, doc_id, text), with (block, offset) ascending in document order."""

    def assign_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            bounds = bytes_seen + flatten_bytes(batch["text"])[1]
            blocks, offsets = np.divmod(bounds[:-1], block_bytes)
            bytes_seen = bounds[-1]
            position_columns = {
                "block": first_block + blocks,
                "offset": offsets,
                "size": np.diff(bounds),
            }
            yield pa.record_batch(
                {**position_columns, "doc_id": batch["doc_id"], "text": batch["text"]}
            )

    sorted_docs = (
        docs.select(document_key().alias("key"), "text")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    texts = sorted_docs.select(
        "key.doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    return texts.mapInArrow(
        assign_offsets, "block long, offset long, size long, doc_id long, text binary"
    )


def _concat_block_text(
    documents: pa.Table,
) -> tuple[pa.Table, int, np.ndarray, np.ndarray]:
    """Return a block's sorted documents, the first one's offset, their concatenated bytes, and their boundaries."""
    documents = documents.sort_by([("offset", "ascending"), ("size", "ascending")])
    return documents, documents["offset"][0].as_py(), *flatten_bytes(documents["text"])


def _remove_block_repeats(
    documents: pa.Table, ranges: pa.Table, length: int
) -> pa.Table:
    documents, base_offset, data, doc_bounds = _concat_block_text(documents)
    starts, ends = (ranges[name].to_numpy() - base_offset for name in ("start", "end"))
    starts, ends = merge_ranges(starts, ends + length - 1)
    span_bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )

    # Each interval between adjacent split points lies within one document and is either fully removed or fully kept.
    split_points = np.union1d(span_bounds, doc_bounds)
    starts = split_points[:-1]
    sizes = np.diff(split_points)
    is_removed = np.searchsorted(span_bounds, starts, "right") % 2 == 0
    first_intervals = np.searchsorted(split_points, doc_bounds)
    span_starts = (starts - np.repeat(doc_bounds[:-1], np.diff(first_intervals)))[
        is_removed
    ]
    spans = pa.record_batch(
        {"start": span_starts, "end": span_starts + sizes[is_removed]}
    ).to_struct_array()
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": np.diff(doc_bounds),
            "spans": pa.ListArray.from_arrays(
                sizes_to_offsets(is_removed)[first_intervals], spans
            ),
            "kept": split_bytes(
                data[np.repeat(~is_removed, sizes)],
                sizes_to_offsets(sizes * ~is_removed)[first_intervals],
            ),
        }
    )
