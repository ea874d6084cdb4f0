"""Split a partition's documents into blocks, within which words are pre-aggregated before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from voltframe.llm.common.arrays import sizes_to_offsets, run_start_mask

# Added to each row's text size so that blocks of empty texts are still bounded.
_ROW_OVERHEAD_BYTES = 16


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield (block id, table) pairs, each holding consecutive rows with about `block_bytes` of non-null `text`.

    Block ids are unique across partitions. Block boundaries depend on the rows and their order, not on how they were
    batched. A text is never split.
    """
    base_block_id = TaskContext.get().partitionId() << 32
    for block_index, slices in groupby(
        _iter_numbered_slices(batches, block_bytes), itemgetter(0)
    ):
        yield base_block_id + block_index, pa.Table.from_batches(
            [batch for _, batch in slices]
        )


def _iter_numbered_slices(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    bytes_seen = 0
    for batch in batches:
        offsets = bytes_seen + sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        block_indices = offsets[:-1] // block_bytes
        bytes_seen = offsets[-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(block_indices)), len(batch)]
        ):
            yield int(block_indices[start]), batch[start:end]
