"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15


def iter_text_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `max_bytes`, with nulls replaced by empty strings.

    Slicing keeps working memory independent of the batch size.
    """
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // max_bytes)
    )
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their start offsets, followed by the total length."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a contiguous array at the given byte offsets into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into a flat array of their integers, in input order."""
    offsets = sizes_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_range_start], running_max_end[np.roll(is_range_start, -1)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Vectorized polynomial hashing of array spans. A hash depends on the span's values, not its position."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.empty(0, np.uint64)

    def load(self, values: np.ndarray) -> SpanHasher:
        """Precompute prefix hashes for an array of unsigned integers, replacing any previously loaded array."""
        if len(values) >= len(self._powers):
            capacity = len(values) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(capacity, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=self._sums[1:])
        return self

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash of each half-open span's values and length."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return splitmix64_mix(
            hashes * np.uint64(_HASH_BASE) + (ends - starts).astype(np.uint64)
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the rolling hash of every full window of `width` values. Only the high bits are well mixed."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        hashes *= np.uint64(_HASH_BASE)
        return hashes
