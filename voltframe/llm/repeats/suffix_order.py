"""Task-local suffix comparison and sorting for the difference-cover algorithm.

The sample consists of the suffixes at offsets 1 and 2 modulo 3. For any two suffixes, a common shift of at most two
symbols moves both to sampled offsets, so they are compared by the skipped symbols and then by the ranks of the sampled
suffixes there. Those ranks cover slightly less than the requested depth; the last few symbols, the tail, break the
remaining ties. Equal keys therefore mean equal prefixes of exactly that depth, with no hashing.

Symbols and ranks are big-endian byte strings, so a sort key is simply their concatenation.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np

from voltframe.llm.common.arrays import run_start_mask

RANK_BYTES = 8
# Base case of the recursion: prefixes of up to this many symbols are compared directly.
MAX_DIRECT_DEPTH = 4
_RADIX_BYTES = 5
# For each pair of residues modulo 3, the shift that moves both suffixes to sampled offsets.
_COMMON_SHIFT = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]], np.uint8)


def gather_symbols(symbols: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Return the bytes of `count` symbols from each start, one row per start. `symbols` has one row per symbol."""
    width = symbols.shape[1]
    if not len(starts):
        return np.empty((0, count * width), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(symbols.reshape(-1), count * width)[
        starts * width
    ]


def _concat_byte_keys(*parts: np.ndarray) -> np.ndarray:
    key_bytes = np.ascontiguousarray(np.hstack(parts))
    return key_bytes.view(f"S{key_bytes.shape[1]}")[:, 0]


class DirectOrder:
    """Compares prefixes that are short enough to shuffle in full: triples, and the base case of the recursion."""

    def __init__(self, depth: int, width: int) -> None:
        self._depth = depth
        self.kind = np.dtype([("offset", "<u4"), ("prefix", "u1", (depth * width,))])

    def records(
        self, symbols: np.ndarray, starts: np.ndarray, ranks: None
    ) -> np.ndarray:
        """Build a sort record for the suffix at each start."""
        records = np.empty(len(starts), self.kind)
        records["offset"], records["prefix"] = starts, gather_symbols(
            symbols, starts, self._depth
        )
        return records

    def may_split(self, starts: np.ndarray) -> np.ndarray:
        """Return the starts that are eligible as splitters."""
        return starts

    def slots(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each record's slot: 2i if it sorts between splitters i - 1 and i, 2i + 1 if it equals splitter i."""
        return _assign_splitter_slots(
            _concat_byte_keys(splitters["prefix"]), _concat_byte_keys(records["prefix"])
        )

    def sort(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort indices and a mask of the sorted positions whose prefix differs from the previous one."""
        return sort_keys(_concat_byte_keys(records["prefix"]))


class MergeOrder:
    """Compares prefixes of `depth` symbols, given ranks of the sampled suffixes by their first `rank_depth` symbols."""

    def __init__(self, depth: int, rank_depth: int, width: int) -> None:
        self._depth = depth
        self._ranked = rank_depth
        self._width = width
        self.kind = np.dtype(
            [
                ("offset", "<u4"),
                ("head", "u1", (2 * width,)),
                ("ranks", "u1", (2, RANK_BYTES)),
                ("tail", "u1", ((depth - rank_depth) * width,)),
            ]
        )

    def records(
        self, symbols: np.ndarray, starts: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Build a sort record for the suffix at each start. `ranks` has a row of bytes for each offset."""
        records = np.empty(len(starts), self.kind)
        records["offset"] = starts
        records["head"] = gather_symbols(symbols, starts, 2)
        records["ranks"] = ranks.take(
            np.column_stack(next_sampled_offsets(starts)), axis=0
        )
        records["tail"] = gather_symbols(
            symbols, starts + self._ranked, self._depth - self._ranked
        )
        return records

    def may_split(self, starts: np.ndarray) -> np.ndarray:
        """Return the starts that are eligible as splitters. Using one residue means each record needs only one key."""
        return starts[starts % 3 == 1]

    def slots(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each record's slot: 2i if it sorts between splitters i - 1 and i, 2i + 1 if it equals splitter i."""
        slots = np.empty(len(records), np.int64)
        shifts = _COMMON_SHIFT[1][records["offset"] % 3]
        for shift in (0, 1):
            indices = np.flatnonzero(shifts == shift)
            slots[indices] = _assign_splitter_slots(
                self._key(splitters, shift), self._key(records.take(indices), shift)
            )
        return slots

    def sort(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort indices and a mask of the sorted positions whose prefix differs from the previous one."""
        return merge_suffixes(
            records["offset"] % 3,
            lambda indices, shift: self._key(records.take(indices), shift),
        )

    def _key(self, records: np.ndarray, shift: int) -> np.ndarray:
        """Build sort keys for suffixes that `shift` moves to sampled offsets."""
        ranks = records["ranks"]
        if shift == 1:
            rank = np.where(
                (records["offset"] % 3 == 0)[:, None], ranks[:, 0], ranks[:, 1]
            )
        else:
            rank = ranks[:, shift // 2]
        return _concat_byte_keys(
            records["head"][:, : shift * self._width], rank, records["tail"]
        )


def merge_suffixes(
    residues: np.ndarray, key_fn: Callable[[np.ndarray, int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the sampled and non-sampled suffixes separately, merge them, and compare adjacent prefixes.

    `residues` holds each suffix's offset modulo 3. `key_fn(indices, shift)` returns sort keys for the given suffixes,
    which `shift` moves to sampled offsets. Returns the sort indices and a mask of the sorted positions whose prefix
    differs from the previous one.
    """
    sample = np.flatnonzero(residues != 0)
    nonsample = np.flatnonzero(residues == 0)
    (sample_order, sample_differs), (nonsample_order, nonsample_differs) = sort_keys(
        key_fn(sample, 0)
    ), sort_keys(key_fn(nonsample, 1))
    sample = sample.take(sample_order)
    nonsample = nonsample.take(nonsample_order)

    # Equal prefixes stay adjacent in the merge, so only the first suffix of each run needs to be compared.
    sample_run_starts = np.flatnonzero(sample_differs)
    nonsample_run_starts = np.flatnonzero(nonsample_differs)
    sample_heads = sample.take(sample_run_starts)
    nonsample_heads = nonsample.take(nonsample_run_starts)
    slots = np.zeros(len(nonsample_run_starts), np.int64)
    for residue in (1, 2):
        residue_heads = sample_heads.compress(residues.take(sample_heads) == residue)
        combined_keys = key_fn(
            np.concatenate([residue_heads, nonsample_heads]),
            int(_COMMON_SHIFT[0, residue]),
        )
        slots += _assign_splitter_slots(*np.split(combined_keys, [len(residue_heads)]))

    # Insert each non-sampled run after all smaller sampled suffixes. An equal sampled run follows as part of the same run.
    insertion_points = np.append(sample_run_starts, len(sample)).take(slots >> 1)
    sample_differs[insertion_points.compress(slots & 1)] = False
    nonsample_positions = np.repeat(
        insertion_points, np.diff(nonsample_run_starts, append=len(nonsample))
    ) + np.arange(len(nonsample))
    order, (differs, is_unfilled) = np.empty(len(residues), np.int64), np.ones(
        (2, len(residues)), bool
    )
    (
        order[nonsample_positions],
        differs[nonsample_positions],
        is_unfilled[nonsample_positions],
    ) = (nonsample, nonsample_differs, False)
    sample_positions = np.flatnonzero(is_unfilled)
    order[sample_positions], differs[sample_positions] = sample, sample_differs
    return order, differs


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices of uint64 or byte-string keys, and a mask of the sorted positions where the key changes.

    A radix sort on the leading bits leaves the keys nearly sorted, and an adaptive merge sort completes the ordering.
    """
    radix_order = np.lexsort(_leading_digits(keys)[::-1])
    keys = keys.take(radix_order)
    exact_order = np.argsort(keys, kind="stable")
    return radix_order.take(exact_order), run_start_mask(keys.take(exact_order))


def _leading_digits(keys: np.ndarray) -> list[np.ndarray]:
    """Return the most significant digits that vary across keys, in a dtype small enough for NumPy to radix sort."""
    if keys.dtype.kind == "u":
        return [
            (
                keys >> np.uint64(max(int(keys.max(initial=0)).bit_length() - 16, 0))
            ).astype(np.uint16)
        ]
    columns = keys.view(np.uint8).reshape(-1, keys.itemsize).T
    varying_columns = (column for column in columns if (column != column[:1]).any())
    return list(islice(varying_columns, _RADIX_BYTES)) or [columns[0]]


def sample_offsets(size: int) -> np.ndarray:
    """Return the start offsets of a text's sampled triples: 1, 4, 7, ... followed by 2, 5, 8, ..."""
    return np.concatenate([np.arange(residue, size - 2, 3) for residue in (1, 2)])


def next_sampled_offsets(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second sampled offsets at or after each start."""
    residues = starts % 3
    return starts + (residues == 0), starts + 2 - (residues == 1)


def _assign_splitter_slots(splitters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    insertion_points = np.searchsorted(splitters, keys)
    if not len(splitters):
        return insertion_points
    return 2 * insertion_points + (
        splitters.take(insertion_points, mode="clip") == keys
    )
