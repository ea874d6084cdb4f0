"""In-memory difference-cover (DC3) suffix sort of one task's text, used as the combiner for the corpus-wide sort.

It follows the same steps as `difference_cover` and uses the same merge. Lexicographic names only need to distinguish
the triples within one block, so each sort key fits in a machine word.
"""

from __future__ import annotations

import numpy as np

from voltframe.llm.repeats.suffix_order import (
    MAX_DIRECT_DEPTH,
    merge_suffixes,
    sample_offsets,
    sort_keys,
)


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted to `depth` symbols, and a mask of entries whose prefix differs from the previous.

    `symbols` must hold at least `depth` unsigned integers of up to 32 bits. Suffixes shorter than `depth` are omitted.
    """
    n_suffixes = len(symbols) - depth + 1
    if depth <= MAX_DIRECT_DEPTH:
        return sort_keys(
            _pack_sort_keys([symbols[i : i + n_suffixes] for i in range(depth)])
        )

    n_triples = (depth - 2) // 3
    sample = sample_offsets(len(symbols))
    triple_ranks = _dense_ranks(
        *sort_keys(_pack_sort_keys([symbols[i:].take(sample) for i in range(3)]))
    )
    sample_ranks = _dense_ranks(*build_suffix_array(triple_ranks, n_triples))
    ranks = np.zeros(len(symbols), np.uint32)
    ranks[sample[: len(sample_ranks)]] = sample_ranks

    def build_keys(suffixes: np.ndarray, shift: int) -> np.ndarray:
        head, tail = (
            [symbols[i:] for i in offsets]
            for offsets in (range(shift), range(shift + 3 * n_triples, depth))
        )
        return _pack_sort_keys(
            [column.take(suffixes) for column in (*head, ranks[shift:], *tail)]
        )

    return merge_suffixes(
        np.tile(np.arange(3, dtype=np.uint8), n_suffixes // 3 + 1)[:n_suffixes],
        build_keys,
    )


def _dense_ranks(order: np.ndarray, is_new_key: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.cumsum(is_new_key, dtype=np.uint32)
    return ranks


def _pack_sort_keys(columns: list[np.ndarray]) -> np.ndarray:
    """Pack each row into a uint64, preserving order and ties. Partial keys are dense-ranked if they would overflow."""
    keys = columns[0].astype(np.uint64)
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bits > 64:
            keys = _dense_ranks(*sort_keys(keys)).astype(np.uint64)
        keys <<= np.uint64(bits)
        keys |= column
    return keys
