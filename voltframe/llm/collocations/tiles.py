"""Count pairs of frequency-ranked ids by direct addressing.

The co-occurrence matrix is divided into square tiles. Frequent words have adjacent ids, so many pairs fall into a few
dense tiles, which are counted with one counter per cell. The remaining tiles are sparse and are counted by sorting
their coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_SIDE = 128
TILE_CELLS = TILE_SIDE * TILE_SIDE
# Minimum number of pairs in a dense tile. Limits the tile's counters to 4x the memory of its pairs.
DENSE_TILE_THRESHOLD = TILE_CELLS // 4


@dataclass(frozen=True)
class Tiling:
    """Maps (left, right) id pairs, with right < `right_ids`, to addresses ordered by tile, then row-major within it."""

    right_ids: int

    @property
    def _across(self) -> int:
        return self.right_ids // TILE_SIDE + 1

    def addresses(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode each pair as a linear address."""
        if (
            int(left.max(initial=0)) // TILE_SIDE + 1
        ) * self._across * TILE_CELLS >= 1 << 63:
            raise OverflowError(
                "too many frequent phrases to number their pairs in 64 bits; raise min_count"
            )
        return (
            (left // TILE_SIDE * self._across + right // TILE_SIDE) * TILE_CELLS
            + left % TILE_SIDE * TILE_SIDE
            + right % TILE_SIDE
        )

    def left(self, address_col: str) -> Column:
        """Decode the left id from an address column."""
        return F.expr(
            f"{address_col} DIV {TILE_CELLS} DIV {self._across} * {TILE_SIDE} + {address_col} % {TILE_CELLS} DIV {TILE_SIDE}"
        )

    def right(self, address_col: str) -> Column:
        """Decode the right id from an address column."""
        return F.expr(
            f"{address_col} DIV {TILE_CELLS} % {self._across} * {TILE_SIDE} + {address_col} % {TILE_SIDE}"
        )


def count_pairs(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct addresses and their counts, with addresses in dense tiles first."""
    encoded_tiles = pa.array(addresses // TILE_CELLS).dictionary_encode()
    tile_ids = encoded_tiles.dictionary.to_numpy()
    tile_indices = encoded_tiles.indices.to_numpy()
    is_dense_tile = np.bincount(tile_indices) >= DENSE_TILE_THRESHOLD
    in_dense_tile = is_dense_tile[tile_indices]

    counter_offsets = (np.cumsum(is_dense_tile) - 1) * TILE_CELLS
    counters = np.bincount(
        counter_offsets[tile_indices[in_dense_tile]]
        + addresses[in_dense_tile] % TILE_CELLS
    )
    nonzero_cells = np.flatnonzero(counters)
    dense_addresses = (
        tile_ids[is_dense_tile][nonzero_cells // TILE_CELLS] * TILE_CELLS
        + nonzero_cells % TILE_CELLS
    )

    sparse_addresses, sparse_counts = np.unique(
        addresses[~in_dense_tile], return_counts=True
    )
    return np.concatenate([dense_addresses, sparse_addresses]), np.concatenate(
        [counters[nonzero_cells], sparse_counts]
    )
