"""Hard negative mining for contrastive training, using slot-decomposed top-k selection.

Each positive of an anchor defines a window of eligible negative scores below its own score. These windows overlap, so
their upper bounds are used to split the score range into disjoint slots, and each negative falls in exactly one slot.
Combiners keep the top k of each slot. A window starts at the top of its positive's slot, so its result is the top k of
that slot and all lower slots, filtered by its lower bound. A single suffix merge therefore covers all windows.

The search is exact. Anchors and rows are hash-partitioned into blocks, and each task scores one pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.session import get_shuffle_partitions
from voltframe.workspace import materialize, temporary_tables

_CANDIDATE_COLUMNS = ("anchor_id", "slot", "vec_id", "score")
_MAX_SCORES_PER_BATCH = 1 << 19
_MIN_BLOCK_ROWS = 512

# Takes a batch of anchors, their scores and a same-label mask, and yields a mask of candidate rows for each slot.
_SlotMaskFn = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Attributes:
        positives: Number of same-label rows to select per anchor.
        negatives: Number of different-label rows to select per (anchor, positive) pair.
        lower_percent: Minimum negative score, as a percentage of the positive's score. Lower scores are too easy.
        upper_percent: Maximum negative score, on the same basis. Rows that score higher are likely to be mislabelled.
        scale: Quantization factor. A component x becomes floor(scale * x), so all scores are exact integers.
    """

    positives: int = 5
    negatives: int = 10
    lower_percent: int = 30
    upper_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.lower_percent <= self.upper_percent <= 100:
            raise ValueError("the percentages must be ordered and lie from 0 to 100")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    block_values: int = 1 << 22,
) -> DataFrame:
    """Mine hard negatives for each anchor in a (vec_id, label, embedding) DataFrame.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows are ranked by descending inner product with the anchor, with ties broken by smaller id. An anchor's positives
    are the top other rows with the same label. Each positive is paired with the top different-label rows in its score
    window. A positive that scores below zero has an empty window, and a pair without negatives produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the smallest (label, vector). Shorter vectors are zero-padded. Raises ValueError if a vector is so large
    that scores could overflow a long. `block_values` is the number of vector components per block and doesn't affect
    the result. Runs eagerly, and leaves only the result in the shared folder.
    """
    with temporary_tables(vectors.sparkSession) as store:
        rows = store(_prepare_vectors(vectors, is_anchor, settings.scale), "vectors")
        grid = _BlockGrid(rows, block_values)
        anchors = rows.where("is_anchor")
        positives = grid.best(anchors, _positive_masks, settings.positives)
        positives = store(
            positives.select("anchor_id", F.col("best").alias("positives")), "positives"
        )
        bounds = positives.select(
            F.col("anchor_id").alias("vec_id"), _slot_bounds(settings).alias("bounds")
        )
        slots = grid.best(
            anchors.join(bounds, "vec_id"), _negative_masks_by_slot, settings.negatives
        )
        return materialize(
            _select_window_negatives(positives, slots, settings), "hard-negatives"
        )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return valid, deduplicated rows as (vec_id, label, vector, is_anchor). Vectors are scaled but not yet floored."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    row = F.struct("label", F.transform(vector, lambda x: x * scale).alias("vector"))
    return (
        vectors.where(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(row).alias("row"), F.bool_or(is_anchor).alias("is_anchor"))
        .select("vec_id", "row.*", "is_anchor")
    )


class _BlockGrid:
    """A blocked cross join that cogroups every block of anchors with every block of rows."""

    def __init__(self, rows: DataFrame, block_values: int) -> None:
        # The largest squared norm is an upper bound on every inner product.
        squared_norm_bound = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
        )
        stats = rows.agg(
            F.count("*"),
            F.count_if("is_anchor"),
            F.max(F.size("vector")),
            F.max(squared_norm_bound),
        )
        n_rows, n_anchors, dimensions, score_bound = stats.first()
        if (score_bound or 0) >= 2**62:
            raise ValueError(
                "the inner products of these vectors may not fit 64 bits; lower the scale"
            )
        self._rows = rows
        self._dimensions = dimensions or 1
        rows_per_block = ceil(block_values / self._dimensions)
        min_row_blocks = min(
            get_shuffle_partitions(rows.sparkSession), n_rows // _MIN_BLOCK_ROWS
        )
        self._blocks = {
            "anchor_block": max(ceil(n_anchors / rows_per_block), 1),
            "row_block": max(ceil(n_rows / rows_per_block), min_row_blocks, 1),
        }

    def best(self, anchors: DataFrame, mask_fn: _SlotMaskFn, k: int) -> DataFrame:
        """Return (anchor_id, slot, best), with the top `k` rows of each non-empty slot as (cost, vec_id, score)."""
        dimensions = self._dimensions
        block_pairs = self._deal(anchors, "anchor_block").cogroup(
            self._deal(self._rows, "row_block")
        )
        candidates = block_pairs.applyInArrow(
            lambda anchors, rows: _block_top_k(anchors, rows, dimensions, mask_fn, k),
            ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS),
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
        )
        entry = F.struct((-F.col("score")).alias("cost"), "vec_id", "score")
        top_k = candidates.withColumn("place", rank).where(F.col("place") <= k)
        return top_k.groupBy("anchor_id", "slot").agg(
            F.sort_array(F.collect_list(entry)).alias("best")
        )

    def _deal(self, rows: DataFrame, block_col: str):
        """Hash each row to a block in `block_col`, replicate it per block of the other side, and group by both."""
        (other_col,) = self._blocks.keys() - {block_col}
        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(self._blocks[block_col])).cast(
            "int"
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(self._blocks[other_col] - 1))
        )
        aliased = (F.col(name).alias(name) for name in rows.columns)
        return rows.select(
            *aliased, block_id.alias(block_col), other_block_ids.alias(other_col)
        ).groupBy(*self._blocks)


def _block_top_k(
    anchors: pa.Table, rows: pa.Table, dimensions: int, mask_fn: _SlotMaskFn, k: int
) -> pa.Table:
    """Return the top `k` rows of this block for each anchor and slot."""
    results = [np.empty((len(_CANDIDATE_COLUMNS), 0), np.int64)]
    if len(anchors) and len(rows):
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        labels = rows["label"].combine_chunks().dictionary_encode()
        anchor_labels = (
            pc.index_in(anchors["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        queries, matrix = _cast_for_exact_matmul(
            _to_floored_matrix(anchors, dimensions),
            _to_floored_matrix(rows, dimensions),
        )
        batch_size = ceil(_MAX_SCORES_PER_BATCH / len(rows))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(anchors), batch_size)
        ):
            scores = (queries[batch] @ matrix.T).astype(np.int64)
            same_label = anchor_labels[batch, None] == labels.indices.to_numpy()
            for slot, mask in enumerate(mask_fn(anchors[batch], scores, same_label)):
                anchor_ids = anchors["vec_id"][batch].to_numpy()
                anchor, row = _top_k_per_row(
                    scores, mask & (anchor_ids[:, None] != ids), k
                )
                results.append(
                    np.stack(
                        [
                            anchor_ids[anchor],
                            np.full(len(row), slot),
                            ids[row],
                            scores[anchor, row],
                        ]
                    )
                )
    return pa.table(list(np.hstack(results)), names=_CANDIDATE_COLUMNS)


def _to_floored_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        np.floor(vectors.flatten())
    )
    return matrix


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to int64 only if needed: float64 matmul is much faster, and is exact while every sum fits in 53 bits."""
    fits_float64 = all(
        np.square(matrix).sum(axis=1).max() < 2**52 for matrix in matrices
    )
    return [matrix if fits_float64 else matrix.astype(np.int64) for matrix in matrices]


def _top_k_per_row(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top `k` scores where `mask` is true. Earlier columns win ties."""
    k = min(k, scores.shape[1])
    threshold = np.partition(
        np.where(mask, scores, np.iinfo(np.int64).min), -k, axis=1
    )[:, [-k]]
    row_indices, col_indices = np.nonzero(mask & (scores >= threshold))
    order = np.lexsort((-scores[row_indices, col_indices], row_indices))
    top_k = order[
        np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) < k
    ]
    return row_indices[top_k], col_indices[top_k]


def _positive_masks(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
) -> Iterator[np.ndarray]:
    yield same_label


def _negative_masks_by_slot(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
) -> Iterator[np.ndarray]:
    bounds = np.array(anchors["bounds"].to_pylist(), np.int64)
    for slot in range(bounds.shape[1] - 1):
        yield ~same_label & (scores <= bounds[:, [slot]]) & (
            scores > bounds[:, [slot + 1]]
        )


def _percent_of(
    score: Column, percent: int, round_fn: Callable[[Column], Column]
) -> Column:
    return round_fn(score.cast("decimal(19, 0)") * percent / 100).cast("long")


def _slot_bounds(settings: MiningSettings) -> Column:
    """Return the positives' upper bounds, descending, padded to a fixed size with the score just below all windows."""
    upper_bounds = F.transform(
        "positives",
        lambda positive: _percent_of(positive.score, settings.upper_percent, F.floor),
    )
    pad_value = (
        _percent_of(F.element_at("positives", -1).score, settings.lower_percent, F.ceil)
        - 1
    )
    return F.concat(
        upper_bounds,
        F.array_repeat(pad_value, settings.positives + 1 - F.size("positives")),
    )


def _select_window_negatives(
    positives: DataFrame, slots: DataFrame, settings: MiningSettings
) -> DataFrame:
    """Select each positive's negatives by prepending each slot's rows to the running top k, from the lowest slot up."""
    empty_array = F.array().cast("array<struct<cost: long, vec_id: long, score: long>>")

    def merge_slot(suffixes: Column, slot: Column) -> Column:
        merged = F.concat(F.coalesce(F.col("slots")[slot], empty_array), suffixes[0])
        return F.concat(F.array(F.slice(merged, 1, settings.negatives)), suffixes)

    slots_by_anchor = slots.groupBy("anchor_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("slot").cast("int"), "best"))
        ).alias("slots")
    )
    suffixes = F.aggregate(
        F.sequence(F.size("positives") - 1, F.lit(0)), F.array(empty_array), merge_slot
    )
    merged = positives.join(slots_by_anchor, "anchor_id").select(
        "anchor_id", "positives", suffixes.alias("suffixes")
    )
    pairs = merged.select(
        "anchor_id", "suffixes", F.posexplode("positives").alias("slot", "positive")
    )
    lower_bound = _percent_of(F.col("positive.score"), settings.lower_percent, F.ceil)
    negatives = F.filter(
        F.col("suffixes")[F.col("slot")], lambda negative: negative.score >= lower_bound
    )
    return pairs.select(
        "anchor_id", "positive", F.posexplode(negatives).alias("ahead", "negative")
    ).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("ahead") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
