"""Gradient-boosted trees trained on one zone's daily rows inside a Spark task.

Uses squared loss, regularised leaf weights and histogram-based splits, following Friedman (2002) and Chen and Guestrin
(2016). Trees are complete and stored in heap order, so each level is built or traversed with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import numpy as np

from voltframe.config import TreeSettings

# Small enough for a batch's split scores to stay in the CPU cache between steps of the computation.
_NODES_PER_BATCH = 32
# The histograms of a larger batch of trees would not fit in the CPU cache.
_TREES_PER_BATCH = 6


class Forest(NamedTuple):
    """Tree ensemble for one target. Unsplit nodes have an infinite threshold, which sends every row left."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    missing_goes_right: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray


class _ScratchBuffers(NamedTuple):
    """Reusable (node, candidate split) buffers. Allocating them at every level costs more than filling them."""

    left: np.ndarray
    counted: np.ndarray
    scores: np.ndarray
    allowed: np.ndarray

    @classmethod
    def of(cls, n_nodes: int, n_splits: int) -> _ScratchBuffers:
        left = np.empty((2, n_nodes, n_splits), np.float32)
        scores = np.empty((3, _NODES_PER_BATCH, n_splits), np.float32)
        return cls(
            left,
            np.empty((n_nodes, n_splits), np.complex64),
            scores,
            np.empty(scores.shape[1:], bool),
        )


def fit(x: np.ndarray, y: np.ndarray, settings: TreeSettings) -> list[Forest]:
    """Fit one forest per column of y. Targets are independent and are batched only for speed.

    Columns of x that contain missing values, such as those for a role the zone has no link for, are ignored.
    """
    return _fit_batch([(x, y)], settings)[0]


def fit_many(
    datasets: Sequence[tuple[np.ndarray, np.ndarray]], settings: TreeSettings
) -> Iterator[list[Forest]]:
    """Fit each (x, y) pair, with results identical to calling `fit` on it.

    Call overhead dominates array operations on small trees, so several datasets are batched to amortise it.
    """
    for (_, n_targets), group in groupby(
        datasets, lambda xy: (len(_complete_column_indices(xy[0])), xy[1].shape[1])
    ):
        for batch in batched(group, max(1, _TREES_PER_BATCH // n_targets)):
            yield from _fit_batch(batch, settings)


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Return the base prediction plus the sum of all tree outputs for each row."""
    return forest.base + forest.leaf[
        np.arange(len(forest.leaf)), predict_leaves(forest, x)
    ].sum(axis=1)


def predict_leaves(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in each tree. Missing values follow the branch that most training rows took."""
    n_trees, n_splits = forest.feature.shape
    tree_offset = np.arange(n_trees) * n_splits
    row_offset = np.arange(len(x))[:, None] * x.shape[1]
    has_nan = np.isnan(x).any()
    node = np.zeros((len(x), n_trees), dtype=np.intp)
    for _ in range(n_splits.bit_length()):
        split = tree_offset + node
        value = x.take(row_offset + forest.feature.take(split))
        goes_right = value > forest.threshold.take(split)
        if has_nan:
            goes_right |= np.isnan(value) & forest.missing_goes_right.take(split)
        node = 2 * node + 1 + goes_right
    return node - n_splits


def _complete_column_indices(x: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~np.isnan(x).any(axis=0))


def _fit_batch(
    datasets: Sequence[tuple[np.ndarray, np.ndarray]], settings: TreeSettings
) -> list[list[Forest]]:
    """Fit datasets with equal numbers of complete columns and targets. Each samples its own rows and columns."""
    complete_cols = [_complete_column_indices(x) for x, _ in datasets]
    sizes = [len(x) for x, _ in datasets]
    n_features = len(complete_cols[0])
    n_targets = datasets[0][1].shape[1]
    edges, codes = zip(
        *(
            _bin_features(x[:, cols], settings.bins)
            for (x, _), cols in zip(datasets, complete_cols)
        )
    )
    bases = [y.mean(axis=0) for _, y in datasets]
    residual = np.concatenate(
        [(y - base).T.ravel() for (_, y), base in zip(datasets, bases)]
    )
    root = np.arange(len(datasets) * n_targets).repeat(np.repeat(sizes, n_targets))
    row = np.concatenate(
        [
            np.tile(np.arange(end - size, end), n_targets)
            for size, end in zip(sizes, accumulate(sizes))
        ]
    )
    rngs = [np.random.default_rng(settings.seed) for _ in datasets]
    n_sampled_cols = max(1, int(settings.feature_sampling * n_features))
    max_nodes = min(1 << settings.max_depth - 1, max(sizes) + 1)
    scratch = _ScratchBuffers.of(
        len(datasets) * n_targets * max_nodes, n_sampled_cols * settings.bins
    )
    trees = []
    for _ in range(settings.trees):
        row_masks = [
            rng.permutation(n) < np.ceil(settings.row_sampling * n)
            for rng, n in zip(rngs, sizes)
        ]
        sampled_cols = np.stack(
            [
                np.flatnonzero(rng.permutation(n_features) < n_sampled_cols)
                for rng in rngs
            ]
        )
        sampled_codes = np.concatenate(
            [binned.take(cols, axis=1) for binned, cols in zip(codes, sampled_cols)]
        )
        column, *parts, update = _grow(
            sampled_codes,
            root,
            row,
            residual,
            np.concatenate(row_masks)[row],
            settings,
            scratch,
        )
        residual -= update
        trees.append(
            (
                np.take_along_axis(
                    sampled_cols.repeat(n_targets, axis=0), column, axis=1
                ),
                *parts,
            )
        )
    column, code, larger_right, gain, leaf = (
        np.stack(part, axis=1) for part in zip(*trees)
    )

    def build_forest(dataset: int, target: int) -> Forest:
        idx = dataset * n_targets + target
        splits = (
            complete_cols[dataset][column[idx]],
            edges[dataset][column[idx], code[idx]],
        )
        return Forest(
            bases[dataset][target], *splits, larger_right[idx], leaf[idx], gain[idx]
        )

    return [
        [build_forest(dataset, target) for target in range(n_targets)]
        for dataset in range(len(datasets))
    ]


def _bin_features(x: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin edges of each column and the bin index of each value."""
    edges = np.stack([_compute_bin_edges(column, bins) for column in x.T])
    return edges, np.stack(
        [np.searchsorted(col_edges, column) for col_edges, column in zip(edges, x.T)],
        axis=1,
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper edges for `bins` bins with roughly equal distinct-value counts. Unused edges are infinite."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= bins:
        midpoints = midpoints[np.arange(1, bins) * len(midpoints) // bins]
    return np.concatenate([midpoints, np.full(bins - len(midpoints), np.inf)])


def _grow(
    codes: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
    residual: np.ndarray,
    sampled: np.ndarray,
    settings: TreeSettings,
    scratch: _ScratchBuffers,
) -> list[np.ndarray]:
    """Grow one tree per root.

    Returns each split's column, bin code, larger side and gain, then the leaf values and the prediction per residual.
    For each residual, `row` indexes into `codes` and `node` gives its root; roots must be in ascending order.
    Only active nodes are searched, which excludes nodes too small for two leaves and descendants of unsplit nodes.
    """
    n_features = codes.shape[1]
    n_roots = node[-1] + 1
    bins = settings.bins
    flat_bins = codes + np.arange(n_features) * bins
    weights = (residual + 1j).astype(np.complex64)

    def build_histograms(
        selected: np.ndarray, slot: np.ndarray, out: np.ndarray
    ) -> None:
        selected = np.flatnonzero(selected)
        _cumulative_histograms(
            flat_bins.take(row[selected], axis=0),
            slot[selected],
            weights[selected],
            bins,
            scratch,
            out,
        )

    active = np.arange(n_roots)
    hist = scratch.left[:, :n_roots]
    build_histograms(sampled, node, hist)
    totals, levels = hist[:, :, -1].copy(), []
    for depth in range(settings.max_depth):
        n_nodes = n_roots << depth
        best_split, gain, left_totals = (
            np.full(n_nodes, n_features * bins - 1),
            np.zeros(n_nodes),
            totals.copy(),
        )
        for start in range(0, len(active), _NODES_PER_BATCH):
            batch = slice(start, start + _NODES_PER_BATCH)
            best_split[active[batch]], gain[active[batch]] = _find_best_splits(
                hist[:, batch], settings, scratch
            )
        left_totals[:, active] = hist[:, np.arange(len(active)), best_split[active]]
        right_totals = totals - left_totals
        larger_right = right_totals[1] > left_totals[1]
        column, code = np.divmod(best_split, bins)
        levels.append(
            [part.reshape(n_roots, -1) for part in (column, code, larger_right, gain)]
        )
        goes_right = flat_bins.take(
            row * n_features + column.take(node)
        ) > best_split.take(node)
        if depth + 1 < settings.max_depth:
            # Histogram subtraction: build only the smaller child, then derive the larger one in place from the parent.
            slot = np.zeros(n_nodes, np.intp)
            slot[active] = np.arange(len(active))
            children = scratch.left[:, : 2 * len(active)]
            build_histograms(
                sampled & (goes_right != larger_right.take(node)),
                slot.take(node),
                children[:, len(active) :],
            )
            hist -= children[:, len(active) :]
            has_split = np.tile(gain[active] > 0, 2)
            active = np.concatenate(
                [2 * active + larger_right[active], 2 * active + ~larger_right[active]]
            )
            totals = np.stack([totals, np.zeros_like(totals)], axis=2).reshape(2, -1)
            totals[:, active] = children[:, :, -1]
            active, hist = _compact_nodes(
                active,
                children,
                has_split & (children[1, :, -1] >= 2 * settings.min_leaf_rows),
            )
        node = 2 * node + goes_right
    sums, counts = (
        np.stack([left_totals, right_totals], axis=2).reshape(2, -1).astype(float)
    )
    soft_thresholded = np.sign(sums) * np.maximum(np.abs(sums) - settings.l1, 0)
    leaf = (
        settings.learning_rate
        * soft_thresholded
        / (np.maximum(counts, 1) + settings.l2)
    )
    return [
        *(np.concatenate(part, axis=1) for part in zip(*levels)),
        leaf.reshape(n_roots, -1),
        leaf[node],
    ]


def _compact_nodes(
    nodes: np.ndarray, hist: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter nodes and their histograms in place. Trailing entries fill the freed slots to avoid copying the rest."""
    n_kept = np.count_nonzero(wanted)
    free_slots = np.flatnonzero(~wanted[:n_kept])
    trailing = n_kept + np.flatnonzero(wanted[n_kept:])
    nodes[free_slots], hist[:, free_slots] = nodes[trailing], hist[:, trailing]
    return nodes[:n_kept], hist[:, :n_kept]


def _cumulative_histograms(
    flat_bins: np.ndarray,
    node: np.ndarray,
    weights: np.ndarray,
    bins: int,
    scratch: _ScratchBuffers,
    out: np.ndarray,
) -> None:
    """Write the residual sum and row count left of each candidate split to `out`, shaped (2, nodes, features * bins).

    Both are accumulated in one pass, as the real and imaginary parts of the complex weights.
    """
    n_features = flat_bins.shape[1]
    totals = scratch.counted[: out.shape[1]]
    flat_bins += (node * (n_features * bins))[:, None]
    totals.fill(0)
    np.add.at(totals.ravel(), flat_bins.ravel(), weights.repeat(n_features))
    for start in range(0, len(totals), _NODES_PER_BATCH):
        batch = slice(start, start + _NODES_PER_BATCH)
        cumulative = (
            totals[batch]
            .reshape(-1, bins)
            .cumsum(axis=1)
            .reshape(-1, n_features * bins)
        )
        out[0, batch], out[1, batch] = cumulative.real, cumulative.imag


def _find_best_splits(
    hist: np.ndarray, settings: TreeSettings, scratch: _ScratchBuffers
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and gain. Nodes with no gain get the last split, which sends all rows left."""
    (sums, counts), l2 = hist, max(settings.l2, 1e-6)
    (score, left_score, denominator), is_valid = (
        scratch.scores[:, : len(sums)],
        scratch.allowed[: len(sums)],
    )
    np.square(sums, out=left_score)
    left_score /= np.add(counts, l2, out=denominator)
    np.subtract(counts[:, -1:], counts, out=denominator)
    np.greater_equal(
        np.minimum(counts, denominator, out=score), settings.min_leaf_rows, out=is_valid
    )
    denominator += l2
    np.square(np.subtract(sums[:, -1:], sums, out=score), out=score)
    score /= denominator
    score += left_score
    score *= is_valid
    best_split = score.argmax(axis=1)
    gain = np.maximum(
        score[np.arange(len(best_split)), best_split] - left_score[:, -1], 0
    )
    return np.where(gain > 0, best_split, sums.shape[1] - 1), gain
