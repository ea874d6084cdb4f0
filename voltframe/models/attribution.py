"""Per-feature attribution of one zone's predictions, computed within the task that holds the zone's model."""

from __future__ import annotations

import numpy as np

from voltframe.models.trees import Forest, predict_leaves


def compute_path_contributions(
    forest: Forest, x_train: np.ndarray, x: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean prediction over `x_train` and the per-feature contributions for each row of `x`.

    A node's value is the mean leaf value of the training rows that reach it. Each split on the decision path attributes
    the change in that value to its split feature, so a row's contributions sum to its prediction minus the mean.
    """
    tree_idx = np.arange(len(forest.leaf))
    row_idx = np.arange(len(x))[:, None]
    counts = np.zeros(forest.leaf.shape)
    np.add.at(counts, (tree_idx, predict_leaves(forest, x_train)), 1)
    totals = counts * forest.leaf
    node_idx = predict_leaves(forest, x)
    contributions = np.zeros(x.shape)
    values = totals / np.maximum(counts, 1)
    while counts.shape[1] > 1:
        child_values = values[tree_idx, node_idx]
        node_idx = node_idx // 2
        totals = totals[:, ::2] + totals[:, 1::2]
        counts = counts[:, ::2] + counts[:, 1::2]
        values = totals / np.maximum(counts, 1)
        np.add.at(
            contributions,
            (row_idx, forest.feature[tree_idx, counts.shape[1] - 1 + node_idx]),
            child_values - values[tree_idx, node_idx],
        )
    return forest.base + values.sum(), contributions
