"""Gradient-boosted trees on a small dense matrix, in a form that tasks evaluate with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_LEAF_REGULARISATION = 5.0
_FEATURE_FRACTION = 0.5
_MIN_SAMPLE_PROBABILITY = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node 1 is the root and node `n` has `2n` and `2n + 1`.

    Matrices have one row per feature and one column per example.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        n_examples = matrix.shape[1]
        n_leaves = self.leaf_value.shape[1]
        cells = matrix.ravel()
        example = np.arange(n_examples)
        total = np.zeros(n_examples)
        row_starts = self.feature * n_examples
        for row, threshold, value in zip(row_starts, self.threshold, self.leaf_value):
            node = 1
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (cells[row[node] + example] > threshold[node])
            total += value[node - n_leaves]
        return total


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 42,
) -> BoostedTrees:
    """Each tree takes a Newton step on the logistic loss that all earlier trees leave.

    Its splits are chosen on a weighted draw of the examples that favours those with large errors.
    """
    random = np.random.default_rng(seed)
    edges = np.array([_bin_edges(row) for row in matrix])
    binned = np.array(
        [np.searchsorted(own, row) for own, row in zip(edges, matrix)], np.uint8
    )
    shape = (n_trees, 1 << depth)
    example = np.arange(len(labels))
    trees = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, matrix.dtype), np.zeros(shape)
    )
    margins = np.zeros(len(labels))
    for feature, threshold, leaf_value in zip(
        trees.feature, trees.threshold, trees.leaf_value
    ):
        predicted = 1 / (1 + np.exp(-margins))
        derivatives = np.stack([labels - predicted, predicted * (1 - predicted)])
        chance = np.abs(derivatives[0]).clip(_MIN_SAMPLE_PROBABILITY)
        drawn = np.flatnonzero(random.random(len(labels)) < chance)
        offered = random.permutation(len(matrix))[
            : max(1, round(_FEATURE_FRACTION * len(matrix)))
        ]
        bins = binned[offered].take(drawn, axis=1)
        weighted = derivatives.take(drawn, axis=1) / chance[drawn]
        node = np.zeros(len(labels), np.intp)
        for width in 1 << np.arange(depth):
            chosen, cut = _find_best_splits(bins, node[drawn], width, weighted)
            feature[width : 2 * width] = offered[chosen]
            threshold[width : 2 * width] = edges[offered[chosen], cut]
            node = 2 * node + (binned[offered[chosen][node], example] > cut[node])
        residual, curvature = (
            np.bincount(node, values, 1 << depth) for values in derivatives
        )
        leaf_value[:] = learning_rate * residual / (curvature + _LEAF_REGULARISATION)
        margins += leaf_value[node]
    return trees


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """The upper edges of the bins: all distinct values if they are few, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= _N_BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, _N_BINS) / _N_BINS, method="lower")
        )
    return np.pad(edges, (0, _N_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray, node: np.ndarray, width: int, derivatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature to split on and the last bin that goes left."""
    sums = np.empty((2, len(binned), width * _N_BINS))
    for number, bins in enumerate(binned):
        cells = node * _N_BINS + bins
        sums[:, number] = [
            np.bincount(cells, values, width * _N_BINS) for values in derivatives
        ]
    left = sums.reshape(2, len(binned), width, _N_BINS).cumsum(axis=-1)
    gain = sum(
        side[0] ** 2 / (side[1] + _LEAF_REGULARISATION)
        for side in (left, left[..., -1:] - left)
    )
    return np.divmod(gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1), _N_BINS)
