"""Histogram-based gradient-boosted trees, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters.

    ``ridge`` is the L2 penalty on leaf values, and ``min_curvature`` is the minimum Hessian sum
    required on each side of a split.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_curvature: float = 0.1


class Forest(NamedTuple):
    """Complete binary trees, one per array row; node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an
    infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, traversing all trees one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(feature_matrix), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                feature_matrix, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at quantiles and in the widest gaps, midway between observed values."""
    distinct = np.unique(values).astype(np.float64)
    edges = np.full(n_bins, np.inf)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values, np.linspace(0, 1, n_bins - n_bins // 4 + 1)[1:-1]
        )
        quantile_indexes = np.searchsorted(distinct[1:-1], quantiles, "right")
        split_indexes = np.union1d(
            quantile_indexes,
            np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4],
        )
        edges[: len(split_indexes)] = (
            distinct[split_indexes] + distinct[split_indexes + 1]
        ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Returns each node's split feature and split bin (the last to go left), and each row's leaf.
    """
    n_bins = params.bins
    rows = np.arange(binned.shape[1])
    nodes = np.zeros_like(rows)
    split_features = []
    split_bins = []
    for level in range(params.depth):
        n_nodes, node_offsets = 1 << level, nodes * n_bins
        histograms = np.zeros((2, len(binned), n_nodes * n_bins))
        for feature, values in enumerate(binned):
            flat_indexes = node_offsets + values
            for stat_index, weights in enumerate((residuals, hessians)):
                histograms[stat_index, feature] = np.bincount(
                    flat_indexes, weights, n_nodes * n_bins
                )
        left = histograms.reshape(2, -1, n_nodes, n_bins).cumsum(axis=3)
        right = left[..., -1:] - left
        scores = sum(side[0] ** 2 / (side[1] + params.ridge) for side in (left, right))
        is_valid = np.minimum(left[1], right[1]) >= params.min_curvature
        gains = (
            np.where(is_valid, scores - scores[..., -1:], 0)
            .transpose(1, 0, 2)
            .reshape(n_nodes, -1)
        )
        best_features, best_bins = np.divmod(gains.argmax(axis=1), n_bins)
        best_bins[gains.max(axis=1) <= 0] = n_bins - 1
        nodes = 2 * nodes + (binned[best_features[nodes], rows] > best_bins[nodes])
        split_features.append(best_features)
        split_bins.append(best_bins)
    return np.concatenate(split_features), np.concatenate(split_bins), nodes


def fit_forest(
    feature_matrix: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest by Newton boosting on logistic loss. With no training rows, it predicts 0.5."""
    bin_edges = np.array(
        [_bin_edges(values, params.bins) for values in feature_matrix.T]
    )
    binned = np.array(list(map(np.searchsorted, bin_edges, feature_matrix.T)), np.int16)
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    margins = np.full(len(labels), bias)
    n_leaves = 1 << params.depth
    trees = []
    for _ in range(params.trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        split_features, split_bins, leaf_ids = _grow_tree(
            binned, residuals, hessians, params
        )
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, n_leaves) for values in (residuals, hessians)
        )
        leaf_values = (
            params.learning_rate * residual_sums / (hessian_sums + params.ridge)
        )
        margins += leaf_values[leaf_ids]
        trees.append(
            (split_features, bin_edges[split_features, split_bins], leaf_values)
        )
    return Forest(bias, *map(np.array, zip(*trees)))
