"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_TREES = 80
_TREE_DEPTH = 3
_NUM_BINS = (
    0.1  # Learning rate applied to leaf values; the histogram bin count is _BINS.
)
_BINS = 64
_L2_PENALTY = 2.0
_MIN_GAIN = 1.0


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per row, with internal nodes stored in level order."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


class Calibration(NamedTuple):
    """Breakpoints of a non-decreasing curve that maps margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray


def fit_forest(feature_matrix: np.ndarray, labels: np.ndarray) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    bin_edges = np.array([_compute_bin_edges(column) for column in feature_matrix.T])
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, feature_matrix.T)
        ]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(_NUM_TREES):
        probs = 1 / (1 + np.exp(-margins))
        features, split_bins, leaves, leaf_idx = _grow_tree(
            bins, labels - probs, probs * (1 - probs)
        )
        trees.append((features, bin_edges[features, split_bins], leaves))
        margins += leaves[leaf_idx]
    return Forest(base_margin, *map(np.array, zip(*trees)))


def predict_margins(forest: Forest, feature_matrix: np.ndarray) -> np.ndarray:
    """Return the predicted log-odds for each row."""
    margins = np.full(len(feature_matrix), forest.base)
    row_idx = np.arange(len(feature_matrix))
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = np.zeros(len(feature_matrix), np.int64)
        for _ in range(_TREE_DEPTH):
            node = (
                2 * node
                + 1
                + (feature_matrix[row_idx, features[node]] > thresholds[node])
            )
        margins += leaves[node - len(features)]
    return margins


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression with the pool adjacent violators algorithm. Empty input gives a constant 0."""
    unique_scores, group_idx = np.unique(scores, return_inverse=True)
    pools = []
    for high, positives, size in zip(
        unique_scores, np.bincount(group_idx, labels), np.bincount(group_idx)
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    breakpoints = {
        bound: positives / size
        for low, high, positives, size in pools
        for bound in (low, high)
    } or {0.0: 0.0}
    return Calibration(
        np.array(list(breakpoints)), np.array(list(breakpoints.values()))
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: midpoints between its distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.append(midpoints, np.full(_BINS - len(midpoints), np.inf))


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return each split's feature and last left bin, the leaf values, and each row's leaf index."""
    n_rows, n_features = bins.shape
    node, features, split_bins = np.zeros(n_rows, np.int64), [], []
    for level in range(_TREE_DEPTH):
        shape = (2**level, n_features, _BINS)
        hist_idx = (
            (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
        ).ravel()
        resid_sum, hess_sum = (
            np.bincount(hist_idx, np.repeat(values, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        score = resid_sum**2 / (hess_sum + _L2_PENALTY) + (
            resid_sum[..., -1:] - resid_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + _L2_PENALTY)
        gain = (score - score[..., -1:]).reshape(2**level, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
        split_bin[gain.max(axis=1) < _MIN_GAIN] = _BINS - 1
        features.append(feature)
        split_bins.append(split_bin)
        node = 2 * node + (bins[np.arange(n_rows), feature[node]] > split_bin[node])
    resid_sum, hess_sum = (
        np.bincount(node, values, 2**_TREE_DEPTH) for values in (residuals, hessians)
    )
    return (
        np.concatenate(features),
        np.concatenate(split_bins),
        _NUM_BINS * resid_sum / (hess_sum + _L2_PENALTY),
        node,
    )
