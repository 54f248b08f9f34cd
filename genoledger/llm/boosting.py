"""Gradient-boosted trees with isotonic calibration, fitted on a dense feature matrix of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 64
_RIDGE = 1.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(feature_matrix))[:, None]
        node = np.zeros((len(feature_matrix), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    feature_matrix[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. Each level's splits come from one gradient histogram."""
    num_rows, num_features = feature_matrix.shape
    edges = np.array([_compute_bin_edges(column) for column in feature_matrix.T])
    bins = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, feature_matrix.T)
        ]
    )
    global_bins = bins + _BINS * np.arange(num_features)
    prior = float(np.log((labels.sum() + 0.5) / (num_rows - labels.sum() + 0.5)))
    splits_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(splits_shape, np.int64),
        np.zeros(splits_shape),
        np.zeros((trees, 2**depth)),
    )
    log_odds = np.full(num_rows, prior)
    for tree in range(trees):
        probability = _sigmoid(log_odds)
        residual, hessian = labels - probability, probability * (1 - probability)
        node = np.zeros(num_rows, np.int64)
        for num_nodes in 2 ** np.arange(depth):
            histogram_indices = (
                global_bins + node[:, None] * num_features * _BINS
            ).ravel()
            histograms = (
                np.bincount(
                    histogram_indices,
                    np.repeat(weights, num_features),
                    num_nodes * num_features * _BINS,
                )
                for weights in (residual, hessian)
            )
            feature, split_bin = _find_best_splits(
                *(
                    histogram.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)
                    for histogram in histograms
                )
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (
                bins[np.arange(num_rows), feature[node]] > split_bin[node]
            )
        leaf_residual, leaf_hessian = (
            np.bincount(node, weights, 2**depth) for weights in (residual, hessian)
        )
        model.leaves[tree] = learning_rate * leaf_residual / (leaf_hessian + _RIDGE)
        log_odds += model.leaves[tree, node]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between observed values. The last is infinite, meaning "do not split"."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.concatenate([midpoints, np.full(_BINS - len(midpoints), np.inf)])


def _find_best_splits(
    left_residual: np.ndarray, left_hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child, given cumulative histograms."""
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (left_hessian + _RIDGE) + right_residual**2 / (
        right_hessian + _RIDGE
    )
    return np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), _BINS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA) and return its knots."""
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float, float]] = []
    for high, positives, count in zip(
        unique_scores, np.bincount(score_indices, labels), np.bincount(score_indices)
    ):
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= positives / count:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    knots = {
        score: positives / count
        for low, high, positives, count in pools
        for score in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


class CalibratedTrees(NamedTuple):
    """One ensemble per fold, and the calibration curve that maps their mean log-odds to a probability."""

    ensembles: list[BoostedTrees]
    curve: tuple[np.ndarray, np.ndarray]

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        return np.interp(
            np.mean(
                [ensemble.log_odds(feature_matrix) for ensemble in self.ensembles],
                axis=0,
            ),
            *self.curve,
        )


def fit_calibrated(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    trees: int,
    depth: int,
) -> CalibratedTrees:
    """Fit one ensemble per fold and calibrate on out-of-fold scores. With no training rows, all probabilities are 0."""
    if not len(labels):
        return CalibratedTrees(
            [fit_trees(feature_matrix, labels, 0, depth)], (np.zeros(1), np.zeros(1))
        )
    ensembles, oof_scores = [], np.zeros(len(labels))
    for fold in np.unique(folds):
        ensembles.append(
            fit_trees(
                feature_matrix[folds != fold], labels[folds != fold], trees, depth
            )
        )
        oof_scores[folds == fold] = ensembles[-1].log_odds(
            feature_matrix[folds == fold]
        )
    return CalibratedTrees(ensembles, fit_isotonic(oof_scores, labels))
