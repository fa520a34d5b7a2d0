"""Gradient-boosted trees with isotonic calibration, fitted on the feature matrix of a bounded sample."""

from dataclasses import dataclass

import numpy as np

TREES = 60
DEPTH = 4
LEARNING_RATE = 0.2
RIDGE = 2.0
BINS = 64


@dataclass(frozen=True)
class ObliviousTree:
    """A symmetric decision tree: all nodes at a level share one split, whose outcome is one bit of the leaf index."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        split_bits = X[:, self.features] > self.thresholds
        return self.leaves[split_bits @ (1 << np.arange(len(self.features)))]


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble whose summed margin is mapped to a probability by a non-decreasing, piecewise linear curve."""

    trees: list[ObliviousTree]
    margins: np.ndarray
    probabilities: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        return np.interp(
            predict_margin(self.trees, X), self.margins, self.probabilities
        )


def fit_calibrated(
    X: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> CalibratedTrees:
    """Fit boosted trees on all rows and calibrate them on out-of-fold margins."""
    oof_margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        if not held_out.all():
            oof_margins[held_out] = predict_margin(
                fit_boosted_trees(X[~held_out], labels[~held_out]), X[held_out]
            )
    return CalibratedTrees(
        fit_boosted_trees(X, labels), *fit_isotonic(oof_margins, labels)
    )


def predict_margin(trees: list[ObliviousTree], X: np.ndarray) -> np.ndarray:
    """Return the ensemble's log-odds for each row."""
    return sum(tree.predict(X) for tree in trees)


def fit_boosted_trees(X: np.ndarray, labels: np.ndarray) -> list[ObliviousTree]:
    """Fit trees by Newton boosting on the logistic loss, subsampling half of the features for each tree."""
    thresholds = np.array([_compute_bin_thresholds(column) for column in X.T])
    bins = np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, X.T)
        ]
    )
    rng = np.random.default_rng(0)
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(TREES):
        probs = 1 / (1 + np.exp(-margins))
        subset = rng.permutation(len(thresholds))[: (len(thresholds) + 1) // 2]
        features, split_bins, leaves = _grow_tree(
            bins[subset], labels - probs, probs * (1 - probs)
        )
        trees.append(
            ObliviousTree(
                subset[features],
                thresholds[subset[features], split_bins],
                LEARNING_RATE * leaves,
            )
        )
        margins += trees[-1].predict(X)
    return trees


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return `BINS` sorted thresholds between a feature's distinct values; the last is infinity."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[list[int], list[int], np.ndarray]:
    """Grow one tree. Return each level's best feature and split bin (the last to go left), and the leaf values."""
    node_ids = np.zeros(len(residuals), np.int64)
    features = []
    split_bins = []
    for level in range(DEPTH):
        hist_idx = node_ids * BINS + bins
        left_sum = _cumulative_histogram(hist_idx, residuals, 1 << level)
        left_hess = _cumulative_histogram(hist_idx, hessians, 1 << level)
        right_sum = left_sum[..., -1:] - left_sum
        right_hess = left_hess[..., -1:] - left_hess
        gain = (
            left_sum**2 / (left_hess + RIDGE) + right_sum**2 / (right_hess + RIDGE)
        ).sum(axis=1)
        feature, split_bin = divmod(int(gain.argmax()), BINS)
        node_ids += (bins[feature] > split_bin) << level
        features.append(feature)
        split_bins.append(split_bin)
    leaves = np.bincount(node_ids, residuals, 1 << DEPTH) / (
        np.bincount(node_ids, hessians, 1 << DEPTH) + RIDGE
    )
    return features, split_bins, leaves


def _cumulative_histogram(
    hist_idx: np.ndarray, values: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the cumulative sum of `values` over bins, indexed by feature, node and bin."""
    histograms = np.array(
        [np.bincount(indices, values, num_nodes * BINS) for indices in hist_idx]
    )
    return histograms.reshape(len(hist_idx), num_nodes, BINS).cumsum(axis=2)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return the curve's knots."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, pooled_positives, pooled_count = pools.pop()
            positives, count = positives + pooled_positives, count + pooled_count
        pools.append((low, high, positives, count))
    knots = {
        score: positives / count
        for low, high, positives, count in pools
        for score in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))
