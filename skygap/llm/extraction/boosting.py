"""Gradient boosting of oblivious (symmetric) decision trees with logistic loss.

All nodes at the same level of an oblivious tree share one split, so scoring a whole batch takes
one comparison per level and one table lookup.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0
# Each tree samples about this many rows, favoring those with large gradients, and this fraction of the features.
_ROWS_PER_TREE = 6000
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class ObliviousTree:
    """A tree with one ``feature > threshold`` split per level and a leaf value for each combination of outcomes."""

    tests: list[tuple[int, float]]
    values: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(features.shape[1], np.uint8)
        for feature, threshold in self.tests:
            leaf_ids += leaf_ids
            leaf_ids += features[feature] > threshold
        return self.values.take(leaf_ids)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs sum to the log-odds of the positive class."""

    trees: list[ObliviousTree]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample in a matrix of shape ``(n_features, n_samples)``."""
        return sum(
            (tree(features) for tree in self.trees),
            np.zeros(features.shape[1], np.float32),
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 200,
    depth: int = 6,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees of depth up to 8 using histogram-based Newton boosting. Training is deterministic."""
    if not len(labels):
        return BoostedTrees([])
    rng = np.random.default_rng(0)
    bin_edges = [_compute_bin_edges(values) for values in features]
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features)],
        np.uint8,
    )
    log_odds, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        # Weight rows by their inverse sampling probability to keep the sums unbiased.
        sample_probs = np.minimum(
            1,
            _ROWS_PER_TREE
            * (np.abs(residuals) + 1e-6)
            / np.sum(np.abs(residuals) + 1e-6),
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_ids = rng.permutation(len(features))[
            : max(1, round(_FEATURE_FRACTION * len(features)))
        ]
        weighted_stats = (
            values[rows] / sample_probs[rows] for values in (residuals, hessians)
        )
        splits, values = _grow_tree(
            bins[feature_ids].take(rows, axis=1), *weighted_stats, depth
        )
        conditions = [
            (int(feature_ids[i]), float(bin_edges[feature_ids[i]][bin_idx]))
            for i, bin_idx in splits
        ]
        fitted_trees.append(
            ObliviousTree(conditions, (learning_rate * values).astype(np.float32))
        )
        log_odds += fitted_trees[-1](features)
    return BoostedTrees(fitted_trees)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: quantiles of all values, and of the distinct values so rare ones can be split off."""
    ordered = np.sort(values)
    quantiles = [
        arr[np.linspace(0, len(arr) - 1, _NUM_BINS // 2).astype(int)]
        for arr in (ordered, np.unique(ordered))
    ]
    second_largest = ordered[max(np.searchsorted(ordered, ordered[-1]) - 1, 0)]
    return np.sort(
        np.append(np.concatenate(quantiles)[1:], (second_largest + ordered[-1]) / 2)
    )


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[tuple[int, int]], np.ndarray]:
    leaf_ids = np.zeros(bins.shape[1], np.intp)
    splits = []
    for level in range(depth):
        hist_idx = leaf_ids * _NUM_BINS + bins
        cum_grad, cum_hess = (
            np.array(
                [
                    np.bincount(idx, values, _NUM_BINS << level).reshape(-1, _NUM_BINS)
                    for idx in hist_idx
                ]
            ).cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_gains = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _L2_PENALTY
        )
        gains = (cum_grad**2 / (cum_hess + _L2_PENALTY) + right_gains).sum(axis=1)
        best_feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((best_feature, best_bin))
        leaf_ids = 2 * leaf_ids + (bins[best_feature] > best_bin)
    return splits, np.bincount(leaf_ids, residuals, 2**depth) / (
        np.bincount(leaf_ids, hessians, 2**depth) + _L2_PENALTY
    )
