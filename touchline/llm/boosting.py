"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``. Prediction is thus
vectorised over all rows and trees, with one step per tree level. A node without a split sends all rows left.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation.

    Each tree samples a random ``feature_share`` of the features, so predictions do not rely on a single feature.
    """

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    ridge: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble.

    ``feature`` and ``threshold`` are indexed by tree and internal node. ``leaf`` holds log odds by tree and leaf.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        n_trees, n_internal = self.feature.shape
        tree_idx = np.arange(n_trees)
        row_idx = np.arange(len(features))[:, None]
        node_ids = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            node_ids = (
                2 * node_ids
                + 1
                + (
                    features[row_idx, self.feature[tree_idx, node_ids]]
                    > self.threshold[tree_idx, node_ids]
                )
            )
        return _logistic(
            self.prior + self.leaf[tree_idx, node_ids - n_internal].sum(axis=1)
        )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit the ensemble by minimising logistic loss with Newton steps. With no rows, the model always predicts 0.5."""
    n_internal, (n_rows, n_features) = 2**settings.depth - 1, features.shape
    prior = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    shape = (settings.trees, n_internal)
    model = BoostedTrees(
        prior,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((settings.trees, n_internal + 1)),
    )
    if not n_rows:
        return model
    binned = np.array(
        [
            np.searchsorted(_bin_edges(values, settings.bins), values)
            for values in features.T
        ]
    )
    log_odds = np.full(n_rows, prior)
    rng = np.random.default_rng(settings.seed)
    for tree_idx in range(settings.trees):
        predicted = _logistic(log_odds)
        derivatives = predicted - labels, predicted * (1 - predicted)
        node_ids, feature_ids = (
            np.zeros(n_rows, np.intp),
            rng.permutation(n_features)[
                : math.ceil(settings.feature_share * n_features)
            ],
        )
        for level in range(settings.depth):
            goes_right = np.zeros(n_rows, bool)
            for node_id, feature_id, last_left_bin in _best_splits(
                binned, feature_ids, node_ids, 2**level, derivatives, settings
            ):
                node_rows = np.flatnonzero(node_ids == node_id)
                goes_right[node_rows] = right_mask = (
                    binned[feature_id, node_rows] > last_left_bin
                )
                values, heap_idx = (
                    features[node_rows, feature_id],
                    2**level - 1 + node_id,
                )
                model.feature[tree_idx, heap_idx] = feature_id
                model.threshold[tree_idx, heap_idx] = (
                    values[~right_mask].max() + values[right_mask].min()
                ) / 2
            node_ids = 2 * node_ids + goes_right
        gradient, hessian = (
            np.bincount(node_ids, weights, n_internal + 1) for weights in derivatives
        )
        model.leaf[tree_idx] = (
            -settings.learning_rate * gradient / (hessian + settings.ridge)
        )
        log_odds += model.leaf[tree_idx, node_ids]
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges. Half are quantiles and the rest are evenly spaced, so some fall in gaps between clusters."""
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins // 2 + 1)[1:-1])
    return np.sort(
        np.append(
            quantiles,
            np.linspace(values.min(), values.max(), n_bins - len(quantiles) + 1)[1:-1],
        )
    )


def _best_splits(
    binned: np.ndarray,
    feature_ids: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    derivatives: tuple,
    settings: BoostingSettings,
) -> list[tuple[int, int, int]]:
    """Return the best split of each node in a level as (node, feature, last left bin), if it reaches ``min_gain``.

    ``derivatives`` holds the gradient and Hessian of each row's loss.
    """
    flat_bins = (
        node_ids * settings.bins + binned[feature_id] for feature_id in feature_ids
    )
    histograms = [
        [
            np.bincount(bin_ids, weights, n_nodes * settings.bins)
            for weights in (*derivatives, None)
        ]
        for bin_ids in flat_bins
    ]
    left = (
        np.reshape(histograms, (len(feature_ids), 3, n_nodes, settings.bins))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + settings.ridge) for sums in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid, left_score + right_score - parent_score, -np.inf
    ).reshape(n_nodes, -1)
    best_idx, last_left_bin = np.divmod(gains.argmax(axis=1), settings.bins)
    return [
        (n, feature_ids[best_idx[n]], last_left_bin[n])
        for n in np.flatnonzero(gains.max(axis=1) >= settings.min_gain)
    ]
