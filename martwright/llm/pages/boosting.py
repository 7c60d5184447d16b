"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. Routing a whole batch to its leaves takes one
vectorized comparison per level, which makes it cheap to score every node of every page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.random import Generator

NUM_BINS = 32
ROWS_PER_TREE = 4_000
# Fraction of features sampled as split candidates at each level.
FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class ObliviousTree:
    """A tree whose level i sets one bit of the leaf index if feature ``features[i]`` exceeds ``thresholds[i]``."""

    features: tuple[int, ...]
    thresholds: tuple[float, ...]
    leaves: np.ndarray

    def leaf_of(self, features: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(features.shape[1], np.uint8)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf_ids = leaf_ids + leaf_ids + (features[feature] > threshold)
        return leaf_ids


def predict_log_odds(trees: list[ObliviousTree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's predicted log odds for each column of ``features[feature, row]``."""
    return sum(tree.leaves.take(tree.leaf_of(features)) for tree in trees)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 150,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_reg: float = 5.0,
) -> list[ObliviousTree]:
    """Fit ``count`` trees, minimising the logistic loss with Newton steps.

    Each tree's splits are chosen on rows sampled in proportion to their absolute residual. Its leaf values are fitted
    on all rows.
    """
    rng = np.random.default_rng(0)
    bin_edges = [_compute_bin_edges(values) for values in features]
    bins = np.array(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for edges, values in zip(bin_edges, features)
        ]
    )
    trees, scores = [], np.zeros(len(labels))
    for _ in range(count):
        probs = 1 / (1 + np.exp(-scores))
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sample_probs = np.minimum(
            ROWS_PER_TREE
            * (np.abs(residuals) + 1e-9)
            / (np.abs(residuals) + 1e-9).sum(),
            1,
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sample = (
            bins[:, sampled],
            residuals[sampled] / sample_probs[sampled],
            hessians[sampled] / sample_probs[sampled],
        )
        splits = _find_best_splits(*sample, depth, l2_reg, rng)
        thresholds = tuple(
            bin_edges[feature][min(split_bin, len(bin_edges[feature]) - 1)]
            for feature, split_bin in splits
        )
        tree = ObliviousTree(
            tuple(feature for feature, _ in splits),
            thresholds,
            np.empty(2**depth, np.float32),
        )
        leaf_ids = tree.leaf_of(features).astype(np.intp)
        steps = np.bincount(leaf_ids, residuals, 2**depth) / (
            np.bincount(leaf_ids, hessians, 2**depth) + l2_reg
        )
        tree.leaves[:] = learning_rate * steps
        scores += tree.leaves[leaf_ids]
        trees.append(tree)
    return trees


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) < NUM_BINS:
        return distinct
    return np.unique(
        np.quantile(values, np.linspace(0, 1, NUM_BINS - 1), method="lower")
    )


def _find_best_splits(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2_reg: float,
    rng: Generator,
) -> list[tuple[int, int]]:
    """For each level, return the feature and the bin to split after that most reduce the loss across all leaves."""
    splits = []
    leaf_ids = np.zeros(len(residuals), np.intp)
    for level in range(depth):
        candidates = rng.permutation(len(bins))[
            : max(round(FEATURE_FRACTION * len(bins)), 1)
        ]
        shape = (len(candidates), 2**level, NUM_BINS)
        hist_indices = (
            (np.arange(len(candidates))[:, None] * 2**level + leaf_ids) * NUM_BINS
            + bins[candidates]
        ).ravel()
        cum_residual, cum_hessian = (
            np.bincount(hist_indices, np.tile(values, len(candidates)), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + l2_reg
        )
        best, split_bin = divmod(
            int(
                (cum_residual**2 / (cum_hessian + l2_reg) + right_gain)
                .sum(axis=1)
                .argmax()
            ),
            NUM_BINS,
        )
        splits.append((int(candidates[best]), split_bin))
        leaf_ids = 2 * leaf_ids + (bins[candidates[best]] > split_bin)
    return splits
