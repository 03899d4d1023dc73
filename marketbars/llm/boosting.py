"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays.

Split gain follows Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    At node ``k``, a sample moves to node ``2k + 2`` if its feature ``features[k]`` exceeds
    ``thresholds[k]``, and to ``2k + 1`` otherwise. Nodes without a split have infinite thresholds.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Fit to 0/1 labels by minimising logistic loss. With no samples, predictions are 0.5."""
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                col_edges.searchsorted(values)
                for col_edges, values in zip(edges, samples.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        margins = np.full(len(labels), bias)
        rng = np.random.default_rng(params.seed)
        trees = []
        for _ in range(params.n_trees):
            feature_subset = rng.permutation(len(edges))[
                : 1 + int(params.feature_share * len(edges))
            ]
            probs = _sigmoid(margins)
            gradients = probs - labels
            hessians = probs * (1 - probs)
            features, bins, leaves, leaf_ids = _grow_tree(
                binned[feature_subset], gradients, hessians, params
            )
            margins += leaves[leaf_ids]
            trees.append(
                (
                    feature_subset[features],
                    edges[feature_subset[features], bins],
                    leaves,
                )
            )
        return cls(bias, *map(np.array, zip(*trees)))

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorised over samples and trees at each level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper edges of approximate quantile bins, midway between values, padded with inf."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = counts.cumsum()[:-1] * _BINS // max(len(values), 1)
    bin_ends = np.flatnonzero(np.diff(quantiles, prepend=0))
    edges = np.full(_BINS, np.inf)
    edges[: len(bin_ends)] = (distinct[bin_ends] + distinct[bin_ends + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Return one tree's split features, last left bins, leaf values and per-sample leaf indices."""
    sample_ids, nodes = np.arange(len(gradients)), np.zeros(len(gradients), np.int64)
    features, bins = [], []
    for level in range(params.depth):
        indices = (
            nodes * len(binned) + np.arange(len(binned))[:, None]
        ) * _BINS + binned
        shape = (1 << level, len(binned), _BINS)
        grad_sum, hess_sum = (
            _cumulative_histograms(indices, weights, shape)
            for weights in (gradients, hessians)
        )
        right_grad = grad_sum[..., -1:] - grad_sum
        right_hess = hess_sum[..., -1:] - hess_sum
        gain = grad_sum**2 / (hess_sum + params.l2)
        gain += right_grad**2 / (right_hess + params.l2)
        # The last bin sends all samples left (no split). Prefer it unless a real split is better.
        gain[..., -1] += 1e-9
        feature, split_bin = np.divmod(gain.reshape(shape[0], -1).argmax(axis=1), _BINS)
        nodes = 2 * nodes + (binned[feature[nodes], sample_ids] > split_bin[nodes])
        features.append(feature)
        bins.append(split_bin)
    grad_sum, hess_sum = (
        np.bincount(nodes, weights, 1 << params.depth)
        for weights in (gradients, hessians)
    )
    leaves = -params.learning_rate * grad_sum / (hess_sum + params.l2)
    return np.concatenate(features), np.concatenate(bins), leaves, nodes


def _cumulative_histograms(
    indices: np.ndarray, weights: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    histograms = np.bincount(
        indices.ravel(), np.tile(weights, len(indices)), np.prod(shape)
    )
    return histograms.reshape(shape).cumsum(axis=2, dtype=float)
