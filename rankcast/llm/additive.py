"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair. Cyclic boosting
adds one shallow tree to each table in round-robin order, so that feature order does not bias the learned effects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveParams:
    """Bins per feature, number of interaction pairs, boosting cycles, learning rate and L2 penalty on leaf values."""

    bins: int = 64
    pairs: int = 8
    cycles: int = 60
    pair_cycles: int = 40
    learning_rate: float = 0.1
    l2: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. ``tables`` maps each term's feature indices to its log-odds per bin or bin pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return sigmoid(log_odds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, params: AdditiveParams
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. With empty input, all scores are 0.5."""
    edges = [_compute_bin_edges(values, params.bins) for values in features.T]
    bins, tables = _bin_features(features, edges), {}
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def get_cell_indices(term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        return np.ravel_multi_index([bins[feature] for feature in term], shape), shape

    def fit_next_tree(
        indices: np.ndarray, shape: tuple[int, ...]
    ) -> tuple[np.ndarray, float]:
        probs = sigmoid(log_odds)
        derivatives = (labels - probs, probs * (1 - probs))
        histograms = [
            np.bincount(indices, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        ]
        tree = (_fit_feature_tree if len(shape) == 1 else _fit_pair_tree)(
            *histograms, params.l2
        )
        return tree, float((tree * histograms[0]).sum())

    def boost(terms: Sequence[Term], cycles: int) -> None:
        cells_by_term = {term: get_cell_indices(term) for term in terms}
        for _ in range(cycles):
            for term, (indices, shape) in cells_by_term.items():
                update = params.learning_rate * fit_next_tree(indices, shape)[0]
                tables[term] = tables.get(term, 0) + update
                log_odds[:] += update.ravel()[indices]

    nonconstant_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    boost([(feature,) for feature in nonconstant_features], params.cycles)
    ranked_pairs = sorted(
        combinations(nonconstant_features, 2),
        key=lambda pair: -fit_next_tree(*get_cell_indices(pair))[1],
    )
    boost(ranked_pairs[: params.pairs], params.pair_cycles)
    return AdditiveModel(edges, intercept, tables)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, with finer bins in the tails, where low-quality data lies."""
    distinct = np.unique(values)
    if len(distinct) > max_bins:
        quantiles = (1 - np.cos(np.pi * np.arange(1, max_bins) / max_bins)) / 2
        lower_indices = np.unique(
            np.searchsorted(distinct, np.quantile(values, quantiles, method="lower"))
        )
    else:
        lower_indices = np.arange(len(distinct))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T, strict=True)
    ]


def _split_scores(gradient: np.ndarray, curvature: np.ndarray, l2: float) -> np.ndarray:
    """Score a split after each bin along the last axis. The final entry is the score of not splitting."""
    cum_grad = gradient.cumsum(axis=-1)
    cum_hess = curvature.cumsum(axis=-1)
    return cum_grad**2 / (cum_hess + l2) + (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + l2
    )


def _fit_feature_tree(
    gradient: np.ndarray, curvature: np.ndarray, l2: float, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return the leaf value for each bin."""
    split_index = (
        int(_split_scores(gradient, curvature, l2).argmax()) + 1
        if depth
        else len(gradient)
    )
    if split_index == len(gradient):
        return np.full(split_index, gradient.sum() / (curvature.sum() + l2))
    children = (slice(split_index), slice(split_index, None))
    return np.concatenate(
        [
            _fit_feature_tree(gradient[child], curvature[child], l2, depth - 1)
            for child in children
        ]
    )


def _fit_pair_tree(
    gradient: np.ndarray, curvature: np.ndarray, l2: float
) -> np.ndarray:
    """Fit the best tree that splits on one feature at the root and on the other feature in each child."""

    def fit_rows_first(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        cum_grad = grad.cumsum(axis=0)
        cum_hess = hess.cumsum(axis=0)
        scores = _split_scores(cum_grad, cum_hess, l2).max(axis=1)
        scores += _split_scores(
            cum_grad[-1] - cum_grad, cum_hess[-1] - cum_hess, l2
        ).max(axis=1)
        split_index = int(scores.argmax()) + 1
        tree = np.zeros_like(grad)
        for child in (slice(split_index), slice(split_index, None)):
            tree[child] = _fit_feature_tree(
                grad[child].sum(axis=0), hess[child].sum(axis=0), l2, depth=1
            )
        return tree

    trees = (
        fit_rows_first(gradient, curvature),
        fit_rows_first(gradient.T, curvature.T).T,
    )
    return max(trees, key=lambda tree: (tree * gradient).sum())
