"""Split finding and tree growth from residual histograms (Friedman 2001; Chen and Guestrin 2016).

Naive best-first growth needs one pass over the data per leaf. Instead, each pass evaluates every leaf
that best-first growth could still reach given the gains known so far. This produces the same tree
in roughly one pass per level.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rankcast.learning.binning import CategoryBins, FeatureBins, histogram_offsets
from rankcast.learning.params import TreeParams
from rankcast.trees.ensemble import Node, Split, Tree

# Gains below this fraction of the parent node's score are treated as rounding error.
GAIN_TOLERANCE = 1e-12


def soft_threshold(residual_sum, params: TreeParams):
    """Apply L1 regularisation to a residual sum."""
    return np.sign(residual_sum) * np.maximum(
        np.abs(residual_sum) - params.lambda_l1, 0
    )


def node_score(cover, residual_sum, params: TreeParams):
    return soft_threshold(residual_sum, params) ** 2 / (
        np.maximum(cover, 1) + params.lambda_l2
    )


def leaf_value(cover: float, residual_sum: float, params: TreeParams) -> float:
    return float(
        params.learning_rate
        * soft_threshold(residual_sum, params)
        / (max(cover, 1) + params.lambda_l2)
    )


class SplitResult(NamedTuple):
    """A node's row count, residual sum and best split, if any. ``sides`` holds the count and sum of each child."""

    cover: float
    total: float
    gain: float = 0.0
    split: Split | None = None
    sides: Sequence[Sequence[float]] = ()


class SplitFinder:
    """Finds a node's best split among the sampled (``offered``) features, using only that node's histogram."""

    def __init__(self, bins: FeatureBins, offered: Sequence[int], params: TreeParams):
        self._bins = bins
        self._offered = offered
        self._params = params
        self._starts = histogram_offsets(bins)
        self._categorical = [i for i in offered if isinstance(bins[i], CategoryBins)]
        split_codes = [bins[i].cut_codes(params.max_bin) for i in offered]
        self._cut_codes = np.concatenate(split_codes)
        self._cut_features = np.repeat(offered, [len(codes) for codes in split_codes])

    def choose(self, histograms: np.ndarray) -> list[SplitResult]:
        """Return each node's best split, trying missing values on the right and left. Ties go to the first candidate.

        Args:
            histograms: Row counts and residual sums, each indexed by node and bin. Modified in place.
        """
        node_totals = histograms[:, :, self._cells_of(self._offered[0])].sum(
            axis=2, keepdims=True
        )
        results = [
            SplitResult(cover, total)
            for cover, total in node_totals[:, :, 0].T.tolist()
        ]
        if not len(self._cut_codes):
            return results
        min_rows = self._params.min_category_rows
        rankings = {
            i: _rank_categories(histograms[:, :, self._cells_of(i)], min_rows)
            for i in self._categorical
        }
        cumulative = histograms.cumsum(axis=2)
        missing_bins = self._starts[self._cut_features]
        non_missing = (
            cumulative[:, :, missing_bins + self._cut_codes]
            - cumulative[:, :, missing_bins]
        )
        left = np.stack(
            [non_missing, non_missing + histograms[:, :, missing_bins]], axis=3
        ).reshape(2, len(results), -1)
        right = node_totals - left
        parent_score = node_score(*node_totals, self._params)
        gains = (
            node_score(*left, self._params)
            + node_score(*right, self._params)
            - parent_score
        )
        gains[np.minimum(left[0], right[0]) < self._params.min_data_in_leaf] = 0

        for row, best in enumerate(gains.argmax(axis=1)):
            if gains[row, best] <= GAIN_TOLERANCE * (1 + parent_score[row, 0]):
                continue
            split_idx, missing_left = divmod(best, 2)
            feature_idx = self._cut_features[split_idx]
            code = self._cut_codes[split_idx]
            feature_bins = self._bins[feature_idx]
            child_stats = [left[:, row, best].tolist(), right[:, row, best].tolist()]
            if feature_idx in rankings:
                # Unseen categories are treated as missing and go right, so the side without missing values goes left.
                ranked, names = rankings[feature_idx][row], list(feature_bins.codes)
                left_indices = ranked[code:] if missing_left else ranked[:code]
                child_stats = child_stats[::-1] if missing_left else child_stats
                split = Split(
                    feature_bins.feature,
                    categories=tuple(sorted(names[k] for k in left_indices if k >= 0)),
                )
            else:
                split = Split(
                    feature_bins.feature,
                    float(feature_bins.edges[code - 1]),
                    None,
                    bool(missing_left),
                )
            results[row] = results[row]._replace(
                gain=float(gains[row, best]), split=split, sides=child_stats
            )
        return results

    def _cells_of(self, feature_idx: int) -> slice:
        return slice(self._starts[feature_idx], self._starts[feature_idx + 1])


@dataclass(eq=False)
class _CandidateNode:
    """A node that may be included in the tree. ``measured`` is set once its best split, if any, has been found."""

    cover: float = 0.0
    total: float = 0.0
    depth: int = 0
    measured: bool = False
    histogram: np.ndarray | None = None
    gain: float = 0.0
    split: Split | None = None
    children: tuple[_CandidateNode, ...] = ()


class TreeGrower:
    """Grows one tree. Call ``adopt`` with the best splits of ``open_leaves`` until ``tree()`` has none left.

    If histograms fit in memory, call ``absorb`` instead, which needs only the histograms of ``smaller_leaves``.
    """

    def __init__(self, bins: FeatureBins, offered: Sequence[int], params: TreeParams):
        self._finder = SplitFinder(bins, offered, params)
        self._params = params
        self._nodes = [_CandidateNode()]
        self._parents: list[_CandidateNode] = []
        self._opening: list[_CandidateNode] = []
        self.open_leaves, self.smaller_leaves = [0], [0]

    def tree(self, offset: float = 0.0) -> Tree:
        """Return the current tree, with ``offset`` added to its leaf values. Nodes are indexed in creation order."""
        left_child = {node: 2 * i + 1 for i, node in enumerate(self._parents)}
        return tuple(
            (
                Node(
                    int(node.cover),
                    0.0,
                    node.split,
                    left_child[node],
                    left_child[node] + 1,
                    node.gain,
                )
                if node in left_child
                else Node(
                    int(node.cover),
                    offset + leaf_value(node.cover, node.total, self._params),
                )
            )
            for node in self._nodes
        )

    def adopt(self, split_results: Sequence[SplitResult]) -> None:
        """Record the best split of each open leaf and update the tree."""
        for node_idx, result in zip(self.open_leaves, split_results, strict=True):
            node = self._nodes[node_idx]
            node.cover, node.total, node.gain, node.split, child_stats = result
            node.measured, node.children = True, tuple(
                _CandidateNode(cover, total, node.depth + 1)
                for cover, total in child_stats
            )
        self._spend_leaf_budget()

    def absorb(self, histograms: np.ndarray) -> None:
        """Update the tree from the smaller leaves' histograms, using histogram subtraction for their siblings."""
        if not self._opening:
            self._nodes[0].histogram = histograms[:, 0]
        for i, parent in enumerate(self._opening):
            smaller, larger = _sort_by_cover(parent.children)
            smaller.histogram, larger.histogram = (
                histograms[:, i],
                parent.histogram - histograms[:, i],
            )
            parent.histogram = None
        leaf_histograms = np.stack(
            [self._nodes[node_idx].histogram for node_idx in self.open_leaves], axis=1
        )
        self.adopt(self._finder.choose(leaf_histograms))

    def _is_open(self, node: _CandidateNode) -> bool:
        below_max_depth = (
            self._params.max_depth < 1 or node.depth < self._params.max_depth
        )
        return (
            not node.measured
            and below_max_depth
            and node.cover >= 2 * self._params.min_data_in_leaf
        )

    def _spend_leaf_budget(self) -> None:
        """Replay best-first growth with the known gains, and record which leaves still need evaluating."""
        root = self._nodes[0]
        max_splits = self._params.num_leaves - 1
        self._nodes, self._parents = [root], []
        queue = [(-root.gain, 0)] if root.split else []
        while queue and len(self._parents) < max_splits:
            parent = self._nodes[heapq.heappop(queue)[1]]
            self._parents.append(parent)
            for child in parent.children:
                if child.split:
                    heapq.heappush(queue, (-child.gain, len(self._nodes)))
                self._nodes.append(child)
        self._opening = [
            parent
            for parent in self._parents[: max_splits - 1]
            if any(map(self._is_open, parent.children))
        ]
        indices = {node: node_idx for node_idx, node in enumerate(self._nodes)}
        self.open_leaves = [
            indices[node]
            for parent in self._opening
            for node in filter(self._is_open, parent.children)
        ]
        self.smaller_leaves = [
            indices[_sort_by_cover(parent.children)[0]] for parent in self._opening
        ]


def _sort_by_cover(nodes: Sequence[_CandidateNode]) -> list[_CandidateNode]:
    return sorted(nodes, key=lambda node: node.cover)


def _rank_categories(histograms: np.ndarray, min_rows: int) -> np.ndarray:
    """Sort categorical bins by mean residual so that they can be split like numeric bins (Fisher 1958).

    Modifies ``histograms`` in place and merges rare categories into the missing bin. Returns each node's
    category indices in sorted order, with -1 for rare categories.
    """
    categories = histograms[:, :, 1:]
    is_frequent = categories[0] >= min_rows
    histograms[:, :, 0] += (categories * ~is_frequent).sum(axis=2)
    order = np.where(
        is_frequent, categories[1] / categories[0].clip(min=1), np.inf
    ).argsort(axis=1, kind="stable")
    categories[:] = np.take_along_axis(categories * is_frequent, order[None], axis=2)
    return np.where(np.take_along_axis(is_frequent, order, axis=1), order, -1)
