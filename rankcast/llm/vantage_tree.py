"""A vantage-point tree (Yianilos 1993) for batched maximum inner product search.

The inner product is not a metric, so an extra coordinate maps all vectors onto a sphere, where a query's nearest
neighbour is the vector with the largest inner product (Bachrach et al. 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from rankcast.llm.vectors import paired_dot_products, normalise_rows

# Upper bounds on the rounding error of an inner product of unit vectors, and of a distance derived from it.
PRODUCT_ERROR, DISTANCE_ERROR = 1e-12, 1e-5
MAX_PENDING_PAIRS = 1 << 20


class InternalNode(NamedTuple):
    """A split with ``inside`` points at distance <= ``radius`` from the vantage point and ``outside`` points at >=."""

    vantage: int
    radius: float
    inside: InternalNode | np.ndarray
    outside: InternalNode | np.ndarray


class Hits(NamedTuple):
    """Query and neighbour indices with scores, sorted by query then descending score, and the comparison count."""

    queries: np.ndarray
    neighbours: np.ndarray
    scores: np.ndarray
    comparisons: int


class VantageTree:
    def __init__(self, vectors: np.ndarray, leaf_size: int):
        scaled = vectors / np.abs(vectors).max()
        norms = np.linalg.norm(scaled, axis=1)
        self.vectors = vectors
        self.lengths = norms / norms.max()
        self.points = np.column_stack(
            [scaled / norms.max(), np.sqrt(1 - self.lengths**2)]
        )
        self.root = self._grow(
            np.arange(len(vectors)), leaf_size, np.random.default_rng(0)
        )

    def search(
        self, queries: np.ndarray, excluded: np.ndarray, k: int, relaxation: float
    ) -> Hits:
        """Return the top ``k`` vectors for each query, skipping the vector index given for it in ``excluded``.

        By the triangle inequality, the query's distance to a split boundary is a lower bound for all points across
        it. The far subtree is pruned if ``relaxation`` times this bound exceeds the current k-th neighbour distance.
        """
        query_points = np.column_stack(
            [normalise_rows(queries), np.zeros(len(queries))]
        )
        top_scores = np.full((len(queries), k), -np.inf)
        initial_leaf = np.full(len(queries), -1)
        pairs = [np.zeros((2, 0), int)]
        num_pending = 0
        comparisons = 0

        def get_search_radius(query_indices: np.ndarray) -> np.ndarray:
            return (
                _euclidean_distance(top_scores[query_indices, 0]) / relaxation
                + DISTANCE_ERROR
            )

        # The first pass descends without backtracking to give every query an initial pruning radius.
        for radius_fn in (None, get_search_radius):
            for leaf, query_indices in self._visit(
                self.root, query_points, np.arange(len(queries)), radius_fn
            ):
                query_indices = query_indices[initial_leaf[query_indices] != leaf[0]]
                if radius_fn is None:
                    initial_leaf[query_indices] = leaf[0]
                products = query_points[query_indices] @ self.points[leaf].T
                error = PRODUCT_ERROR * self.lengths[leaf]
                allowed = excluded[query_indices, None] != leaf
                lower_bounds = np.hstack(
                    [
                        top_scores[query_indices],
                        np.where(allowed, products - error, -np.inf),
                    ]
                )
                top_scores[query_indices] = np.partition(lower_bounds, -k, axis=1)[
                    :, -k:
                ]
                rows, columns = np.nonzero(
                    allowed & (products + error >= top_scores[query_indices, :1])
                )
                pairs.append(np.stack([query_indices[rows], leaf[columns]]))
                num_pending = num_pending + len(rows)
                comparisons = comparisons + products.size
                if num_pending > MAX_PENDING_PAIRS:
                    pairs = [np.stack(self._rank(queries, np.hstack(pairs), k)[:2])]
                    num_pending = 0
        return Hits(*self._rank(queries, np.hstack(pairs), k), comparisons)

    def _grow(
        self, indices: np.ndarray, leaf_size: int, rng: np.random.Generator
    ) -> InternalNode | np.ndarray:
        if len(indices) <= leaf_size:
            return indices
        # Sample a few candidate vantage points and pick the one with the highest distance variance.
        candidates = rng.choice(indices, 8)
        distances = _euclidean_distance(
            self.points[candidates] @ self.points[indices].T
        )
        best = distances.var(axis=1).argmax()
        near, far = np.array_split(np.argsort(distances[best], kind="stable"), 2)
        radius = (distances[best, near[-1]] + distances[best, far[0]]) / 2
        return InternalNode(
            candidates[best],
            radius,
            *(self._grow(indices[half], leaf_size, rng) for half in (near, far)),
        )

    def _visit(
        self,
        node: InternalNode | np.ndarray,
        query_points: np.ndarray,
        query_indices: np.ndarray,
        radius_fn: Callable | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf with the queries that reach it, crossing splits within the distance from ``radius_fn``."""
        if isinstance(node, np.ndarray):
            yield node, query_indices
            return
        margin = (
            _euclidean_distance(query_points[query_indices] @ self.points[node.vantage])
            - node.radius
        )
        for child, same_side in (
            (node.inside, margin <= 0),
            (node.outside, margin > 0),
        ):
            child_queries = query_indices[
                (
                    same_side | (np.abs(margin) <= radius_fn(query_indices))
                    if radius_fn
                    else same_side
                )
            ]
            if len(child_queries):
                yield from self._visit(child, query_points, child_queries, radius_fn)

    def _rank(
        self, queries: np.ndarray, pairs: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` pairs per query by exact inner product, breaking ties by lowest vector index."""
        scores = paired_dot_products(queries, pairs[0], self.vectors, pairs[1])
        order = np.lexsort((pairs[1], -scores, pairs[0]))
        query_indices = pairs[0, order]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
        ]
        return pairs[0, top_k], pairs[1, top_k], scores[top_k]


def _euclidean_distance(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))
