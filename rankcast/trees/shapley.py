"""Exact path-dependent Shapley values (Lundberg et al. 2018) for a batch of rows inside a task.

A leaf's worth is its value times one factor per feature on its path. A known feature's factor is 1 if
the row passes all of that feature's tests on the path and 0 if not; an unknown feature's is the share
of training rows that passed them. For such a product the Shapley value is the integral of a
polynomial (Owen 1972), which Gauss-Legendre quadrature gives exactly. So is the interaction of two features.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

from rankcast.trees.ensemble import Split, Tree, breadth_first_order
from rankcast.trees.routing import FeatureBatch


def compute_shap_values(
    trees: Iterable[Tree], batch: FeatureBatch, features: Sequence[str]
) -> np.ndarray:
    """One row per input row and one column per feature."""
    return _values(trees, batch, features, 1)


def compute_shap_interactions(
    trees: Iterable[Tree], batch: FeatureBatch, features: Sequence[str]
) -> np.ndarray:
    """One row per input row and one column per pair of features, in the order of ``itertools.combinations``."""
    return _values(trees, batch, features, 2)


def compute_shap_bounds(trees: Iterable[Tree]) -> Counter[str]:
    """Per feature, a size that no row's contribution can exceed.

    Knowing a feature only moves weight between the leaves below one of its splits.
    """
    limits = Counter()
    for tree in trees:
        low = [node.value for node in tree]
        high = [node.value for node in tree]
        widest = Counter()
        for at in reversed(breadth_first_order(tree)):
            if (node := tree[at]).split:
                low[at], high[at] = min(low[node.left], low[node.right]), max(
                    high[node.left], high[node.right]
                )
                widest[node.split.feature] = max(
                    widest[node.split.feature], high[at] - low[at]
                )
        limits += widest
    return limits


def _values(
    trees: Iterable[Tree], batch: FeatureBatch, features: Sequence[str], size: int
) -> np.ndarray:
    places = {
        frozenset(team): at for at, team in enumerate(combinations(features, size))
    }
    totals = np.zeros((len(places), batch.size))
    rules = {}
    for tree in trees:
        decisions = {
            node.split: batch.goes_left(node.split) for node in tree if node.split
        }
        if decisions:
            examples, kinds = _deduplicate_decision_patterns(
                decisions.values(), batch.size
            )
            decisions = {
                split: left.take(examples) for split, left in decisions.items()
            }
            for team, values in _compute_tree_shap_values(
                tree, decisions, len(examples), size, rules
            ).items():
                totals[places[team]] += values.take(kinds)
    return totals.T


def _deduplicate_decision_patterns(
    decisions: Iterable[np.ndarray], rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rows that no split tells apart are explained once: one example per kind, and each row's kind."""
    kinds = np.zeros(rows, np.int64)
    pending = list(decisions)
    for start in range(0, len(pending), 32):
        bits = np.zeros(rows, np.uint32)
        for left in pending[start : start + 32]:
            bits += bits + left
        kinds = (
            pa.array(kinds << 32 | bits)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    examples = np.empty(kinds.max() + 1, np.intp)
    examples[kinds] = np.arange(rows)
    return examples, kinds


def _compute_tree_shap_values(
    tree: Tree, decisions: dict[Split, np.ndarray], rows: int, size: int, rules: dict
) -> dict:
    result = defaultdict(lambda: np.zeros(rows))
    bits = np.min_scalar_type((1 << len({split.feature for split in decisions})) - 1)
    # Each entry: a node; for each feature on the way there, the training share that passed its tests; and
    # for each row, one bit per such feature that is set if the row failed one of them.
    stack = [(0, {}, np.zeros(rows, bits))]
    while stack:
        at, shares, failed = stack.pop()
        node = tree[at]
        if node.split:
            feature = node.split.feature
            left = decisions[node.split]
            bit = np.array(1 << [*shares, feature].index(feature), bits)
            for child, fails in ((node.left, left ^ 1), (node.right, left)):
                share = shares.get(feature, 1.0) * tree[child].cover / node.cover
                stack.append((child, shares | {feature: share}, failed | fails * bit))
            continue
        depth = len(shares)
        if depth < size:
            continue
        if 1 << depth < rows:
            patterns = np.arange(1 << depth, dtype=bits)
            chosen = failed.astype(np.intp)
        else:
            patterns, chosen = np.unique(failed, return_inverse=True)
        if depth not in rules:
            rules[depth] = np.polynomial.legendre.leggauss((depth + 1) // 2)
        passed = patterns >> np.arange(depth, dtype=bits)[:, None] & 1 == 0
        unknown = np.array(list(shares.values()))[:, None]
        worth = node.value * _compute_product_game_values(
            unknown, passed, size, *rules[depth]
        )
        for team, values in zip(combinations(shares, size), worth):
            result[frozenset(team)] += values.take(chosen)
    return result


def _compute_product_game_values(
    unknown: np.ndarray,
    known: np.ndarray,
    size: int,
    points: np.ndarray,
    weights: np.ndarray,
):
    """By team of ``size`` features and by pattern, the values of a product of factors that are unknown or known."""
    change = known - unknown
    factors = unknown + change * (points[:, None, None] + 1) / 2
    weighted = factors.prod(axis=1, keepdims=True) * weights[:, None, None] / (2 * size)
    teams = np.array(list(combinations(range(len(known)), size)))
    return (weighted * (change / factors)[:, teams].prod(axis=2)).sum(axis=0)
