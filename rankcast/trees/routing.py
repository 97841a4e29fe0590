"""Vectorized tree traversal for a batch of rows within a Spark task.

Near the root, rows are partitioned between the children, so the cost per row scales with tree depth. In a small
subtree it is faster to evaluate every split on all of the subtree's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from rankcast.trees.ensemble import Node, Split, Tree, breadth_first_order

# Maximum number of split results cached per batch, since the same splits recur across trees.
SPLIT_CACHE_SIZE = 512
SMALL_SUBTREE_NODES = 63

# Returns a uint8 mask over the given rows (all rows if None): 1 if the row goes left at the split, else 0.
GoesLeft = Callable[[Split, np.ndarray | None], np.ndarray]


class ColumnCache(dict):
    """Column arrays by name. Caches the latest row selection, since all splits in a subtree read the same rows."""

    _rows = None

    def of(self, name: str, rows: np.ndarray | None) -> np.ndarray:
        if rows is None:
            return self[name]
        if rows is not self._rows:
            self._rows, self._gathered = rows, {}
        if name not in self._gathered:
            self._gathered[name] = self[name].take(rows)
        return self._gathered[name]


class FeatureBatch:
    """A batch of feature values from Spark: doubles and strings, with nulls for missing values."""

    def __init__(self, batch: pa.RecordBatch):
        self.size = batch.num_rows
        self._values = ColumnCache()
        self._codes = {}
        self._compared = {}
        for name, values in zip(batch.schema.names, batch.columns):
            if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
                encoded = values.dictionary_encode(null_encoding="encode")
                self._codes[name] = {
                    value: code
                    for code, value in enumerate(encoded.dictionary.to_pylist())
                }
                values = encoded.indices.cast(pa.int64())
            self._values[name] = values.to_numpy(zero_copy_only=False)

    def goes_left(self, split: Split, rows: np.ndarray | None = None) -> np.ndarray:
        values = self._values.of(split.feature, rows)
        if split.categories is not None:
            codes = self._codes[split.feature]
            left_categories = (
                (*split.categories, None) if split.default_left else split.categories
            )
            left_mask = np.zeros(len(codes), np.uint8)
            left_mask[
                [codes[category] for category in left_categories if category in codes]
            ] = 1
            return left_mask.take(values)
        if rows is None and split in self._compared:
            return self._compared[split]
        # Missing numeric values arrive as NaN, for which both comparisons are false.
        left_mask = (
            ~(values > split.threshold)
            if split.default_left
            else values <= split.threshold
        ).view(np.uint8)
        if rows is None and len(self._compared) < SPLIT_CACHE_SIZE:
            self._compared[split] = left_mask
        return left_mask

    def scores(self, trees: Iterable[Tree]) -> np.ndarray:
        return raw_scores(trees, self.goes_left, np.zeros(self.size))


def find_leaf_indices(tree: Tree, goes_left: GoesLeft, rows: int) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    index_type = np.min_scalar_type(len(tree)).type
    if (
        len(tree) <= SMALL_SUBTREE_NODES
        or (sizes := _subtree_sizes(tree))[0] <= SMALL_SUBTREE_NODES
    ):
        return np.broadcast_to(
            _evaluate_subtree_splits(tree, goes_left, index_type, 0, None), rows
        )
    leaf_indices = np.empty(rows, index_type)
    stack = [(0, np.arange(rows))]
    while stack:
        node_idx, row_idx = stack.pop()
        if sizes[node_idx] <= SMALL_SUBTREE_NODES:
            leaf_indices[row_idx] = _evaluate_subtree_splits(
                tree, goes_left, index_type, node_idx, row_idx
            )
        else:
            mask = goes_left(tree[node_idx].split, row_idx if node_idx else None).view(
                bool
            )
            stack += [
                (tree[node_idx].left, row_idx.compress(mask)),
                (tree[node_idx].right, row_idx.compress(~mask)),
            ]
    return leaf_indices


def _evaluate_subtree_splits(
    tree: Tree,
    goes_left: GoesLeft,
    index_type: type,
    node_idx: int,
    row_idx: np.ndarray | None,
):
    """Return each row's leaf index by evaluating every split in the subtree.

    Defined at module level because a recursive closure would form a reference cycle and keep the rows in memory
    until the next garbage collection.
    """
    node = tree[node_idx]
    if not node.split:
        return index_type(node_idx)
    left = _evaluate_subtree_splits(tree, goes_left, index_type, node.left, row_idx)
    right = _evaluate_subtree_splits(tree, goes_left, index_type, node.right, row_idx)
    # A branchless select is much faster than np.where, which branches on every row.
    return right ^ (left ^ right) * goes_left(node.split, row_idx)


def prune_to_leaves(tree: Tree, leaves: Iterable[int]) -> Tree:
    """Keep only the splits on the paths to ``leaves``. Other rows stop early, and node indices are preserved."""
    required = set(leaves)
    for node_idx in reversed(breadth_first_order(tree)):
        if tree[node_idx].left in required or tree[node_idx].right in required:
            required.add(node_idx)
    return tuple(
        node if node_idx in required else Node(node.cover)
        for node_idx, node in enumerate(tree)
    )


def _subtree_sizes(tree: Tree) -> list[int]:
    sizes = [1] * len(tree)
    for node_idx in reversed(breadth_first_order(tree)):
        if tree[node_idx].split:
            sizes[node_idx] += sizes[tree[node_idx].left] + sizes[tree[node_idx].right]
    return sizes


def _predict_tree(tree: Tree, goes_left: GoesLeft, rows: int) -> np.ndarray:
    return np.array([node.value for node in tree]).take(
        find_leaf_indices(tree, goes_left, rows)
    )


def raw_scores(
    trees: Iterable[Tree], goes_left: GoesLeft, start: np.ndarray
) -> np.ndarray:
    """Return ``start`` plus the tree outputs, summed in order so that identical rows get identical scores."""
    scores = start.copy()
    for tree in trees:
        scores += _predict_tree(tree, goes_left, len(scores))
    return scores


def staged_scores(
    trees: Iterable[Tree], goes_left: GoesLeft, start: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cumulative :func:`raw_scores` after each tree."""
    scores = start
    for tree in trees:
        scores = scores + _predict_tree(tree, goes_left, len(scores))
        yield scores
