"""An additive ensemble of regression trees, stored as a table with one row per node."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import fsum
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.columns import column
from rankcast.sources.tables import NODE_SCHEMA, create_small_dataframe
from rankcast.spec import Features

# Trees are serialized to every task, so their size is checked on load. This allows 5,000 trees of 400 leaves.
MAX_NODES = 4_000_000


class Split(NamedTuple):
    """A split condition: a row goes left if its value is at most ``threshold`` or is in ``categories``.

    Missing values go left only if ``default_left`` is set. ``categories`` is None for a numeric feature.
    """

    feature: str
    threshold: float = 0.0
    categories: tuple[str, ...] | None = None
    default_left: bool = False


class Node(NamedTuple):
    """A leaf with a ``value``, or a ``split`` with two children. ``cover`` is the node's training row count."""

    cover: int
    value: float = 0.0
    split: Split | None = None
    left: int = -1
    right: int = -1
    gain: float = 0.0


# Nodes are referenced by index, with the root at index 0.
Tree = Sequence[Node]


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble. A row's raw score is the sum of its leaf values, with no intercept."""

    trees: tuple[Tree, ...]

    @property
    def bias(self) -> float:
        """The expected raw score: the sum of each tree's cover-weighted mean leaf value."""
        leaves_by_tree = [
            [node for node in tree if not node.split] for tree in self.trees
        ]
        return fsum(
            fmean(
                [leaf.value for leaf in leaves], [max(leaf.cover, 1) for leaf in leaves]
            )
            for leaves in leaves_by_tree
        )

    def first(self, rounds: int) -> Ensemble:
        """Return the ensemble truncated to the first ``rounds`` boosting rounds."""
        return Ensemble(self.trees[:rounds])

    def __reduce__(self):
        """Pickle as flat arrays, which are much faster to send to tasks than individual nodes."""
        nodes = [node for tree in self.trees for node in tree]
        cover, value, splits, left, right, gain = (
            zip(*nodes) if nodes else [()] * len(Node._fields)
        )
        split_ids = {split: i for i, split in enumerate(dict.fromkeys(splits))}
        columns = map(
            np.array,
            (cover, value, [split_ids[split] for split in splits], left, right, gain),
        )
        return _from_arrays, (
            [len(tree) for tree in self.trees],
            [split and tuple(split) for split in split_ids],
            *columns,
        )


def _from_arrays(
    sizes: Sequence[int], tests: Sequence[tuple | None], *columns: np.ndarray
) -> Ensemble:
    splits = [fields and Split(*fields) for fields in tests]
    cover, value, split_ids, *rest = (values.tolist() for values in columns)
    nodes = tuple(
        map(Node._make, zip(cover, value, map(splits.__getitem__, split_ids), *rest))
    )
    return Ensemble(
        tuple(nodes[start:end] for start, end in pairwise(np.cumsum([0, *sizes])))
    )


def breadth_first_order(tree: Tree) -> list[int]:
    """Return the tree's node indices in breadth-first order."""
    order = [0]
    for node_idx in order:
        if tree[node_idx].split:
            order += (tree[node_idx].left, tree[node_idx].right)
    return order


def used_features(*ensembles: Ensemble) -> Features:
    """Return the features used in at least one split, sorted by name."""
    splits = {
        node.split
        for ensemble in ensembles
        for tree in ensemble.trees
        for node in tree
        if node.split
    }
    categorical = {split.feature for split in splits if split.categories is not None}
    return Features(
        tuple(sorted({split.feature for split in splits})), tuple(sorted(categorical))
    )


def node_table(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """Return a DataFrame with one row per node. Fields that do not apply are set to '', 0, [], false or -1."""
    return create_small_dataframe(spark, _node_rows(ensemble), NODE_SCHEMA)


def _node_rows(ensemble: Ensemble) -> Iterator[tuple]:
    for tree_no, tree in enumerate(ensemble.trees):
        for node_no, node in enumerate(tree):
            feature, threshold, categories, default_left = node.split or Split("")
            kind = (
                "leaf"
                if not node.split
                else "number" if categories is None else "category"
            )
            split_fields = (
                kind,
                feature,
                threshold,
                list(categories or ()),
                default_left,
            )
            yield tree_no, node_no, *split_fields, node.left, node.right, node.value, node.cover, node.gain


def read_ensemble(nodes: DataFrame) -> Ensemble:
    """Load an ensemble from a node table."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    _check_size(table.num_rows)
    return _build_ensemble(table)


def read_ensemble_batches(nodes: DataFrame, by: str) -> Iterator[dict[str, Ensemble]]:
    """Load one ensemble per value of ``by``, in sorted order, in the fewest batches of at most ``MAX_NODES`` nodes."""
    batches, remaining_capacity = [], 0
    for name, num_nodes in sorted(nodes.groupBy(column(by)).count().collect()):
        _check_size(num_nodes)
        if num_nodes > remaining_capacity:
            batches.append([])
            remaining_capacity = MAX_NODES
        batches[-1].append(name)
        remaining_capacity -= num_nodes
    for names in batches:
        table = nodes.filter(column(by).isin(names)).toArrow()
        yield {
            name: _build_ensemble(table.filter(pc.field(by) == name)) for name in names
        }


def _check_size(nodes: int) -> None:
    if nodes > MAX_NODES:
        raise ValueError(
            f"The trees have more than {MAX_NODES:,} nodes, too many to send to every task"
        )


def _build_ensemble(table: pa.Table) -> Ensemble:
    table = table.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    sizes = [len(list(group)) for _, group in groupby(table["tree_no"].to_pylist())]
    return Ensemble(
        tuple(
            _build_tree(table[start:end].to_pylist())
            for start, end in pairwise(np.cumsum([0, *sizes]))
        )
    )


def _build_tree(rows: list[dict]) -> Tree:
    indices = {row["node_no"]: i for i, row in enumerate(rows)}

    def build_node(row: dict) -> Node:
        if row["node_kind"] == "leaf":
            return Node(row["cover"], row["leaf_value"])
        categories = (
            tuple(row["left_categories"]) if row["node_kind"] == "category" else None
        )
        split = Split(row["feature"], row["threshold"], categories, row["default_left"])
        return Node(
            row["cover"],
            0.0,
            split,
            indices[row["left_child"]],
            indices[row["right_child"]],
            row["gain"],
        )

    return tuple(map(build_node, rows))
