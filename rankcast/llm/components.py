"""Connected components of an edge table, computed by iterative graph contraction.

Each iteration range-partitions the edges into partitions of bounded size, and each task contracts its local components.
A node that occurs in several partitions connects their local roots, which gives the edges for the next iteration.
Roots are chosen by a new random ordering in every iteration, so even a long chain shrinks geometrically.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rankcast.operators.joins import join_skewed
from rankcast.sources.storage import reliable_checkpoint

EDGES_PER_TASK = 500_000
EDGE_SUMMARY_SCHEMA = "node long, other long, links long"


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node ``0 .. num_nodes - 1`` over the edges ``left, right``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def summarise_edges(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce a task's edges to one row per non-isolated node: its root (``other``) and its neighbours' total row count."""
    degrees = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
        right, row_counts[left], len(nodes)
    )
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table(
        {"node": nodes, "other": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for every node of the edges ``node, other``. The root is an arbitrary component member."""
    levels = []
    edges = reliable_checkpoint(edges.select("node", "other"))
    while True:
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        contracted = _partition_edges(
            edges, num_partitions, seed=len(levels)
        ).mapInArrow(_contract_edges, "node long, root long")
        if num_partitions == 1:
            roots = reliable_checkpoint(contracted)
            break
        # A node has at most one root per partition.
        local_roots = reliable_checkpoint(
            contracted.groupBy("node").agg(
                sort_array(collect_set("root")).alias("roots")
            )
        )
        levels.append(local_roots.selectExpr("node", "roots[0] AS parent"))
        root_edges = local_roots.selectExpr(
            "roots[0] AS node", "explode(roots) AS other"
        )
        edges = reliable_checkpoint(root_edges.filter("node != other").distinct())
    for level in reversed(levels):
        parents = level.groupBy("parent").agg(count("*").alias("group_rows"))
        parents = parents.join(
            roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        roots = reliable_checkpoint(
            join_skewed(level, parents, ["parent"]).selectExpr(
                "node", "coalesce(root, parent) AS root"
            )
        )
    return roots


def collapse_exact_duplicates(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Collapse ``id, digest`` rows into one graph node per digest. ``passthrough_cols`` must be constant per digest.

    Returns:
        ``digest``, its row count ``group_rows``, its smallest id ``first_id``, the passthrough columns and a unique
        ``node``. This is ``first_id``, or a hash of the digest if that id is null or shared with another digest.
    """
    aggregations = [count("*").alias("group_rows"), F.min("id").alias("first_id")]
    distinct = df.groupBy("digest").agg(
        *aggregations, *(first(name).alias(name) for name in passthrough_cols)
    )
    nodes = distinct.withColumn("node", coalesce("first_id", xxhash64("digest")))
    is_unique = count("*").over(Window.partitionBy("node")) == 1
    return reliable_checkpoint(
        nodes.withColumn(
            "node", when(is_unique, col("node")).otherwise(xxhash64("digest"))
        )
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected component to the result of ``collapse_exact_duplicates``.

    ``component_id`` is the component's smallest id, ``leads`` flags the single representative node with that id, and
    ``component_rows`` is the total row count of the component's nodes.
    """
    with_roots = nodes.join(find_component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(
        F.sum("group_rows").alias("group_rows"),
        expr("min(struct(first_id IS NULL, first_id, node)) AS leader"),
    )
    joined = join_skewed(
        with_roots.select(struct(*nodes.columns).alias("own"), "root"),
        components,
        ["root"],
    )
    return joined.selectExpr(
        "own.*",
        "leader.first_id AS component_id",
        "leader.node = own.node AS leads",
        "group_rows AS component_rows",
    )


def _partition_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Co-locate the edges from a node to its lower-ranked neighbours, unless they exceed one partition."""
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("node", "other")
        }
    )
    rank_cols = ("node_rank", "other_rank")
    return (
        ranked.repartitionByRange(
            num_partitions, greatest(*rank_cols), least(*rank_cols)
        )
        if num_partitions > 1
        else ranked.coalesce(1)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["other"].to_numpy()]
        )
        ranks = np.concatenate(
            [edges["node_rank"].to_numpy(), edges["other_rank"].to_numpy()]
        )
        # Hashing a single long is collision-free, so equal ranks imply equal nodes.
        _, first_indices, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[find_local_roots(len(nodes), *np.split(inverse, 2))],
            }
        )
