"""Nearest neighbour search by inner product, with one vantage-point tree per shard of the candidates.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task builds the tree
for one shard, searches it with one query block, and emits the top ``k`` neighbours per query. Duplicate vectors are
distributed across shards like any other rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, size

from rankcast.functions.columns import column
from rankcast.llm.vantage_tree import VantageTree
from rankcast.llm.vectors import to_matrix, valid_vector_or_null
from rankcast.operators.joins import join_summary

CALIBRATION_QUERIES = 100


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Settings for the number of neighbours and the trade-off between speed and recall.

    Attributes:
        relaxation: Approximation factor, where 1 gives an exact search. A larger factor prunes more, and a missed
            neighbour is nearer than the last one returned by at most this factor.
        min_recall: Target recall. Recall at a given relaxation depends on the data, so each task first samples
            ``CALIBRATION_QUERIES`` queries and lowers the factor until they reach this target. 0 keeps the factor.
        shard_values: Number of values (rows times dimensions) per candidate shard and per query block.
    """

    k: int = 20
    relaxation: float = 4.0
    min_recall: float = 0.98
    shard_values: int = 1 << 20
    leaf_size: int = 128

    def __post_init__(self) -> None:
        if self.k < 1 or self.relaxation < 1 or self.leaf_size < 1:
            raise ValueError("k, the relaxation and the leaf size must be at least 1")


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    config: NeighbourSearchConfig = NeighbourSearchConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
) -> DataFrame:
    """Return ``query_id``, a 1-based ``rank``, the neighbour's integer key and the exact inner product ``score``.

    Ties go to the smaller key, and a query with fewer than ``k`` candidates gets them all. Only vectors of the same
    dimension are compared. Rows are dropped if their key is null, or if their vector is null, empty or zero or has a
    null or non-finite component. Rows are deduplicated by key and dimension, keeping the lexicographically smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.

    Args:
        exclude_self: Exclude the candidate with the same key as the query.
    """

    def select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
        df = df.select(
            column(key).cast("long").alias("id"),
            valid_vector_or_null(vector).alias("vector"),
        )
        return df.dropna().withColumns(
            {"asks": lit(is_query), "dimensions": size("vector")}
        )

    def count_partitions(predicate: str) -> Column:
        return expr(
            f"greatest(ceil(count_if({predicate}) * dimensions / {config.shard_values}), 1)"
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_shard(tile, config, exclude_self)

    vectors = select_valid_vectors(queries, True).union(
        select_valid_vectors(candidates, False)
    )
    partition_counts = vectors.groupBy("dimensions").agg(
        count("*").alias("group_rows"),
        count_partitions("asks").alias("blocks"),
        count_partitions("NOT asks").alias("shards"),
    )
    replicated = join_summary(vectors, partition_counts, ["dimensions"]).selectExpr(
        *vectors.columns,
        "pmod(xxhash64(id), IF(asks, blocks, shards)) AS own",
        "explode(sequence(0, IF(asks, shards, blocks) - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        *vectors.columns,
        "IF(asks, other, own) AS shard",
        "IF(asks, own, other) AS block",
    )
    hits = tiles.groupBy("dimensions", "shard", "block").applyInArrow(
        search_tile, "query_id long, id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k = hits.withColumn("rank", rank).filter(col("rank") <= config.k)
    return top_k.select("query_id", "rank", col("id").alias(key), "score")


def recall(retrieved: DataFrame, exact: DataFrame, key: str = "vec_id") -> float:
    """Return the fraction of ``exact`` neighbours (relaxation 1) in ``retrieved``, or NaN if ``exact`` is empty."""
    hits = retrieved.select("query_id", column(key), lit(1).alias("hit"))
    matched, total = (
        exact.join(hits, ["query_id", key], "left")
        .agg(count("hit"), count("*"))
        .first()
    )
    return matched / total if total else math.nan


def _search_shard(
    tile: pa.Table, config: NeighbourSearchConfig, exclude_self: bool
) -> pa.Table:
    ids = tile["id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    vectors = to_matrix(tile["vector"])
    query_rows, candidate_rows = (
        _deduplicate_by_id(np.flatnonzero(mask), ids, vectors)
        for mask in (is_query, ~is_query)
    )
    if not len(query_rows) or not len(candidate_rows):
        return pa.table({"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)})
    # Ties go to smaller ids, so only the first k duplicates of a vector are needed, plus one for an excluded self-match.
    rows_by_vector: dict[bytes, list[int]] = {}
    for row in candidate_rows.tolist():
        rows_by_vector.setdefault(vectors[row].tobytes(), []).append(row)
    candidate_rows = candidate_rows[
        np.isin(
            candidate_rows,
            [
                row
                for duplicates in rows_by_vector.values()
                for row in duplicates[: config.k + 1]
            ],
        )
    ]

    self_indices = np.searchsorted(ids[candidate_rows], ids[query_rows]).clip(
        max=len(candidate_rows) - 1
    )
    excluded = np.where(
        (ids[candidate_rows[self_indices]] == ids[query_rows]) & exclude_self,
        self_indices,
        -1,
    )
    tree = VantageTree(vectors[candidate_rows], config.leaf_size)
    sample_indices = np.random.default_rng(0).permutation(len(query_rows))[
        :CALIBRATION_QUERIES
    ]
    relaxation = _calibrate_relaxation(
        tree, vectors[query_rows[sample_indices]], excluded[sample_indices], config
    )
    hits = tree.search(vectors[query_rows], excluded, config.k, relaxation)
    return pa.table(
        {
            "query_id": ids[query_rows[hits.queries]],
            "id": ids[candidate_rows[hits.neighbours]],
            "score": hits.scores,
        }
    )


def _calibrate_relaxation(
    tree: VantageTree,
    queries: np.ndarray,
    excluded: np.ndarray,
    config: NeighbourSearchConfig,
) -> float:
    def find_pairs(factor: float) -> set[tuple[int, int]]:
        hits = tree.search(queries, excluded, config.k, factor)
        return set(zip(hits.queries.tolist(), hits.neighbours.tolist()))

    factor, exact_pairs = config.relaxation, find_pairs(1)
    while factor > 1 and len(
        find_pairs(factor) & exact_pairs
    ) < config.min_recall * len(exact_pairs):
        factor = math.sqrt(factor) if factor > 1.2 else 1
    return factor


def _deduplicate_by_id(
    rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return one of the given row indices per id, sorted by id, keeping the lexicographically smallest vector."""
    if len(np.unique(ids[rows])) < len(rows):
        rows = rows[np.lexsort(vectors[rows].T[::-1])]
    return rows[np.unique(ids[rows], return_index=True)[1]]
