"""Prefix filtering for similarity joins: select each text's rarest shingles as its blocking keys.

With shingles ordered by document frequency, two similar sets must share one of their first few, called the prefix
(Xiao, Wang, Lin and Yu 2008). Shingles unique to one text sort first and match nothing, so a mostly unique text ends
up with an empty prefix and is pruned here.

Every shingle has to be counted, so they are shuffled as batches of 31-bit keys per hash bucket. Key collisions only
overestimate frequencies, which can add a candidate but never drop one. A shingle's ``rank`` stores the log2 of its
count in the top byte, followed by its id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rankcast.llm.frames import chunk_bounds, list_array, with_computed_columns
from rankcast.llm.parcels import ShuffleRoute, flatten_list_column, shuffle_batch_schema
from rankcast.llm.words import shingle_sets
from rankcast.operators.partitioning import default_parallelism
from rankcast.sources.storage import reliable_checkpoint

COUNT_SHIFT = 56
KEY_BITS = 31
SHINGLES_PER_BUCKET = 2_000_000
# Minimum count for a hot shingle, and the maximum number to broadcast. These are not recounted on a single partition.
HOT_COUNT = 256
HOT_SHINGLES = 200_000
# Modulus and multiplier of the Lehmer generator, which hashes nodes identically in NumPy and SQL.
PRIME, SCATTER = 2_147_483_647, 48_271


def compute_shingle_stats(rows: DataFrame, n: int) -> DataFrame:
    """Replace ``text`` with its shingle count, ``size``. A chunk's first row also lists the chunk's frequent shingles."""

    def compute_chunk_stats(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for chunk in chunks:
            doc_shingles = shingle_sets(chunk, n)
            shingles, counts = np.unique(
                np.concatenate(doc_shingles).view(np.int64), return_counts=True
            )
            is_frequent = counts > 2
            lengths = [is_frequent.sum()] + [0] * (len(chunk) - 1)
            sizes = pa.array(map(len, doc_shingles), pa.int64())
            yield [
                sizes,
                list_array(shingles[is_frequent], lengths),
                list_array(counts[is_frequent], lengths),
            ]

    schema = "size long, repeated array<long>, seen array<long>"
    return reliable_checkpoint(
        with_computed_columns(rows, col("text"), compute_chunk_stats, schema).drop(
            "text"
        )
    )


def find_prefixes(
    texts: DataFrame,
    sizes: DataFrame,
    shingle_stats: DataFrame,
    n: int,
    threshold: Fraction,
    shingles_per_bucket: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return ``node, size, bucket, prefix, short`` for the texts that could have a match.

    ``prefix`` contains ranks in ascending order. For the smaller of two similar sets, a shared shingle must occur
    within the first ``short`` entries.

    Args:
        texts: ``node, text`` of the distinct texts.
        sizes: ``node, size`` of the same texts.
        shingle_stats: Output of ``compute_shingle_stats``.
    """
    total_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        math.ceil(total_shingles / shingles_per_bucket), default_parallelism(texts)
    )
    route = ShuffleRoute.to(buckets)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(shingle_stats)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_shingles = pa.array(hot_broadcast.value[0])
        for chunk in (
            batch[bounds] for batch in batches for bounds in chunk_bounds(batch["text"])
        ):
            doc_shingles = shingle_sets(chunk["text"], n)
            shingles = np.concatenate(doc_shingles).view(np.int64)
            nodes = np.repeat(
                chunk["node"].to_numpy(),
                [len(shingle_set) for shingle_set in doc_shingles],
            )
            hot_idx = pc.index_in(shingles, hot_shingles).fill_null(-1).to_numpy()
            # To avoid skew, route a hot shingle to its text's bucket, keyed by the bitwise complement of its index.
            targets = (shingles >> KEY_BITS) % buckets
            keys = shingles & (1 << KEY_BITS) - 1
            is_hot = hot_idx >= 0
            targets[is_hot], keys[is_hot] = (
                _assign_buckets(nodes[is_hot], buckets),
                ~hot_idx[is_hot],
            )
            yield route.pack(targets, nodes=nodes, keys=keys.astype(np.int32))

    def rank_shingles(bucket_table: pa.Table) -> pa.Table:
        keys = flatten_list_column(bucket_table, "keys")
        sorted_keys = np.sort(keys)
        duplicate_keys, duplicate_counts = np.unique(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], return_counts=True
        )
        duplicate_idx = (
            pc.index_in(keys, pa.array(duplicate_keys)).fill_null(-1).to_numpy()
        )
        is_shared = (duplicate_idx >= 0) | (keys < 0)
        nodes = pc.list_flatten(bucket_table["nodes"]).filter(is_shared).to_numpy()
        keys = keys[is_shared]
        ranks = _encode_ranks(
            np.append(duplicate_counts, 0)[duplicate_idx[is_shared]] + 1,
            bucket_table["bucket"][0].as_py() + 1,
            keys,
        )
        ranks[keys < 0] = hot_broadcast.value[1][~keys[keys < 0]]
        return pa.table(
            route.pack(_assign_buckets(nodes, buckets), nodes=nodes, ranks=ranks)
        )

    def select_prefixes(bucket_table: pa.Table, node_sizes: pa.Table) -> pa.Table:
        nodes = flatten_list_column(bucket_table, "nodes")
        ranks = flatten_list_column(bucket_table, "ranks")
        order = np.argsort(nodes, kind="stable")
        starts, ends = (
            np.searchsorted(nodes[order], node_sizes["node"].to_numpy(), side)
            for side in ("left", "right")
        )
        # The prefix excludes the last ``overlap - 1`` shingles, where ``overlap`` is the minimum required for a match.
        prefix_lengths, short_lengths = (
            ends
            - starts
            + 1
            + node_sizes["size"].to_numpy() * -ratio.numerator // ratio.denominator
            for ratio in (threshold, 2 * threshold / (1 + threshold))
        )
        candidate_idx = np.flatnonzero((prefix_lengths > 0) & (ends > starts))
        prefixes = [
            np.sort(ranks[order[starts[i] : ends[i]]])[: prefix_lengths[i]]
            for i in candidate_idx
        ]
        candidates = node_sizes.take(candidate_idx).append_column(
            "prefix", pa.array(prefixes, pa.list_(pa.int64()))
        )
        return candidates.append_column("short", pa.array(short_lengths[candidate_idx]))

    shingle_batches = texts.select("node", "text").mapInArrow(
        partition_shingles, shuffle_batch_schema(nodes="long", keys="int")
    )
    rank_batches = route.deliver(shingle_batches).applyInArrow(
        rank_shingles, shuffle_batch_schema(nodes="long", ranks="long")
    )
    node_sizes = sizes.selectExpr(
        "node",
        "size",
        f"pmod(node, {PRIME}) * {SCATTER} % {PRIME} % {buckets} AS bucket",
    )
    cogrouped = route.deliver(rank_batches).cogroup(node_sizes.groupBy("bucket"))
    return reliable_checkpoint(
        cogrouped.applyInArrow(
            select_prefixes,
            "node long, size long, bucket long, prefix array<long>, short long",
        )
    )


def _find_hot_shingles(shingle_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = shingle_stats.selectExpr("inline(arrays_zip(repeated, seen))")
    counts = partial_counts.groupBy("repeated").agg(F.sum("seen").alias("seen"))
    top = (
        counts.filter(col("seen") >= HOT_COUNT)
        .orderBy(desc("seen"), "repeated")
        .limit(HOT_SHINGLES)
        .toArrow()
    )
    top = top.sort_by("repeated")
    return top["repeated"].to_numpy(), _encode_ranks(
        top["seen"].to_numpy(), 0, np.arange(len(top))
    )


def _encode_ranks(counts: np.ndarray, namespace: int, keys: np.ndarray) -> np.ndarray:
    return (
        np.log2(counts).astype(np.int64) << COUNT_SHIFT | namespace << KEY_BITS | keys
    )


def _assign_buckets(nodes: np.ndarray, buckets: int) -> np.ndarray:
    return nodes % PRIME * SCATTER % PRIME % buckets
