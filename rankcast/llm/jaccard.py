"""Exact similarity self-join of texts, using the Jaccard index of their word n-grams.

Pairs are found with count-vector R-trees (``count_tree``). A single tree over the whole corpus would prune almost
nothing, so Spark first assigns the distinct texts to tiles of bounded size, such that every similar pair shares a tile:

1. Prefix filtering limits candidates to texts that share a rare shingle (``prefixes``).
2. Texts are grouped into blocks (``unit``), with one such shingle as the blocking key. When two blocks share a prefix
   shingle, the affected texts of the block with the lower id are replicated to the other block (``host``) as probes.
   A large host block and its probes are split into a grid of tiles.
3. If only connected components are needed, large clusters of near duplicates are first connected within small
   overlapping cells. Each such cluster becomes one resolved block, whose members are not compared with each other again.

A text's shingle set holds its distinct ``n``-word sequences, with A-Z lower-cased; a shorter text gives one shingle.
Texts are never truncated. A null or wordless text has an empty set and matches nothing. The threshold is inclusive.
Ids are integers. A row with a null or duplicate id is matched on its text like any other, but a null id never
identifies a component. Empty input gives empty results, and other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    flatten,
    greatest,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from rankcast.functions.columns import column, to_expr_columns
from rankcast.functions.columns import text as as_text
from rankcast.llm.bloom import BlockedBloomFilter, bloom_filter_join
from rankcast.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    collapse_exact_duplicates,
    find_component_roots,
    summarise_edges,
    with_components,
)
from rankcast.llm.count_tree import CountIndex, is_similar
from rankcast.llm.frames import pack_row_struct, unpack_row_struct
from rankcast.llm.prefixes import (
    COUNT_SHIFT,
    SHINGLES_PER_BUCKET,
    find_prefixes,
    compute_shingle_stats,
)
from rankcast.llm.words import shingle_sets
from rankcast.operators.joins import join_skewed
from rankcast.sources.storage import reliable_checkpoint

# Ids of resolved blocks start here. This exceeds every shingle rank, so other blocks' texts are routed to them.
SETTLED = 1 << 62
EDGE_COLUMNS = ("node", "other", "shared", "either")


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard similarity self-join. ``n`` and ``threshold`` define the result; the sizing options only affect performance.

    Attributes:
        tile_texts: The number of texts on each side of a tile. A text with more than ``text_shingles`` shingles
            counts as several.
        crowd_bits: A shingle that occurs in at least ``2 ** crowd_bits`` texts indicates a possible large cluster of
            near duplicates.
    """

    n: int = 5
    threshold: float = 0.75
    key: str = "doc_id"
    text: str = "text"
    tile_texts: int = 512
    text_shingles: int = 1024
    crowd_bits: int = 8
    shingles_per_bucket: int = SHINGLES_PER_BUCKET

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n must be at least 1, and the threshold above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id``, the smallest key in its connected component."""
        corpus = _Corpus(docs, self)
        texts = corpus.grouped_texts().select("digest", "group_rows", "component_id")
        return corpus.per_row(texts, "component_id")

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``groups`` plus ``n_links``, the number of other rows that match directly, including exact duplicates.

        Pairs are aggregated within their tile. Unlike ``groups``, this must verify every edge in a large cluster of
        near duplicates.
        """
        corpus, n = _Corpus(docs, self), self.n
        threshold = corpus.threshold

        def summarise_tile(tile: pa.Table) -> pa.Table:
            edges = _find_tile_edges(tile, n, threshold, spanning=False)
            endpoints = (
                pc.index_in(edges[endpoint], tile["node"]).to_numpy()
                for endpoint in ("node", "other")
            )
            return summarise_edges(
                tile["node"].to_numpy(), tile["group_rows"].to_numpy(), *endpoints
            )

        edge_summary = reliable_checkpoint(
            corpus.filled(corpus.tiles(corpus.anchored), "group_rows").applyInArrow(
                summarise_tile, EDGE_SUMMARY_SCHEMA
            )
        )
        texts = with_components(corpus.texts, edge_summary.filter("node != other"))
        texts = texts.join(
            edge_summary.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        degree_expr = "IF(size > 0, group_rows - 1 + coalesce(links, 0), 0) AS n_links"
        texts = reliable_checkpoint(
            texts.selectExpr("digest", "group_rows", "component_id", degree_expr)
        )
        return corpus.per_row(texts, "component_id", "n_links")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct texts, and the mapping from rows to texts.

        Returns:
            Pairs ``text_id < other_id`` with their ``similarity``; and each row's key, ``n_shingles`` and ``text_id``.
            ``text_id`` is the smallest key of the rows with that text, or a hash of the text if this key is null or
            ambiguous.
        """
        corpus = _Corpus(docs, self)
        edges = corpus.links(corpus.tiles(corpus.anchored), spanning=False).selectExpr(
            "least(node, other) AS text_id",
            "greatest(node, other) AS other_id",
            "shared / either AS similarity",
        )
        return edges, corpus.per_row(
            corpus.texts.selectExpr("digest", "group_rows", "node AS text_id"),
            "text_id",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep all unmatched rows and the single row with the smallest key in each connected component."""
        texts = (
            _Corpus(docs, self)
            .grouped_texts()
            .filter("component_rows > 1 AND size > 0")
        )
        texts = reliable_checkpoint(texts.select("digest", "group_rows", "leads"))
        rows = pack_row_struct(
            docs, id=column(self.key), digest=_digest(as_text(self.text))
        )
        unique_rows = bloom_filter_join(
            rows, texts.filter("group_rows > 1 OR NOT leads"), "digest"
        ).filter("leads IS NULL")
        duplicated_texts = texts.filter("group_rows > 1 AND leads")
        first_rows = (
            BlockedBloomFilter.of(duplicated_texts, "digest")
            .possible_hits(rows)
            .groupBy("digest")
        )
        first_rows = first_rows.agg(
            expr("min_by(row, struct(id IS NULL, id)) AS row")
        ).join(duplicated_texts, "digest", "semi")
        return unpack_row_struct(
            unique_rows.select("row").union(first_rows.select("row")), []
        )


class _Corpus:
    """The distinct texts of a table, and the prefixes of those that could have a match."""

    def __init__(self, docs: DataFrame, settings: JaccardJoin):
        self.settings = settings
        self.threshold = Fraction(settings.threshold).limit_denominator(1_000_000)
        rows = docs.select(
            column(settings.key).cast("long").alias("id"),
            as_text(settings.text).alias("text"),
        )
        self.rows = rows.withColumn("digest", _digest(col("text")))
        self.measured = compute_shingle_stats(self.rows, settings.n)
        self.texts = collapse_exact_duplicates(self.measured, "size")

        # Most texts occur once and use their row id as the node id. Only the rest need a shuffle.
        shuffle_filter = BlockedBloomFilter.of(
            self.texts.filter("group_rows > 1 OR NOT node <=> first_id"), "digest"
        )
        singletons = shuffle_filter.sure_misses(self.rows).selectExpr(
            "id AS node", "text"
        )
        distinct = singletons.unionByName(
            self._once(shuffle_filter).join(self.texts, "digest").select("node", "text")
        )
        prefixes = find_prefixes(
            distinct,
            self.texts,
            self.measured,
            settings.n,
            self.threshold,
            settings.shingles_per_bucket,
        )
        # Near duplicates differ in their rarest shingles, but usually share the first of their most frequent prefix shingles.
        most_frequent_expr = f"filter(prefix, rank -> rank >> {COUNT_SHIFT} = element_at(prefix, -1) >> {COUNT_SHIFT})"
        load = (
            greatest(col("size") / settings.text_shingles, lit(1)) / settings.tile_texts
        )
        with_anchors = prefixes.withColumns(
            {"anchors": expr(f"slice({most_frequent_expr}, 1, 2)"), "load": load}
        )
        # Texts that add a lot of unique content to a common passage cannot match each other. A separate block
        # avoids comparing them with each other just because some other text could match them.
        blocking_key = (
            "anchors[0] ^ IF(array_position(prefix, anchors[0]) <= short, 0L, 1L)"
        )
        self.anchored = with_anchors.withColumn("unit", expr(blocking_key))

    def per_row(
        self, texts: DataFrame, label_col: str, *passthrough_cols: str
    ) -> DataFrame:
        rows = join_skewed(
            self.measured.select("id", "digest", "size"), texts, ["digest"]
        )
        row_label = expr(f"IF(size > 0, {label_col}, id) AS {label_col}")
        return rows.select(
            col("id").alias(self.settings.key),
            col("size").alias("n_shingles"),
            row_label,
            *passthrough_cols,
        )

    def grouped_texts(self) -> DataFrame:
        clusters = self._crowds()
        cluster_sizes = clusters.groupBy("root").agg(count("*").alias("group_rows"))
        blocking_key = f"{SETTLED} | CAST(log2(group_rows) AS BIGINT) << {COUNT_SHIFT} | xxhash64(root) >>> {64 - COUNT_SHIFT}"
        is_large = col("group_rows") >= (1 << self.settings.crowd_bits) / 4
        resolved = (
            join_skewed(clusters, cluster_sizes, ["root"])
            .filter(is_large)
            .selectExpr("node", f"{blocking_key} AS crowd")
        )
        members = self.anchored.join(resolved, "node", "left").withColumn(
            "unit", coalesce("crowd", "unit")
        )
        edges = self.links(self.tiles(members), spanning=True).select("node", "other")
        return reliable_checkpoint(
            with_components(self.texts, edges.union(clusters.select("node", "root")))
        )

    def tiles(self, members: DataFrame) -> DataFrame:
        """Return each ``tile`` a ``node`` is assigned to, flagged as build side (``indexed``), probe side (``probes``) or both."""
        routes = reliable_checkpoint(_route_texts(members))
        grids = routes.groupBy("host").agg(
            expr("count(*) AS group_rows"),
            expr("greatest(ceil(sum(IF(member, load, 0))), 1) AS height"),
            expr("greatest(ceil(sum(IF(searching, load, 0))), 1) AS width"),
        )
        grid_positions = join_skewed(routes, grids, ["host"]).selectExpr(
            "*",
            "IF(member, pmod(xxhash64(node), height), -1) AS own_row",
            "IF(searching, pmod(xxhash64(node), width), -1) AS own_column",
        )
        row_cells = "IF(own_row < 0, array(), sequence(own_row * width, own_row * width + width - 1))"
        column_cells = "IF(own_column < 0, array(), sequence(own_column, height * width - 1, width))"
        return grid_positions.withColumn(
            "cell", expr(f"explode(array_union({row_cells}, {column_cells}))")
        ).selectExpr(
            "node",
            "struct(host, cell) AS tile",
            "cell DIV width = own_row AS indexed",
            "cell % width = own_column AS probes",
            "member",
        )

    def filled(self, tiles: DataFrame, *passthrough_cols: str) -> GroupedData:
        """Join tile assignments to their ``text`` and the ``passthrough_cols`` of ``texts``, then group by tile."""
        tiles_by_node = tiles.groupBy("node").agg(
            expr("collect_list(struct(tile, indexed, probes, member)) AS places")
        )
        assignments = reliable_checkpoint(
            tiles_by_node.join(
                self.texts.select("node", "digest", *passthrough_cols), "node"
            )
        )
        with_text = self._once(BlockedBloomFilter.of(assignments, "digest")).join(
            assignments, "digest"
        )
        return with_text.selectExpr(
            "node", "text", *passthrough_cols, "inline(places)"
        ).groupBy("tile")

    def links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges within each tile, or only a spanning forest per tile if ``spanning`` is set."""
        n, threshold = self.settings.n, self.threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, n, threshold, spanning)

        return self.filled(tiles).applyInArrow(
            find_edges, ", ".join(f"{name} long" for name in EDGE_COLUMNS)
        )

    def _crowds(self) -> DataFrame:
        """Pre-cluster texts with frequent shingles by comparing each with a few hundred others. Return ``node, root``."""
        first_frequent_expr = f"slice(filter(prefix, rank -> rank >> {COUNT_SHIFT} >= {self.settings.crowd_bits}), 1, 1)"
        candidates = self.anchored.filter(
            f"unit >> {COUNT_SHIFT} >= {self.settings.crowd_bits}"
        )
        routes = candidates.selectExpr(
            "node",
            "load",
            f"explode(array_union(anchors, {first_frequent_expr})) AS host",
        )
        cell_counts = routes.groupBy("host").agg(
            *to_expr_columns("count(*) AS group_rows", "ceil(sum(load)) AS cells")
        )
        tiles = join_skewed(routes, cell_counts, ["host"]).filter("group_rows > 1")
        tile_expr = "struct(host, pmod(xxhash64(host, node), cells) AS cell) AS tile"
        tiles = tiles.selectExpr(
            "node", tile_expr, "true AS indexed", "true AS probes", "true AS member"
        )
        return find_component_roots(self.links(tiles, spanning=True))

    def _once(self, digest_filter: BlockedBloomFilter) -> DataFrame:
        return (
            digest_filter.possible_hits(self.rows)
            .groupBy("digest")
            .agg(first("text").alias("text"))
        )


def _route_texts(members: DataFrame) -> DataFrame:
    """Return ``host, node, load`` for every block that a text must be routed to.

    A ``member`` of the host block is indexed there. ``searching`` flags the probes: texts from other blocks, and
    members that could match another member.
    """
    postings = members.selectExpr(
        "unit", "bucket", "node", "load", "short", "posexplode(prefix) AS (place, rank)"
    )
    # A bucket holds a bounded number of texts, so posting lists stay short even for frequent shingles.
    posting_lists = postings.groupBy(
        "rank", "unit", "bucket", expr("place < short AS early")
    )
    posting_lists = posting_lists.agg(
        collect_list(struct("node", "load")).alias("texts")
    )
    shingle_blocks = postings.groupBy("rank", col("unit").alias("other"))
    shingle_blocks = shingle_blocks.agg(
        *to_expr_columns(
            "bool_or(place < short) AS other_early", "count(*) > 1 AS several"
        )
    )
    return (
        posting_lists.join(shingle_blocks, "rank")
        .filter(
            f"(early OR other_early) AND (unit != other OR several AND unit < {SETTLED})"
        )
        .selectExpr(
            "*",
            "greatest(unit, other) AS host",
            "unit >= other AS member",
            "unit <= other AS asks",
        )
        .groupBy("host", "member", "asks", "bucket")
        .agg(flatten(collect_set("texts")).alias("texts"))
        .selectExpr("host", "member", "asks", "inline(texts)")
        .groupBy("host", "node", "load", "member")
        .agg(bool_or("asks").alias("searching"))
    )


def _find_tile_edges(
    tile: pa.Table, n: int, threshold: Fraction, spanning: bool
) -> pa.Table:
    nodes, is_indexed, is_probe, is_member = (
        tile[name].to_numpy() for name in ("node", "indexed", "probes", "member")
    )
    edges = [np.zeros((len(EDGE_COLUMNS), 0), np.int64)]
    if is_indexed.any() and is_probe.any():
        index = CountIndex(
            shingle_sets(tile["text"].combine_chunks(), n), np.flatnonzero(is_indexed)
        )
        # Pairs of host block members occur in both directions, so keep only one.
        is_candidate = index.candidates(np.flatnonzero(is_probe), threshold) & (
            ~is_member[:, None] | (nodes[:, None] < nodes)
        )
        components = np.arange(len(nodes))
        for probe in np.flatnonzero(is_candidate.any(axis=1)):
            if len(
                candidates := np.flatnonzero(
                    is_candidate[probe] & (components != components[probe])
                )
            ):
                overlaps = index.overlaps(probe, candidates)
                summed_sizes = index.sizes[probe] + index.sizes[candidates]
                matches = np.flatnonzero(is_similar(overlaps, summed_sizes, threshold))
                if spanning:
                    matched_components, first_indices = np.unique(
                        components[candidates[matches]], return_index=True
                    )
                    components[np.isin(components, matched_components)], matches = (
                        components[probe],
                        matches[first_indices],
                    )
                candidate_edges = np.broadcast_arrays(
                    nodes[probe], nodes[candidates], overlaps, summed_sizes - overlaps
                )
                edges.append(np.stack(candidate_edges)[:, matches])
    return pa.table(list(np.concatenate(edges, axis=1)), names=EDGE_COLUMNS)


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))
