"""Near-duplicate detection for embeddings: binary codes generate candidates, and exact cosine similarity verifies them.

Exact duplicates are collapsed first. Distinct vectors are compared in tiles of bounded size, where a pair is verified
only if its estimated similarity plus its confidence bound reaches the threshold (``binary_codes``). A tile returns a
neighbour count and a root per vector, never the pairs. When it is cheaper than an all-pairs comparison within a scope,
random-hyperplane LSH limits comparisons to vectors that collide in at least one band, with enough bands to meet the
configured false negative probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log2,
    xxhash64,
)

from rankcast.functions.columns import column
from rankcast.llm import binary_codes
from rankcast.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    collapse_exact_duplicates,
    summarise_edges,
    with_components,
)
from rankcast.llm.frames import list_array, pack_row_struct, unpack_row_struct
from rankcast.llm.vectors import (
    to_matrix,
    paired_dot_products,
    normalise_rows,
    valid_vector_or_null,
)
from rankcast.operators.joins import join_skewed
from rankcast.sources.storage import reliable_checkpoint

MAX_BAND_BITS = 30


@dataclass(frozen=True)
class CosineDedupConfig:
    """Settings for matching vectors with a cosine similarity of at least ``threshold``. Pairs below it never match.

    Attributes:
        risk: The maximum false negative probability, applied separately to LSH banding and to the similarity
            estimate. Only pairs exactly at the threshold reach it.
        tile_vectors: The number of vectors on each side of a tile.
    """

    threshold: float = 0.93
    risk: float = 1e-5
    tile_vectors: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.risk < 1):
            raise ValueError("The threshold and the risk must lie between 0 and 1")

    def bands(self, bits: int) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log(self.risk) / math.log1p(-collision_prob)) if bits else 1
        )

    def band_bits(self, num_vectors: int) -> int:
        """Return the band width that minimises the tiles per vector. A width of 0 means an all-pairs comparison."""
        num_blocks = num_vectors / self.tile_vectors
        return min(
            range(MAX_BAND_BITS + 1),
            key=lambda bits: self.bands(bits) * math.ceil(num_blocks / 2**bits),
        )


def find_near_duplicate_vectors(
    df: DataFrame,
    config: CosineDedupConfig = CosineDedupConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    scope: str | None = None,
) -> DataFrame:
    """Add ``n_links`` (count of other matching rows), ``component_id`` (the component's smallest integer key) and ``kept``.

    Vectors are compared only if they have the same dimension and the same non-null value in the ``scope`` column.
    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. The threshold is
    inclusive, and duplicate rows match each other. A null key never identifies a component and is never marked as
    kept. No rows are dropped, empty input gives empty output, and existing columns with the new names are replaced.
    """
    scope_col = lit(0) if scope is None else column(scope)
    keyed = pack_row_struct(
        df,
        id=column(key).cast("long"),
        scope=scope_col,
        vector=valid_vector_or_null(vector),
    )
    keyed = keyed.withColumn("usable", expr("scope IS NOT NULL AND vector IS NOT NULL"))
    # Salt the digest of unusable rows with their id to avoid skew on a single digest.
    hashes = [
        xxhash64(lit(seed), "scope", "vector", expr("IF(usable, NULL, array(id, 0))"))
        for seed in (0, 1)
    ]
    keyed = keyed.withColumn("digest", array(*hashes))
    nodes = collapse_exact_duplicates(keyed.filter("usable"), "scope", "vector")

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config)

    tiles = _assign_tiles(_encode_vectors(nodes, config), config).groupBy(
        "scope", "dimensions", "band", "bucket", "low", "high"
    )
    edge_summary = reliable_checkpoint(
        tiles.applyInArrow(find_edges, EDGE_SUMMARY_SCHEMA)
    )
    components = with_components(
        nodes.drop("scope", "vector"), edge_summary.filter("node != other")
    )
    with_degrees = components.join(
        edge_summary.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    summary = reliable_checkpoint(
        with_degrees.select("digest", "group_rows", "links", "component_id")
    )
    result = join_skewed(
        keyed.select("row", "id", "digest"), summary, ["digest"]
    ).selectExpr(
        "row",
        "coalesce(group_rows - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "coalesce(id = coalesce(component_id, id), false) AS kept",
    )
    return unpack_row_struct(result, ["n_links", "component_id", "kept"])


def _encode_vectors(nodes: DataFrame, config: CosineDedupConfig) -> DataFrame:
    """Build and checkpoint the index: each distinct vector with its ``code``, correction ``factor`` and LSH ``buckets``."""
    vectors = nodes.selectExpr(
        "node", "group_rows AS copies", "scope", "vector", "size(vector) AS dimensions"
    )
    band_widths = array(*(lit(config.band_bits(1 << power)) for power in range(50)))
    scope_sizes = vectors.groupBy("scope", "dimensions").agg(
        count("*").alias("group_rows")
    )
    encoder_input = join_skewed(vectors, scope_sizes, ["scope", "dimensions"])
    encoder_input = encoder_input.withColumn(
        "bits", band_widths[ceil(log2("group_rows")).cast("int")]
    ).drop("group_rows")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["dimensions"], batch["bits"]])
            for dimensions, bits in np.unique(shapes, axis=0).tolist():
                sub_batch = batch.filter((shapes == (dimensions, bits)).all(axis=1))
                num_bands = config.bands(bits)
                unit_vectors = normalise_rows(to_matrix(sub_batch["vector"]))
                codes, factors = binary_codes.encode(
                    unit_vectors @ binary_codes.random_rotation(dimensions, config.seed)
                )
                hyperplanes = np.random.default_rng(
                    [config.seed, dimensions, bits]
                ).normal(size=(num_bands, dimensions, bits))
                buckets = np.column_stack(
                    [
                        (unit_vectors @ band > 0) @ (1 << np.arange(bits))
                        for band in hyperplanes
                    ]
                )
                new_cols = {
                    "code": list_array(
                        codes.view(np.int8).ravel(), [codes.shape[1]] * len(sub_batch)
                    ),
                    "factor": pa.array(factors),
                    "buckets": list_array(
                        buckets.astype(np.int32).ravel(), [num_bands] * len(sub_batch)
                    ),
                }
                yield pa.record_batch(
                    [*sub_batch.columns, *new_cols.values()],
                    [*sub_batch.column_names, *new_cols],
                )

    schema_ddl = f"{encoder_input.schema.toDDL()}, code array<byte>, factor double, buckets array<int>"
    return reliable_checkpoint(
        encoder_input.mapInArrow(encode, schema_ddl.replace(" NOT NULL", ""))
    )


def _assign_tiles(encoded: DataFrame, config: CosineDedupConfig) -> DataFrame:
    """Split each bucket into blocks, and replicate each vector to every tile ``low, high`` that includes its block."""
    bucket_keys = ["scope", "dimensions", "band", "bucket"]
    banded = encoded.selectExpr("*", "posexplode(buckets) AS (band, bucket)")
    bucket_sizes = banded.groupBy(bucket_keys).agg(count("*").alias("group_rows"))
    return (
        join_skewed(
            banded.withColumn("buckets", F.slice("buckets", 1, "band")),
            bucket_sizes,
            bucket_keys,
        )
        .filter("group_rows > 1")
        .withColumn("pieces", ceil(col("group_rows") / config.tile_vectors))
        .selectExpr(
            "*",
            "pmod(xxhash64(node), pieces) AS piece",
            "explode(sequence(0, pieces - 1)) AS partner",
        )
        .withColumns(
            {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
        )
        .drop("bits", "group_rows", "pieces", "partner")
    )


def _find_tile_edges(tile: pa.Table, config: CosineDedupConfig) -> pa.Table:
    nodes, row_counts, block_ids, factors = (
        tile[name].to_numpy() for name in ("node", "copies", "piece", "factor")
    )
    low, high = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    vectors = to_matrix(tile["vector"])
    codes = to_matrix(tile["code"]).view(np.uint8)
    rotation = binary_codes.random_rotation(vectors.shape[1], config.seed)

    estimates = binary_codes.estimate_inner_products(
        codes[low], factors[low], normalise_rows(vectors)[high] @ rotation
    )
    error_bounds = binary_codes.error_bound(
        factors[low], rotation.shape[1], config.threshold, config.risk
    )
    left, right = np.nonzero(estimates >= (config.threshold - error_bounds)[:, None])
    left, right = low[left], high[right]
    # Deduplicate pairs: keep one direction, and only the first band in which the pair collides.
    is_canonical = (block_ids[left] < block_ids[right]) | (nodes[left] < nodes[right])
    for earlier_buckets in to_matrix(tile["buckets"]).T:
        is_canonical &= earlier_buckets[left] != earlier_buckets[right]
    left = left[is_canonical]
    right = right[is_canonical]

    # Scaling by powers of two prevents overflow without losing precision.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.sqrt(np.square(scaled).cumsum(axis=1)[:, -1])
    is_match = (
        paired_dot_products(scaled, left, scaled, right) / (norms[left] * norms[right])
        >= config.threshold
    )
    return summarise_edges(nodes, row_counts, left[is_match], right[is_match])
