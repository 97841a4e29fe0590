import math

import numpy as np
import pandas as pd
import pytest

from rankcast.llm import binary_codes
from rankcast.llm.embedding_dedup import CosineDedupConfig, find_near_duplicate_vectors
from rankcast.llm.neighbours import (
    NeighbourSearchConfig,
    find_nearest_neighbours,
    recall,
)
from rankcast.llm.queries import embedding_duplicates, find_embedding_neighbours
from rankcast.llm.vantage_tree import VantageTree
from rankcast.llm.vectors import normalise_rows
from rankcast.sources.tables import create_small_dataframe
from tests.llm.plain import find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def generate_clustered_vectors(count, dimensions, noise):
    """Generate vectors of varying norm around 30 centres, with about a third in the first cluster."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dimensions))[
        np.maximum(rng.integers(-14, 30, count), 0)
    ]
    vectors = (centres + noise * rng.normal(size=centres.shape)) * rng.uniform(
        0.8, 1.2, (count, 1)
    )
    vectors[-40:] = vectors[0]
    return vectors


def create_embeddings_df(spark, vectors, labels=None):
    return create_small_dataframe(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels or [0] * len(vectors)),
        SCHEMA,
    )


def find_exact_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def test_inner_product_estimates_are_unbiased_and_within_error_bound():
    pair = np.array([[1.0] + [0] * 19, [0.93, math.sqrt(1 - 0.93**2)] + [0] * 18])
    errors = []
    bounds = []
    for seed in range(2000):
        rotated = pair @ binary_codes.random_rotation(20, seed)
        codes, factors = binary_codes.encode(rotated[:1])
        errors.append(
            0.93
            - binary_codes.estimate_inner_products(codes, factors, rotated[1:]).item()
        )
        bounds.append(binary_codes.error_bound(factors, 64, 0.93, risk=0.01).item())
    assert (
        abs(np.mean(errors)) < 0.003
        and np.greater(errors, bounds).mean() < 0.01
        and max(bounds) < 0.2
    )


@pytest.mark.parametrize("tile_vectors", [1024, 150, 12])
def test_near_duplicates_match_brute_force_with_single_tile_grid_or_banding(
    spark, tile_vectors
):
    vectors = generate_clustered_vectors(600, 24, 0.27)
    labels = np.arange(600) % 4 // 3
    config = CosineDedupConfig(tile_vectors=tile_vectors)
    assert (config.band_bits(512) > 0) == (tile_vectors == 12)
    unit_vectors = normalise_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(600, dtype=bool)
    )
    roots = find_connected_components(range(600), np.argwhere(adjacency).tolist())
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels.tolist()), config, scope="label"
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in range(600)
    ]
    assert (
        sorted(map(tuple, result_df.drop("embedding", "label").collect())) == expected
    )


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    duplicate_rows = [
        (1, [3.0, 4.0], 0),
        (1, [3.0, 4.0], 0),
        (2, [3e300, 4e300], 0),
        (None, [3e-300, 4e-300], 0),
    ]
    unmatched_rows = [
        (3, [3.0, 4.0], None),
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0, 0.0], 0),
        (6, [3.0, 4.0], 1),
    ]
    unmatched_rows += [
        (10 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    embeddings_df = create_small_dataframe(
        spark, duplicate_rows + unmatched_rows, SCHEMA
    ).selectExpr("*", "'old' AS kept", "7 AS digest")
    result_df = find_near_duplicate_vectors(embeddings_df, scope="label").drop(
        "embedding", "label"
    )
    assert result_df.columns == ["vec_id", "digest", "n_links", "component_id", "kept"]
    expected = [(vec_id, 7, 3, 1, vec_id == 1) for vec_id, *_ in duplicate_rows] + [
        (vec_id, 7, 0, vec_id, True) for vec_id, *_ in unmatched_rows
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).collect() == []


def test_cosine_threshold_is_inclusive(spark):
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, np.array([[4.0, 3.0], [1.0, 0.0]])),
        CosineDedupConfig(threshold=0.8),
    )
    assert [row.n_links for row in result_df.collect()] == [1, 1]


def test_injected_near_duplicate_embeddings_are_dropped(spark, data_dir, tmp_path):
    embeddings_pdf = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    duplicates_pdf = embeddings_pdf[:50].assign(
        vec_id=lambda pdf: pdf.vec_id + 10_000,
        embedding=lambda pdf: pdf.embedding + 0.01,
    )
    pd.concat([embeddings_pdf, duplicates_pdf]).to_parquet(
        tmp_path / "embeddings.parquet"
    )
    dropped_rows = (
        embedding_duplicates(spark, str(tmp_path)).where("NOT kept").collect()
    )
    assert sorted(map(tuple, dropped_rows)) == [
        (vec_id + 10_000, 1, vec_id, False) for vec_id in range(50)
    ]


def test_search_is_exact_across_shards_when_relaxation_is_one(spark):
    vectors = generate_clustered_vectors(1500, 6, 0.5).round(1)
    embeddings_df = create_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        embeddings_df.where("vec_id % 4 = 0"),
        embeddings_df,
        NeighbourSearchConfig(5, 1.0, 1800, leaf_size=8),
    )
    assert sorted(map(tuple, neighbours_df.collect())) == list(
        find_exact_neighbours(vectors, range(0, 1500, 4), 5)
    )


def test_higher_relaxation_trades_recall_for_fewer_comparisons():
    vectors = normalise_rows(generate_clustered_vectors(6000, 16, 0.5)[:-40])
    tree = VantageTree(vectors, NeighbourSearchConfig.leaf_size)
    query_ids = np.arange(0, 5000, 10)
    exact, relaxed, aggressive = (
        tree.search(vectors[query_ids], query_ids, 20, factor) for factor in (1, 2, 50)
    )
    recalls = [
        len(set(zip(*hits[:2])) & set(zip(*exact[:2]))) / len(exact.queries)
        for hits in (relaxed, aggressive)
    ]
    assert (
        aggressive.comparisons
        < relaxed.comparisons
        < exact.comparisons
        < len(query_ids) * len(vectors)
    )
    assert recalls[1] < recalls[0] > 0.95


def test_default_search_meets_recall_target_where_fixed_relaxation_fails(spark):
    vectors = generate_clustered_vectors(6000, 16, 0.5)[:-40]
    embeddings_df = create_embeddings_df(spark, vectors)
    exact_pairs = {
        hit[::2] for hit in find_exact_neighbours(vectors, range(0, 5960, 10), 20)
    }
    adaptive_pairs, fixed_pairs = (
        {
            row[::2]
            for row in find_nearest_neighbours(
                embeddings_df.where("vec_id % 10 = 0"), embeddings_df, config
            ).collect()
        }
        for config in (NeighbourSearchConfig(), NeighbourSearchConfig(min_recall=0))
    )
    assert (
        len(fixed_pairs & exact_pairs)
        < 0.95 * len(exact_pairs)
        < len(adaptive_pairs & exact_pairs)
    )


def test_search_ignores_invalid_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(4, [1.0, 1.0, 1.0]), *enumerate(INVALID_EMBEDDINGS, 10)]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).selectExpr("*", "0 AS rank", "0 AS id")
    neighbours_df = find_nearest_neighbours(embeddings_df, embeddings_df)
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -21.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, -21.0),
    ]
    assert sorted(map(tuple, neighbours_df.collect())) == expected
    assert recall(neighbours_df.where("rank = 1"), neighbours_df) == 0.5
    assert (
        find_nearest_neighbours(
            embeddings_df, embeddings_df, exclude_self=False
        ).count()
        == 10
    )
    assert (
        find_nearest_neighbours(embeddings_df, embeddings_df.limit(0)).collect() == []
    )
    assert (
        find_nearest_neighbours(embeddings_df.limit(0), embeddings_df).collect() == []
    )


def test_find_embedding_neighbours_meets_recall_target(spark, data_dir):
    vectors = np.stack(
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in find_exact_neighbours(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    actual = find_embedding_neighbours(spark, data_dir).drop("rank").collect()
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.95 * len(expected)
