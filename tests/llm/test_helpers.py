import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankcast.llm.bloom import BlockedBloomFilter, bloom_filter_join
from rankcast.llm.components import find_component_roots
from rankcast.llm.frames import chunk_bounds
from rankcast.llm.words import shingle_sets
from rankcast.sources.tables import create_small_dataframe
from tests.llm import plain


@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\x1c\x85\xa0", max_size=30), min_size=1
    ),
    st.integers(1, 5),
)
def test_hashed_shingle_overlaps_match_reference(texts, n):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["sliced off", *texts], pa.string())[1:], n)
    ]
    expected = [plain.shingles(text, n) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.lists(st.none() | st.integers(0, 9000)))
def test_chunks_cover_every_text_once(lengths):
    texts = pa.array(
        [length and "x" * length or None for length in lengths], pa.string()
    )
    assert [
        text for chunk in chunk_bounds(texts, 5000) for text in texts[chunk]
    ] == list(texts)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr("concat('key ', id) AS key", "id")
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 10000"), "key")
    hits_df = bloom.possible_hits(keys_df)
    assert hits_df.filter("id < 10000").count() == 10_000 < hits_df.count() < 10_500
    assert hits_df.count() + bloom.sure_misses(keys_df).count() == 100_000


def test_bloom_filter_join_matches_left_join(spark):
    left_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    summary_rows = [(7, 2001, "hot"), (10, 1, "cold"), (-1, 1, "absent")]
    summary_df = create_small_dataframe(
        spark, summary_rows, "key long, group_rows long, tag string"
    )
    assert sorted(
        bloom_filter_join(left_df, summary_df, "key").select("id", "tag").collect()
    ) == sorted(left_df.join(summary_df, "key", "left").select("id", "tag").collect())


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_match_reference_regardless_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1001, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    roots = dict(
        find_component_roots(
            create_small_dataframe(spark, edges, "node long, other long"),
            links_per_task,
        ).collect()
    )
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[root] for node, root in roots.items()} == expected
    assert len(set(roots.values())) == len(set(expected.values()))
