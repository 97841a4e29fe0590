from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rankcast.llm import mixing
from rankcast.llm.queries import plan_source_mix, compute_source_mix
from rankcast.sources.tables import create_small_dataframe
from tests.llm.plain import WORD


def assert_near_targets(plan_pdf):
    """Assert each source is within half a document of its target and copy counts are the rounded sampling rate."""
    for _, source_pdf in plan_pdf.groupby("source", dropna=False):
        assert (
            abs(
                (source_pdf["size"] * source_pdf.copies).sum() - source_pdf.target.max()
            )
            <= source_pdf["size"].max() / 2 + 1e-6
        )
    assert (
        abs(plan_pdf.copies - (plan_pdf.target / plan_pdf.source_size).fillna(0)) < 1
    ).all() and plan_pdf.copies.max() <= 3


def test_excess_from_capped_sources_is_redistributed(spark):
    sizes = [
        (1, "a", 10),
        (2, "b", 100),
        (3, "c", 500),
        (4, None, 390),
        (5, "empty", 0),
        (6, "unweighted", 0),
    ]
    weights = [
        ("a", 10.0),
        ("b", 2.0),
        ("b", 2.0),
        ("c", 3.0),
        (None, 1.0),
        ("empty", 9.0),
        ("absent", 9.0),
    ]
    targets_df = mixing.compute_source_targets(
        create_small_dataframe(spark, sizes, "id long, source string, size long"),
        create_small_dataframe(spark, weights, "source string, weight double"),
    )
    expected = {"a": 30, "b": 300, "c": 502.5, None: 167.5, "empty": 0, "unweighted": 0}
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )


def test_resampling_with_deep_tree_meets_targets_without_size_bias(spark, python_steps):
    sizes_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 2 = 0, -1, id % 8) AS source", "pow(9, id % 3)::long AS size"
    )
    targets_df = sizes_df.groupBy("source").agg(
        count("*").alias("group_rows"), F.sum("size").alias("source_size")
    )
    targets_df = targets_df.withColumn("target", col("source_size") * 1.3)
    plan_pdf = mixing.plan_resampling(sizes_df, targets_df, fan_in=8).toPandas()
    assert_near_targets(plan_pdf)
    np.testing.assert_allclose(plan_pdf.groupby("size").copies.mean(), 1.3, atol=0.02)
    assert python_steps() == []

    def get_copy_counts(df, seed):
        return dict(
            mixing.plan_resampling(df, targets_df, seed=seed, fan_in=8)
            .select("id", "copies")
            .collect()
        )

    assert (
        dict(zip(plan_pdf.id, plan_pdf.copies))
        == get_copy_counts(sizes_df.repartition(3), 0)
        != get_copy_counts(sizes_df, 1)
    )


def test_edge_case_rows_are_resampled_unchanged(spark):
    rows = [
        (doc_id, "word " * 10, source, "kept")
        for doc_id, source in enumerate(["a", "B", "é", None] * 20)
    ]
    rows += [(None, "no id", "a", None), (90, None, "B", "x"), (91, "", "B", "x")]
    rows += [(92, "w\x0bw\xa0w " * 50_000, "é", "x"), *rows[:2]]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, source string, copies string"
    )
    plan_df = plan_source_mix(docs_df)
    plan_pdf = plan_df.toPandas()
    assert sorted(plan_pdf["size"]) == sorted(
        len(WORD.findall(row[1] or "")) for row in rows
    )
    assert_near_targets(plan_pdf)
    copies_by_id = {row.id: row.copies for row in plan_df.collect()}
    assert copies_by_id[None] == copies_by_id[90] == 3
    resampled_counts = Counter(
        map(tuple, mixing.apply_resampling(docs_df, plan_df).collect())
    )
    assert resampled_counts == Counter(
        row for row in rows for _ in range(copies_by_id[row[0]])
    )
    assert (
        mixing.apply_resampling(
            docs_df.limit(0), plan_source_mix(docs_df.limit(0))
        ).collect()
        == []
    )


def test_source_weights_are_assigned_round_robin(spark, data_dir, documents):
    result_pdf = (
        compute_source_mix(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert (
        result_pdf["size"] == documents.text.map(lambda text: len(WORD.findall(text)))
    ).all()
    weights = np.resize([5, 2, 1], documents.source.nunique())
    np.testing.assert_allclose(
        result_pdf.groupby("source").target.max(),
        weights / weights.sum() * result_pdf["size"].sum(),
    )
    assert (result_pdf.taken == result_pdf["size"] * result_pdf.copies).all()
    assert_near_targets(result_pdf)
    np.testing.assert_allclose(
        result_pdf.groupby("source").taken.sum(),
        result_pdf.groupby("source").target.max(),
        rtol=0.04,
    )
