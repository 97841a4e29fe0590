import pandas as pd
import pytest
from pyspark.sql.functions import col

from rankcast.llm import sharding
from rankcast.llm.queries import shard_documents


def assign_shards_sequentially(rows, max_bytes, shard=1):
    """Map the key of each ``(key, hash, size)`` row to a shard by recursively splitting oversized buckets."""
    if len(rows) < 2 or sum(size for *_, size in rows) <= max_bytes:
        return {key: shard for key, *_ in rows}
    child_buckets = [
        [row for row in rows if row[1] >> 64 - shard.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return assign_shards_sequentially(
        child_buckets[0], max_bytes, 2 * shard
    ) | assign_shards_sequentially(child_buckets[1], max_bytes, 2 * shard + 1)


@pytest.mark.parametrize("broadcast_slots", [0, sharding.BROADCAST_SLOTS])
def test_splits_only_oversized_buckets(
    spark, monkeypatch, python_steps, broadcast_slots
):
    monkeypatch.setattr(sharding, "BROADCAST_SLOTS", broadcast_slots)
    size_expr = "IF(id % 300 = 0, 4 * id, id % 17) AS size"
    df = spark.range(1500).selectExpr("id AS doc_id", "xxhash64(id) AS hash", size_expr)
    result = sharding.assign_shards(df, 2500, size=col("size")).toPandas()
    assert dict(zip(result.doc_id, result.shard)) == assign_shards_sequentially(
        df.collect(), 2500
    )
    shard_stats = result.groupby("shard").agg(
        rows=("size", "size"), bytes=("size", "sum"), told=("shard_bytes", "max")
    )
    assert (shard_stats.bytes == shard_stats.told).all() and shard_stats[
        shard_stats.bytes > 2500
    ].rows.tolist() == [1, 1]
    assert (
        result.depth.max() > result.depth.min() + 2 * sharding.SPARE_BITS
        and python_steps() == []
    )


def test_hot_key_overflows_into_shards_within_size_limit(spark):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -7 END AS doc_id",
        "CASE WHEN id > 9 THEN 'ééééé' WHEN id > 4 THEN '' END AS text",
        "'old' AS shard",
        "id AS row",
    )
    result = sharding.assign_shards(df, 1000).toPandas()
    assert list(result) == [
        "doc_id",
        "text",
        "row",
        *sharding.SHARD_COLUMNS,
    ] and sorted(result.row) == list(range(900))
    assert (
        result.row_bytes.sum() == 8900
        and result.groupby("shard").row_bytes.sum().max() <= 1000
    )
    assert ((result.shard < 0) == (result.row % 3 > 0)).all()


def test_empty_input_produces_no_shards(as_docs, tmp_path):
    assert (
        sharding.write_shards(
            sharding.assign_shards(as_docs([]), 10), str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_every_document_is_in_exactly_one_file(spark, data_dir, documents, tmp_path):
    result = shard_documents(spark, data_dir, str(tmp_path), limit=160_000).toPandas()
    docs_by_shard = {
        int(path.parent.name[6:]): pd.read_parquet(path)
        for path in tmp_path.rglob("*.parquet")
    }
    assert (
        len(docs_by_shard)
        == len(list(tmp_path.rglob("*.parquet")))
        == result.shard.nunique()
        > 16
    )
    for shard, shard_docs in docs_by_shard.items():
        assert len("".join(shard_docs.text).encode()) <= 160_000
        assert set(shard_docs.doc_id) == set(result.doc_id[result.shard == shard])
    written_docs = pd.concat(docs_by_shard.values()).set_index("doc_id").sort_index()
    pd.testing.assert_frame_equal(written_docs[list(documents)], documents)
