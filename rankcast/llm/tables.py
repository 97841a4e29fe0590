"""Read the corpus tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, widening narrower integer and float types to match the schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
