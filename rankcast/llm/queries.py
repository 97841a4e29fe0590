"""Predefined corpus queries. Each takes a SparkSession and a directory with the tables in ``rankcast.llm.tables``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from rankcast.llm import mixing
from rankcast.llm.additive import AdditiveModel
from rankcast.llm.embedding_dedup import find_near_duplicate_vectors
from rankcast.llm.identifiers import IDENTIFIER_TYPES
from rankcast.llm.jaccard import JaccardJoin
from rankcast.llm.language import fit_languages, identify_languages
from rankcast.llm.neighbours import find_nearest_neighbours
from rankcast.llm.pieces import encode, load_tokenizer_model
from rankcast.llm.pii import sanitise
from rankcast.llm.quality import fit_quality, score_quality
from rankcast.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from rankcast.llm.tables import read_corpus
from rankcast.llm.urls import apply_url_rules
from rankcast.operators.ordering import nulls_last_key, with_index
from rankcast.sources.storage import reliable_checkpoint, new_output_folder
from rankcast.sources.tables import create_small_dataframe

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
SHARD_BYTES = 8 << 20
QUERY_STRIDE = 20


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for evaluation."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    labels = read_corpus(spark, data_dir, "labels").filter(_assign_fold(3) != 1)
    return fit_quality(read_corpus(spark, data_dir, "documents"), labels)


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether decoding reproduces the original text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode(docs, load_tokenizer_model(model_path), verify=True)
    return encoded.select(
        "doc_id", array_size("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


def classify_page_urls(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to the URL ``blocklist`` if no rule matches."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    classified = apply_url_rules(
        pages,
        create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        ),
        blocklist,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to shards of at most ``limit`` bytes of text and return their shard assignments."""
    assigned = assign_shards(read_corpus(spark, data_dir, "documents"), limit)
    written = write_shards(
        assigned, f"{output_dir or new_output_folder(spark, 'shards')}/documents"
    )
    return written.select(
        "doc_id", *SHARD_COLUMNS, lit(limit).cast("long").alias("byte_limit")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a 5-gram Jaccard similarity of at least 0.75.

    ``n_links`` is the number of other documents that each one links to directly.
    """
    return JaccardJoin().link_counts(read_corpus(spark, data_dir, "documents"))


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the same size as the corpus."""
    plan = plan_source_mix(read_corpus(spark, data_dir, "documents")).withColumnRenamed(
        "id", "doc_id"
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Build a resampling plan, assigning ``SOURCE_WEIGHTS`` round-robin to sources in code point order, nulls last."""
    sizes = mixing.measure(docs)
    sources = reliable_checkpoint(sizes.select("source").distinct()).withColumn(
        "name", nulls_last_key(["source"])
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("place") % len(SOURCE_WEIGHTS)).cast("int")]
    weights = with_index(sources, [], "name", "place").select(
        "source", weight.alias("weight")
    )
    return mixing.plan_resampling(sizes, mixing.compute_source_targets(sizes, weights))


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training for evaluation."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with a cosine similarity of at least 0.93 and mark the first in each group as kept."""
    linked = find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), scope="label"
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII identifiers by kind, and list their spans along with those of re-identifying terms.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` is the digest of the identifier spans only.
    """
    sanitised = sanitise(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = [kind.name for kind in IDENTIFIER_TYPES]

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    counts = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    digest = sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256")
    return sanitised.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
