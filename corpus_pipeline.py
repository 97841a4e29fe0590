"""Convert raw documents to token IDs: filter by quality, deduplicate, redact PII, resample sources and tokenize.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr

from rankcast.llm.frames import pack_row_struct, unpack_row_struct
from rankcast.llm.jaccard import JaccardJoin
from rankcast.llm.mixing import apply_resampling
from rankcast.llm.pieces import encode, load_tokenizer_model
from rankcast.llm.pii import sanitise
from rankcast.llm.quality import score_quality
from rankcast.llm.queries import plan_source_mix, train_quality_model
from rankcast.llm.tables import read_corpus
from rankcast.session import build_session
from rankcast.sources.storage import new_temp_folder
from rankcast.sources.tables import write_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.5 on a quality model trained on the labelled documents in ``sf_dir``.

    The score depends only on the full text, with null treated as empty, so duplicate rows are kept or dropped together.
    If there are no labels, all rows are kept. Other columns pass through regardless of name. Empty input stays empty.
    """
    scored = score_quality(
        pack_row_struct(docs, text=col("text")), train_quality_model(spark, sf_dir)
    )
    return unpack_row_struct(scored.filter("predicted = 1"), [])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the smallest ID per group.

    Null IDs sort last. Texts that are null or have no words never count as duplicates. Full texts are compared.
    Other columns pass through regardless of name. Empty input stays empty.
    """
    return JaccardJoin().deduplicate(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII (addresses, numbers and terms that reveal them) and update ``n_chars`` for modified texts.

    No rows are dropped, and identical texts are redacted identically. Null and empty texts are unchanged.
    Other columns pass through regardless of name. Empty input stays empty.
    """
    sanitised = sanitise(pack_row_struct(docs, text=col("text")))
    row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("IF(size(spans) > 0, length(sanitised), row.n_chars)")
        )
    return unpack_row_struct(sanitised.select(row.alias("row")), [])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to reach the target source weights at the same total word count.

    Copies keep their ID. Null is treated as a separate source, and rows with the same ID and source are sampled
    equally often. Texts with no words use their source's sampling rate rounded down. Other columns pass through
    regardless of name. Empty input stays empty.
    """
    return apply_resampling(docs, plan_source_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id, source, n_tokens, token_ids, round_trip``.

    Null text yields null token IDs and empty text yields no tokens. Other columns are dropped. Empty input stays empty.
    """
    encoded = encode(
        docs.select("doc_id", "source", "text"), load_tokenizer_model(), verify=True
    )
    return encoded.select(
        "doc_id",
        "source",
        array_size("token_ids").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage writes a table under its name for the next to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = output_dir or new_temp_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
