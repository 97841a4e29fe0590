"""Score text quality with an additive model over surface-level text features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from rankcast.functions.columns import column
from rankcast.functions.columns import text as as_text
from rankcast.llm.additive import AdditiveModel, AdditiveParams, fit_additive
from rankcast.llm.frames import list_array, with_computed_columns
from rankcast.llm.text_features import (
    FEATURES,
    character_classes,
    extract_text_features,
)

MAX_TRAINING_ROWS = 40_000


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    params: AdditiveParams = AdditiveParams(),
) -> AdditiveModel:
    """Train a binary classifier for ``label`` on the documents listed in ``labels``.

    Features come from the text only. Null keys and labels other than 0 and 1 are ignored. Duplicate keys are
    deduplicated, keeping the lowest label. With no labelled rows, the model always scores 0.5.

    Args:
        max_rows: Maximum number of training rows, sampled by key hash. Only the sampled keys are broadcast,
            and only their features are collected to the driver.
    """
    texts = docs.select(column(key).alias("key"), as_text(text).alias("text"))
    valid_labels = labels.filter(column(label).isin(0, 1)).select(
        column(key).alias("key"), column(label).alias("label")
    )
    matched_labels = (
        valid_labels.groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(texts, "key", "semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("key"), "key").limit(max_rows)
    char_classes = character_classes()

    def featurize(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for chunk in chunks:
            yield [
                list_array(
                    extract_text_features(chunk, char_classes).ravel(),
                    [len(FEATURES)] * len(chunk),
                )
            ]

    featurized = with_computed_columns(
        texts.join(broadcast(sampled_labels), "key"),
        col("text"),
        featurize,
        "features array<double>",
    )
    sample = (
        featurized.groupBy("key", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("key")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(features, sample["label"].to_numpy().astype(float), params)


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    Every row is scored on its full text. Null texts are treated as empty, and identical texts get identical
    scores. Empty input gives empty output, and existing columns with the two output names are overwritten.
    """
    char_classes = character_classes()

    def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for chunk in chunks:
            scores = model.probabilities(extract_text_features(chunk, char_classes))
            yield [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return with_computed_columns(
        docs, as_text(text), score_chunks, "score double, predicted int"
    )
