import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rankcast.llm.additive import AdditiveParams, fit_additive
from rankcast.llm.quality import fit_quality, score_quality
from rankcast.llm.queries import score_document_quality
from rankcast.llm.text_features import (
    FEATURES,
    character_classes,
    extract_text_features,
)
from rankcast.sources.tables import create_small_dataframe
from tests.llm.plain import generate_prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    """Generate synthetic prose and corrupt it in one of three ways, chosen by the seed."""
    words = generate_prose(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 30)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def corpus(as_docs):
    return as_docs(
        [
            (
                generate_prose(seed, 40 + seed)
                if seed % 2
                else generate_low_quality_text(seed)
            )
            for seed in range(120)
        ]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(120)),
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    return fit_quality(
        corpus.union(corpus), create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )


def test_text_features_match_hand_computed_values():
    values, null_values, empty_values = extract_text_features(
        pa.array(["Go go GO\nab 12.\nab 12.", None, ""]), character_classes()
    )
    features = dict(zip(FEATURES, values, strict=True))
    expected = {
        "characters": 22,
        "words": 7,
        "upper_share": 3 / 22,
        "digit_share": 4 / 22,
        "top_word_share": 3 / 7,
        "repeated_word_share": 4 / 7,
        "repeated_pair_share": 2 / 6,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not null_values.any() and not empty_values.any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    models = [
        fit_additive(features[:3000], labels[:3000], AdditiveParams(pairs=pairs))
        for pairs in (0, 1)
    ]
    main_effects_accuracy, pairwise_accuracy = (
        ((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]).mean()
        for model in models
    )
    assert (
        main_effects_accuracy < 0.6
        and pairwise_accuracy > 0.95
        and (1, 3) in models[1].tables
    )


def test_classifies_unseen_documents_using_full_text(as_docs, model):
    texts = [
        generate_prose(500, 80),
        generate_low_quality_text(501),
        generate_low_quality_text(502),
        generate_low_quality_text(503),
        generate_prose(500, 80) + " $$$ |" * 200_000,
    ]
    assert [
        row.predicted for row in score_quality(as_docs(texts), model).collect()
    ] == [1, 0, 0, 0, 0]


def test_scoring_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (None, None, "old", 1),
        (1, "", "old", 2),
        (2, "😀\x00", None, 3),
        (2, "😀\x00", None, 3),
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, SCORE string, `result.row` int"
    )
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "result.row", "score", "predicted"]
    null_score, empty_score, unicode_score, duplicate_score = (
        row.score for row in scored.collect()
    )
    assert 0 <= null_score == empty_score <= 1 and unicode_score == duplicate_score
    assert score_quality(docs.limit(0), model).collect() == []


def test_fit_respects_max_rows_and_scores_one_half_without_labels(spark, corpus):
    positive_labels = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in range(120)], LABEL_SCHEMA
    )
    assert fit_quality(corpus, positive_labels, max_rows=9).intercept == pytest.approx(
        np.log(10)
    )
    scored = score_quality(corpus, fit_quality(corpus, positive_labels.limit(0)))
    assert {(row.score, row.predicted) for row in scored.collect()} == {(0.5, 1)}


def test_held_out_documents_are_scored_without_label_leakage(
    spark, data_dir, documents, tmp_path
):
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    documents.assign(lang="xx", source="one").to_parquet(
        tmp_path / "documents.parquet", index=True
    )
    result = score_document_quality(spark, str(tmp_path)).toPandas()
    assert (
        sorted(result.doc_id) == documents.index.tolist()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    held_out_predictions = result[result.held_out].merge(labels)
    assert (
        len(held_out_predictions) == held_out.sum()
        and (held_out_predictions.predicted == held_out_predictions.quality).mean()
        > 0.97
    )
