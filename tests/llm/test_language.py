import zlib

import numpy as np
import pytest

from rankcast.llm.language import fit_languages, fit_svm, identify_languages
from rankcast.llm.queries import predict_document_languages
from rankcast.sources.tables import create_small_dataframe
from tests.llm.plain import SYLLABLES, generate_prose

SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_prose(seed, 40, lang))
        for lang in SYLLABLES
        for seed in range(60)
    ]
    rows += [
        ("ja", "競馬の予想をします"),
        ("ja", "東京は晴れです"),
        (None, "no language"),
        ("xx", "123"),
        ("en", None),
    ]
    return fit_languages(
        create_small_dataframe(spark, rows * 2, SCHEMA), rows_per_language=50
    )


def test_languages_are_compared_pairwise_only_within_their_family(model):
    assert model.families == [("de", "en", "nl"), ("es", "fr"), ("ja",)]
    assert len(model.weights) == 3 + 3 + 1 and (("de",), ("nl",)) in model.contests


def test_identifies_language_of_short_unseen_texts(spark, model):
    rows = [
        (lang, generate_prose(seed, 8, lang).upper())
        for lang in SYLLABLES
        for seed in range(100, 140)
    ]
    result_pdf = identify_languages(
        create_small_dataframe(spark, [*rows, ("ja", "東京の競馬です")], SCHEMA), model
    ).toPandas()
    assert (
        result_pdf.lang == result_pdf.lang_pred
    ).mean() > 0.97 and result_pdf.lang_pred.iloc[-1] == "ja"


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [
        None,
        "",
        "12 + 3 😀",
        "é",
        "é",
        generate_prose(0, 200, "en") + generate_prose(0, 60_000, "es"),
    ]
    docs_df = create_small_dataframe(
        spark,
        [(text, "old", None) for text in texts],
        "text string, score string, row int",
    )
    result_df = identify_languages(docs_df, model)
    assert result_df.columns == ["text", "row", "lang_pred", "score"]
    predictions = [(row.lang_pred, row.score) for row in result_df.collect()]
    assert (
        predictions[:3] == [("und", 0.0)] * 3
        and predictions[3] == predictions[4]
        and (predictions[3][0], predictions[5][0]) == ("fr", "es")
    )
    assert identify_languages(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("fr", "oui")], ("fr", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(
    spark, as_docs, rows, expected
):
    model = fit_languages(create_small_dataframe(spark, rows, SCHEMA))
    assert identify_languages(as_docs(["word"]), model).first()[2:] == expected


def test_svm_converges_to_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6))
    labels = np.sign(features[:, 0] + rng.normal(size=300) / 2)
    expected_weights = np.zeros(6)
    for _ in range(20_000):
        expected_weights += 5e-4 * (
            (labels * np.maximum(1 - labels * (features @ expected_weights), 0))
            @ features
            - expected_weights
        )
    np.testing.assert_allclose(
        fit_svm(features, labels, cost=1.0), expected_weights, atol=0.01
    )


def test_held_out_documents_are_scored_but_excluded_from_training(
    spark, documents, tmp_path
):
    is_held_out = documents.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    documents.assign(lang=documents.lang.mask(is_held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet", index=True
    )
    result_pdf = (
        predict_document_languages(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert (result_pdf.held_out == is_held_out).all() and result_pdf.score.between(
        0, 1
    ).all()
    assert (result_pdf.lang_pred == documents.lang)[
        result_pdf.held_out
    ].mean() > 0.98 and "xx" not in set(result_pdf.lang_pred)
