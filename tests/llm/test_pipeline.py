import pandas as pd
import pytest
import sentencepiece

import corpus_pipeline
from rankcast.llm.pieces import load_tokenizer_model
from rankcast.sources.tables import create_small_dataframe
from tests.llm import plain


def test_each_stage_consumes_previous_stage_output(
    spark, data_dir, documents, tmp_path
):
    result_pdf = corpus_pipeline.run(spark, data_dir, str(tmp_path)).toPandas()
    filtered_pdf, deduplicated_pdf, redacted_pdf, resampled_pdf = (
        pd.read_parquet(tmp_path / name).set_index("doc_id").sort_index()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    labels_pdf = pd.read_parquet(f"{data_dir}/labels.parquet")
    assert (
        labels_pdf.doc_id.isin(filtered_pdf.index) == labels_pdf.quality
    ).mean() > 0.98
    pd.testing.assert_frame_equal(filtered_pdf, documents.loc[filtered_pdf.index])

    roots = plain.find_connected_components(
        filtered_pdf.index, plain.find_similar_pairs(filtered_pdf.text.to_dict())
    )
    pd.testing.assert_frame_equal(
        deduplicated_pdf, filtered_pdf.loc[sorted(set(roots.values()))]
    )

    has_pii = deduplicated_pdf.text.map(plain.identifiers).map(bool)
    assert (
        has_pii.any() and not redacted_pdf.text.map(plain.identifiers).map(bool).any()
    )
    assert (redacted_pdf.n_chars == redacted_pdf.text.str.len())[has_pii].all()
    pd.testing.assert_frame_equal(redacted_pdf[~has_pii], deduplicated_pdf[~has_pii])

    pd.testing.assert_frame_equal(resampled_pdf, redacted_pdf.loc[resampled_pdf.index])
    assert resampled_pdf.index.value_counts().max() in (
        2,
        3,
    ) and resampled_pdf.index.nunique() < len(redacted_pdf)
    assert resampled_pdf.text.str.count(plain.WORD).sum() == pytest.approx(
        redacted_pdf.text.str.count(plain.WORD).sum(), rel=0.03
    )

    processor = sentencepiece.SentencePieceProcessor(
        model_proto=load_tokenizer_model().serialised
    )
    assert [
        list(ids) for ids in result_pdf.sort_values("doc_id").token_ids
    ] == processor.encode(resampled_pdf.text.tolist())


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, tiny_dir, documents, name, stage
):
    sample_text = documents.text[17]
    rows = [
        (1, sample_text, "en", "a", 1),
        (1, sample_text, "en", "a", 1),
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
    ]
    rows += [
        (None, None, None, None, None),
        (4, plain.generate_prose(0, 50_000), "en", "b", 5),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    colliding_columns = [
        f"'mine' AS {column}"
        for column in "score predicted row digest spans size token_ids".split()
    ]
    docs_df = create_small_dataframe(spark, rows, schema).selectExpr(
        "*", *colliding_columns
    )
    result_df = stage(spark, docs_df, tiny_dir)
    output_rows = result_df.collect()
    if name == "pieces":
        assert [row.n_tokens and 1 for row in output_rows] == [1, 1, None, 0, None, 1]
    else:
        assert (
            result_df.dtypes == docs_df.dtypes
            and output_rows
            and set(output_rows) <= set(docs_df.collect())
        )
    assert len(output_rows) == {"near_duplicates": 5, "personal_data": 6}.get(
        name, len(output_rows)
    )
    assert stage(spark, docs_df.limit(0), tiny_dir).collect() == []
