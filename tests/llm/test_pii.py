"""Tests for PII detection and redaction. All addresses, numbers and names in this file are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from rankcast.llm.identifiers import find_identifiers
from rankcast.llm.pii import RedactionPolicy, sanitise
from rankcast.llm.queries import personal_data
from rankcast.sources.tables import create_small_dataframe
from tests.llm import plain

CARD_NUMBER = "4111 1111 1111 1111"
EDGE_CASE_TEXTS = [
    "a@b.c_d@e.f x@y@z.org 😀 É.me@a-b.example.com. @a.b a@b",
    "1.2.3.4.5.6.7.8 1.2.3.256 0000001.2.3.4 99999999999999999999.1.1.1 999.1.2.3.4",
    f"{CARD_NUMBER} and {CARD_NUMBER[:-1]}2 and {CARD_NUMBER} 1234 and 4111-1111-1111-1111- and ４１１１",
    "+1 (425) 555-0100 +123456789 +1.2.3.4.5.6.7.8.9.0 +30569309025904 30569309025904@b.cd",
    "7" * 300_000 + " x " + "a" * 300_000 + " b@" + "c." * 50_000 + "d",
    " ".join(f"é{number}@a.bc" for number in range(3000)),
]


def generate_filler_text(seed):
    """Generate a seeded random sequence of 40 stop words."""
    return " ".join(
        random.Random(seed).choices(
            "the of and to in is that it for on was as with be by".split(), k=40
        )
    )


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with a surname unique to one email address, a town also seen elsewhere, and unrelated texts."""
    texts = [
        f"Quillfeather {generate_filler_text(seed)} Oakhollow {generate_filler_text(-seed)} q@example.org"
        for seed in range(1, 9)
    ]
    texts += [
        f"{generate_filler_text(20)} Oakhollow",
        f"Farword {generate_filler_text(21)} Brambleworth 10.0.0.1 {generate_filler_text(22)}",
    ]
    texts += [
        f"Templateword {generate_filler_text(30)} {generate_filler_text(31)} t@example.org and so on page{page}"
        for page in range(30)
    ]
    return [
        *texts,
        f"{generate_filler_text(32)} Templateword",
        *(f"so {generate_filler_text(seed)}" for seed in range(100, 400)),
    ]


def get_removed_or_generalised_spans(row):
    return [
        (kind, row.text[start:end])
        for kind, start, end, _ in row.spans
        if kind in ("removed", "generalised")
    ]


def test_find_identifiers_matches_reference_regexes(as_docs):
    rng = random.Random(0)
    fragments = [
        "1",
        "25",
        "256",
        "4111",
        "0",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "(",
        "é",
        "😀",
        "_",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=200)) for _ in range(300)
    ]
    rows = as_docs(texts).select(find_identifiers(col("text"))).collect()
    expected = [
        (
            [("email", 600_004, len(text))]
            if len(text) > 500_000
            else plain.identifiers(text)
        )
        for text in texts
    ]
    assert [
        [(span.kind, span.start, span.end) for span in row[0]] for row in rows
    ] == expected


def test_terms_are_redacted_by_disclosure_risk(as_docs, corpus, python_steps):
    rows = sanitise(as_docs(corpus)).orderBy("doc_id").collect()
    assert get_removed_or_generalised_spans(rows[0]) == [
        ("removed", "Quillfeather"),
        ("generalised", "Oakhollow"),
    ]
    assert (
        rows[0].sanitised
        == f"[REMOVED] {generate_filler_text(1)} [NAME] {generate_filler_text(-1)} [EMAIL]"
    )
    assert get_removed_or_generalised_spans(rows[8]) == [("generalised", "Oakhollow")]
    # A single co-occurrence redacts a term only if it is near the identifier. Near-duplicates count as one.
    assert get_removed_or_generalised_spans(rows[9]) == [("removed", "Brambleworth")]
    assert get_removed_or_generalised_spans(rows[10]) == [] and all(
        row.sanitised == row.text for row in rows[40:]
    )
    assert python_steps() == []


def test_nearby_term_cooccurrence_is_counted_over_whole_documents(as_docs, corpus):
    texts = [
        f"Thornwick w@example.org {generate_filler_text(500)}",
        "Ada Birch 10.0.0.3 Cole Dunn",
        "Ada 10.0.0.3",
    ]
    texts += [f"Thornwick {generate_filler_text(501)} w@example.org"] * 20
    texts += [
        f"Thornwick {generate_filler_text(502)} 10.0.0.2 {generate_filler_text(503)} w@example.org"
    ]
    rows = sanitise(as_docs(texts + corpus)).orderBy("doc_id").collect()
    assert rows[0].sanitised == f"[REMOVED] [EMAIL] {generate_filler_text(500)}"
    assert rows[1].sanitised == "[REMOVED] [REMOVED] [IP] [REMOVED] [REMOVED]"
    assert rows[3].sanitised == f"Thornwick {generate_filler_text(501)} [EMAIL]"


def test_near_duplicates_do_not_affect_support(as_docs, corpus, python_steps):
    supported_texts = [
        f"Marlowick {generate_filler_text(seed)} {generate_filler_text(-seed)} m@example.org"
        for seed in range(600, 604)
    ]
    low_support_texts = [
        f"Fennimore {generate_filler_text(seed)} {generate_filler_text(-seed)} f@example.org"
        for seed in range(700, 703)
    ]
    near_duplicates = [
        f"{text} and so on page{page}"
        for text in (supported_texts[0], low_support_texts[0])
        for page in range(1000)
    ]
    rows = sanitise(
        as_docs(supported_texts + low_support_texts + near_duplicates + corpus)
    ).collect()
    assert [
        get_removed_or_generalised_spans(row) for row in rows if "Marlowick" in row.text
    ] == [[("removed", "Marlowick")]] * 1004
    assert [
        get_removed_or_generalised_spans(row) for row in rows if "Fennimore" in row.text
    ] == [[]] * 1003
    assert python_steps() == []


def test_generalises_with_taxonomy_and_redacts_protected_terms(spark, as_docs, corpus):
    taxonomy_df = create_small_dataframe(
        spark,
        [("OAKHOLLOW", "town"), ("oakhollow", "Quillfeather")],
        "term string, broader string",
    )
    texts = [text.replace("q@example.org", "Pale fever") for text in corpus]
    policy = replace(RedactionPolicy(), protected=["pale fever", "", "the o"])
    first_row = (
        sanitise(as_docs(texts), policy, taxonomy=taxonomy_df)
        .filter("doc_id = 0")
        .first()
    )
    assert (
        first_row.sanitised
        == f"[REMOVED] {generate_filler_text(1)} town {generate_filler_text(-1)} [PROTECTED]"
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = f"{generate_filler_text(0)} " * 5000
    texts = [
        None,
        "",
        "+30569309025904",
        "+30569309025904",
        f"😀 {long_text}Zyx a@b.cd",
        generate_filler_text(1),
        generate_filler_text(2),
        generate_filler_text(3),
    ]
    rows = [(doc_id, text, "old", None) for doc_id, text in enumerate(texts)]
    docs_df = create_small_dataframe(
        spark, rows, "doc int, text string, spans string, terms int"
    )
    result_df = sanitise(docs_df)
    assert result_df.columns == ["doc", "text", "terms", "spans", "sanitised"]
    expected = [
        None,
        "",
        "[PHONE][CARD]",
        "[PHONE][CARD]",
        f"😀 {long_text}[REMOVED] [EMAIL]",
        *texts[5:],
    ]
    assert [row.sanitised for row in sorted(result_df.collect())] == expected
    assert sanitise(docs_df.limit(0)).collect() == []


def test_detect_pii_spans_match_brute_force(spark, data_dir, documents):
    rows = personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == documents.index.tolist()
    for row in rows:
        spans = plain.identifiers(documents.text[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(",")) and bool(
            serialised_spans
        ) == bool(row.spans)
    assert any("removed" in row.spans for row in rows)
