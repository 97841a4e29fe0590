import random
import struct
from unittest.mock import patch

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rankcast.llm.pieces import WordCache, decode, encode, load_tokenizer_model
from rankcast.llm.queries import tokenize_documents
from rankcast.llm.viterbi import Segmenter, Vocabulary
from rankcast.sources.tables import create_small_dataframe
from tests.llm.plain import generate_prose

# Synthetic unigram vocabulary mapping each piece to its log probability.
UNIGRAMS = {
    " ": -2.1,
    "a": -3.3,
    "b": -3.7,
    "c": -4.2,
    " a": -2.9,
    "ab": -3.1,
    "bc": -2.6,
    "abc": -7.5,
    "cab": -5.3,
}
RANKS = {piece: -rank for rank, piece in enumerate(UNIGRAMS, 1)}
NON_METASPACE_CHARS = st.characters(codec="utf-8", exclude_characters="▁")
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces" + " " * 41 + "and many ",
    "tabs\tand\r\nlines;\r\n\n",
    "<s> </s> <unk> <0x41>",
    "日本語 Ελληνικά 😀 \U0001fae0\x00� ﬁ é",
    "a" * 5000,
    "= " + "=" * 333 + " " + "-" * 100,
    generate_prose(0, 100_000, "de"),
]
# SentencePiece protobuf enum values for model types and piece types.
UNIGRAM, BPE, WORDS = 1, 2, 3
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


def write_model(path, model_type, scores, special_pieces=(), byte_fallback=False):
    """Write a synthetic SentencePiece model as a protobuf file and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((*entry, NORMAL) for entry in scores.items()),
        *special_pieces,
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    encoded_pieces = [
        encode_field(
            1,
            encode_field(1, piece.replace(" ", "▁").encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )
        for piece, score, piece_type in pieces
    ]
    # In TrainerSpec, field 3 is model_type and field 35 is byte_fallback, which needs a two-byte tag.
    path.write_bytes(
        b"".join(encoded_pieces)
        + encode_field(2, bytes([3 << 3, model_type, 0x98, 0x02, byte_fallback]))
    )
    return str(path)


@pytest.fixture(scope="module")
def model():
    return load_tokenizer_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialised)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model.vocabulary)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("theraino.=é\n ", min_size=1) | st.text(NON_METASPACE_CHARS, min_size=1)
    )
)
def test_segmentation_matches_sentencepiece_bpe(library, segmenter, words):
    words = sorted([*words, *(word[:3] for word in words)])
    paths = segmenter.segment(f" {word}" for word in words)
    assert list(map(list, paths)) == list(map(library.encode, words))


@pytest.mark.parametrize(("max_bytes", "forgotten"), [(1 << 20, []), (0, [" rain"])])
def test_word_is_resegmented_only_after_cache_eviction(
    model, library, segmenter, max_bytes, forgotten
):
    cache = WordCache(model.vocabulary, max_bytes)
    segment_calls = []

    def spy_on_segment(words):
        segment_calls.append(list(words))
        return segmenter.segment(segment_calls[-1])

    with patch.object(cache.segmenter, "segment", spy_on_segment):
        for words in (
            [],
            ["the", "rain"],
            ["日本語", "the", "therein"],
            ["rain", "therein", "the"],
        ):
            token_ids = cache.ids_of(
                pa.array([f" {word}" for word in words], pa.string())
            )
            assert token_ids.to_pylist() == list(map(library.encode, words))
    assert segment_calls == [[], [" rain", " the"], [" therein", " 日本語"], forgotten]


@given(st.lists(st.text("abc ", max_size=9)))
def test_unigram_segmentation_maximises_score(words):
    def compute_best_score(word):
        return (
            max(
                score + compute_best_score(word[len(piece) :])
                for piece, score in UNIGRAMS.items()
                if word.startswith(piece)
            )
            if word
            else 0
        )

    pieces = list(UNIGRAMS)
    segmenter = Segmenter(
        Vocabulary(
            {piece: pieces.index(piece) for piece in pieces}, UNIGRAMS, merges=False
        )
    )
    for word, path in zip(sorted(words), segmenter.segment(sorted(words)), strict=True):
        assert "".join(pieces[token_id] for token_id in path) == word
        assert sum(UNIGRAMS[pieces[token_id]] for token_id in path) == pytest.approx(
            compute_best_score(word)
        )


@pytest.mark.parametrize(
    ("kind", "scores", "special", "byte_fallback"),
    [
        pytest.param(UNIGRAM, UNIGRAMS, [], True, id="unigram"),
        pytest.param(UNIGRAM, UNIGRAMS, [], False, id="unigram without bytes"),
        pytest.param(UNIGRAM, RANKS, [], True, id="unigram with whole scores"),
        pytest.param(
            UNIGRAM,
            UNIGRAMS,
            [("ca", -0.5, UNUSED), ("<x>", 0, USER_DEFINED)],
            True,
            id="special pieces",
        ),
        pytest.param(BPE, RANKS, [], False, id="merges without bytes"),
        pytest.param(BPE, UNIGRAMS, [], True, id="merges with fractional scores"),
    ],
)
def test_model_variants_match_sentencepiece(
    as_docs, tmp_path, kind, scores, special, byte_fallback
):
    path = write_model(tmp_path / "small.model", kind, scores, special, byte_fallback)
    rng = random.Random(0)
    texts = ["".join(rng.choices([*"aabbcc  zé", "<x>"], k=i % 40)) for i in range(400)]
    model = load_tokenizer_model(path)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sorted(decode(encode(as_docs(texts).coalesce(1), model), model).collect())
    assert [row.token_ids for row in rows] == processor.encode(texts)
    assert [row.decoded for row in rows] == [
        processor.decode(row.token_ids) for row in rows
    ]


@pytest.mark.parametrize("special", [("ca", -1, UNUSED), ("<x>", 0, USER_DEFINED)])
def test_rejects_bpe_model_with_unused_or_user_defined_pieces(tmp_path, special):
    with pytest.raises(ValueError, match="unused or user-defined"):
        load_tokenizer_model(
            write_model(tmp_path / "small.model", BPE, RANKS, [special])
        )


def test_rejects_word_model(tmp_path):
    with pytest.raises(ValueError, match="neither a unigram nor a BPE"):
        load_tokenizer_model(write_model(tmp_path / "small.model", WORDS, RANKS))


def test_each_trie_node_is_scored_once(model):
    class LookupRecorder(dict):
        def __missing__(self, key):
            lookups.append(key)
            return original_arcs[key]

    segmenter = Segmenter(model.vocabulary)
    lookups = []
    words = [" the", " then", " there", " these", " to"]
    original_arcs, segmenter.arcs = segmenter.arcs, LookupRecorder()
    list(segmenter.segment(words))
    assert len(lookups) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, None, EDGE_CASE_TEXTS[3]]
    docs_df = create_small_dataframe(
        spark,
        [(text, "old", 1) for text in texts],
        "text string, token_ids string, decoded int",
    )
    result_df = decode(encode(docs_df.coalesce(2), model, verify=True), model)
    assert result_df.columns == ["text", "token_ids", "round_trip", "decoded"]
    expected = [
        (text, None if text is None else library.encode(text), True, text)
        for text in texts
    ]
    assert list(map(tuple, result_df.collect())) == expected
    assert encode(docs_df.limit(0), model).collect() == []
    assert (
        encode(docs_df.where("text IS NULL"), model, verify=True).first().token_ids
        is None
    )


def test_literal_metaspace_is_encoded_as_space(as_docs, model, library):
    row = encode(as_docs(["a▁b"]), model, verify=True).first()
    assert (row.token_ids, row.round_trip) == (library.encode("a▁b"), False)


def test_decode_handles_special_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE6>")
    sequences = [
        [1, *word_ids, 2],
        [],
        [1],
        [lead_byte_id, *word_ids],
        [0, *word_ids],
        [None, -5, 99_999],
    ]
    decoded_rows = decode(
        create_small_dataframe(spark, zip(sequences), "token_ids array<int>").coalesce(
            1
        ),
        model,
    ).collect()
    assert [row.decoded for row in decoded_rows] == [
        library.decode(ids) for ids in [*sequences[:-1], [0, 0, 0]]
    ]


def test_tokenize_documents_matches_sentencepiece(spark, data_dir, documents, library):
    result_pdf = tokenize_documents(spark, data_dir).toPandas().sort_values("doc_id")
    assert [list(ids) for ids in result_pdf.token_ids] == library.encode(
        documents.text.tolist()
    )
    assert (
        result_pdf.round_trip.all()
        and (result_pdf.n_tokens == result_pdf.token_ids.map(len)).all()
    )
