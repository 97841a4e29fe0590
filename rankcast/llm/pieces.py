"""Encode texts as SentencePiece token ids and decode them, without a shuffle.

Each task pre-tokenizes a chunk of texts into words with boundary markers, segments the distinct words that are not
yet cached, and gathers the ids back into documents with Arrow. The ``sentencepiece`` package is only used to read the
model file and apply its normalisation rules.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from rankcast.functions.columns import column
from rankcast.functions.columns import text as as_text
from rankcast.llm.frames import chunk_bounds, with_computed_columns
from rankcast.llm.viterbi import Segmenter, Vocabulary

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# All uncached words in a chunk share one trie. Token ids take far more memory, so they are gathered in smaller parts.
CHUNK_BYTES = 6 << 20
PART_BYTES = 1 << 19
WORD_CACHE_BYTES = 12 << 20


@dataclass(frozen=True)
class TokenizerModel:
    """A loaded SentencePiece model: the vocabulary for encoding, and the bytes that each token id decodes to."""

    vocabulary: Vocabulary
    surfaces: list[bytes]
    serialised: bytes
    marks_first_word: bool


class WordCache:
    """Per-task cache of token ids by word. Above ``max_bytes``, it evicts all words not in the latest chunk."""

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = WORD_CACHE_BYTES):
        self.segmenter = Segmenter(vocabulary)
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each of a chunk's distinct words, encoding any cache misses."""
        chunk_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.ids = pa.concat_arrays(
            [self.ids, _encode_words(uncached_words, self.segmenter)]
        )
        token_ids = self.ids.take(cache_indices)
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self.words, self.ids = words, token_ids
        return token_ids


def load_tokenizer_model(path: str | None = None) -> TokenizerModel:
    """Load a unigram or BPE model, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file. Models whose token ids would differ from SentencePiece's are rejected: word and
    character models, those whose pieces span several words, and BPE models with unused or user-defined pieces.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = []
    is_bpe = _is_bpe(model)
    for token_id in range(len(model)):
        piece = model.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " ")
        if model.is_byte(token_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1]] = token_id
        elif model.is_control(token_id) or model.is_unknown(token_id):
            surfaces.append(model.decode([token_id]).encode())
        else:
            surfaces.append(piece.encode())
            if not model.is_unused(token_id):
                ids[piece], scores[piece] = token_id, model.get_score(token_id)
    if any(" " in piece.lstrip(" ") for piece in ids):
        raise ValueError("The model has pieces that span several words")
    vocabulary = Vocabulary(
        ids,
        scores,
        is_bpe,
        [byte_ids[byte] for byte in sorted(byte_ids)],
        model.unk_id(),
    )
    if is_bpe and not _is_merge_only_vocabulary(model, vocabulary):
        raise ValueError("The BPE model has unused or user-defined pieces")
    return TokenizerModel(
        vocabulary,
        surfaces,
        model.serialized_model_proto(),
        model.normalize("a")[0] == WORD_BOUNDARY_MARKER,
    )


def encode(
    docs: DataFrame, model: TokenizerModel, *, text: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching SentencePiece's encoding of the full text, without BOS and EOS tokens.

    A null text gives null, and an empty text gives an empty list. Out-of-vocabulary characters use byte fallback; if
    the model has no byte pieces, each run of them within a word becomes one unknown id. All rows are kept, including
    duplicates. Empty input gives empty output, and existing columns with the output names are replaced.

    Args:
        verify: Also decode the ids and add ``round_trip``, which is true if the result equals the text. It is false
            if normalisation changes the text, or if the text contains the word boundary marker, which SentencePiece
            treats as a space.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model.vocabulary), model.surfaces, model.serialised)
    )
    marks_first_word = model.marks_first_word

    def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        word_cache = None
        for texts in chunks:
            if word_cache is None:
                vocabulary, surfaces, serialised = broadcast_model.value
                word_cache = WordCache(Vocabulary(**vocabulary))
                decode_table = _build_decode_table(
                    surfaces, vocabulary, marks_first_word
                )
                normaliser = sentencepiece.SentencePieceProcessor(
                    model_proto=serialised
                )
            words, text_offsets = _pretokenize(texts, normaliser)
            ids_by_word = word_cache.ids_of(words.dictionary)
            for part in chunk_bounds(texts, PART_BYTES):
                bounds = text_offsets[part.start : part.stop + 1]
                gathered = ids_by_word.take(words.indices[bounds[0] : bounds[-1]])
                ids = _build_list_array(
                    _offsets(gathered)[bounds - bounds[0]],
                    gathered.values,
                    texts[part].is_null(),
                )
                yield (
                    [
                        ids,
                        pc.equal(
                            _decode_chunk(ids, decode_table), texts[part]
                        ).fill_null(True),
                    ]
                    if verify
                    else [ids]
                )

    output_schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_computed_columns(
        docs, as_text(text), encode_chunks, output_schema, CHUNK_BYTES
    )


def decode(
    df: DataFrame, model: TokenizerModel, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` text column, replacing any column of that name.

    A null list gives null, and an empty list gives an empty string. Control ids produce no text, null and
    out-of-range ids are treated as the unknown id, and invalid UTF-8 bytes become U+FFFD.
    """
    decode_table = _build_decode_table(
        model.surfaces, vars(model.vocabulary), model.marks_first_word
    )
    vocab_size = len(model.surfaces)
    unknown_id = model.vocabulary.unknown_id

    def decode_chunks(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for id_lists in chunks:
            flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
            valid_ids = _build_list_array(
                np.append(0, ends),
                np.where(
                    (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, unknown_id
                ),
                id_lists.is_null(),
            )
            yield [_decode_chunk(valid_ids, decode_table)]

    return with_computed_columns(
        df, column(ids).cast("array<bigint>"), decode_chunks, "decoded string"
    )


def _is_bpe(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether the model is BPE rather than unigram, raising ``ValueError`` if it is neither.

    The package does not expose the model type, so it is inferred: only unigram models support n-best encoding, while
    both unigram and BPE models support sampling.
    """
    with suppress(RuntimeError):
        if model.nbest_encode("a", nbest_size=1):
            return False
    try:
        model.encode("a", enable_sampling=True, alpha=0.0, nbest_size=-1)
    except RuntimeError as error:
        raise ValueError("The model is neither a unigram nor a BPE model") from error
    return True


def _is_merge_only_vocabulary(
    model: sentencepiece.SentencePieceProcessor, vocabulary: Vocabulary
) -> bool:
    """Return whether no piece is unused and BPE merges produce every zero-score (possibly user-defined) piece."""
    zero_score_pieces = {
        piece: [vocabulary.ids[piece]]
        for piece, score in vocabulary.scores.items()
        if score == 0
    }
    all_reachable = not zero_score_pieces or list(
        Segmenter(vocabulary).segment(zero_score_pieces)
    ) == list(zero_score_pieces.values())
    return all_reachable and not any(map(model.is_unused, range(len(model))))


def _pretokenize(
    texts: pa.Array, normaliser: sentencepiece.SentencePieceProcessor
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order and each text's offset into them. A word includes its leading boundary markers."""
    buffer, text_starts = bytearray(), [0]
    for text in texts:
        buffer += (
            normaliser.normalize(text.as_py() or "")
            .replace(WORD_BOUNDARY_MARKER, " ")
            .encode()
        )
        text_starts.append(len(buffer))
    is_marker = np.frombuffer(buffer, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(buffer) + 1, bool)
    np.greater(is_marker[1:], is_marker[:-1], out=is_word_start[1:-1])
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(buffer)
    )
    return words.dictionary_encode(), np.searchsorted(
        word_starts, np.array(text_starts, np.int32)
    )


def _encode_words(words: pa.StringArray, segmenter: Segmenter) -> pa.ListArray:
    """Return the token ids for each of the given distinct words."""
    order = pc.sort_indices(words).to_numpy()
    ids = array("i")
    offsets = array("i", [0])
    sorted_words = (
        word
        for batch in np.array_split(order, 16)
        for word in words.take(batch).to_numpy(zero_copy_only=False)
    )
    for segmentation in segmenter.segment(sorted_words):
        ids.fromlist(segmentation)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
        np.argsort(order)
    )


def _decode_chunk(ids: pa.ListArray, decode_table: pa.BinaryArray) -> pa.StringArray:
    flat_ids = ids.values.to_numpy().copy()
    offsets = _offsets(ids)
    vocab_size = len(decode_table) // 2
    # Look up each text's first non-empty piece in the second half of the decode table.
    non_empty = np.flatnonzero((np.diff(_offsets(decode_table)) > 0)[flat_ids])
    first_indices = np.unique(np.searchsorted(non_empty, offsets[:-1]))
    flat_ids[non_empty[first_indices[first_indices < len(non_empty)]]] += vocab_size
    joined = pc.binary_join(
        _build_list_array(offsets, decode_table.take(flat_ids), ids.is_null()), b""
    ).to_pylist()
    return pa.array(
        [None if text is None else text.decode(errors="replace") for text in joined],
        pa.string(),
    )


def _build_decode_table(
    surfaces: list[bytes], vocabulary: dict, marks_first_word: bool
) -> pa.BinaryArray:
    """Build the id-to-bytes lookup table. Its second half holds start-of-text forms, without the added boundary marker."""
    initial_surfaces = list(surfaces)
    for token_id in vocabulary["ids"].values() if marks_first_word else ():
        initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(b" ")
    return pa.array(surfaces + initial_surfaces, pa.binary())


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int32, len(values) + 1)


def _build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray, null_mask: pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=null_mask)
