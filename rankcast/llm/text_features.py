"""Text quality features that separate prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankcast.llm.words import (
    HASH_MULTIPLIER,
    code_points,
    hash_strings,
    hash_ngrams,
    flatten_non_empty,
    split_words,
)

CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "sentence_mark", "symbol")
SENTENCE_MARKS = ".,;:'\"。、"
FEATURES = (
    "characters",
    "words",
    "word_length",
    "words_per_line",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "short_word_share",
    "long_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "finished_line_share",
)


def character_classes() -> np.ndarray:
    """Return the ``CHARACTER_CLASSES`` index of every code point in the first two Unicode planes."""

    def classify(character: str) -> str:
        if character.isupper():
            return "upper"
        if character.isspace():
            return "space"
        if character in SENTENCE_MARKS:
            return "sentence_mark"
        return {"L": "lower", "M": "lower", "N": "digit"}.get(
            unicodedata.category(character)[0], "symbol"
        )

    return np.array(
        [
            CHARACTER_CLASSES.index(classify(chr(code_point)))
            for code_point in range(0x20000)
        ],
        np.uint8,
    )


def extract_text_features(texts: pa.Array, class_lookup: np.ndarray) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are 0 for a null or empty text."""
    texts, num_texts = texts.fill_null(""), len(texts)
    class_counts = np.zeros((num_texts, len(CHARACTER_CLASSES)))
    for row, text in enumerate(texts.to_pylist()):
        class_counts[row] = np.bincount(
            class_lookup.take(code_points(text), mode="clip"),
            minlength=len(CHARACTER_CLASSES),
        )
    char_count = class_counts.sum(axis=1)

    words, word_rows = split_words(texts)
    lines, line_rows = flatten_non_empty(pc.split_pattern(texts, "\n"))
    word_count = np.bincount(word_rows, minlength=num_texts)
    word_lengths = pc.utf8_length(words).to_numpy()
    word_hashes = hash_strings(words)
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines), -1)
    ends_sentence = pc.is_in(
        last_chars, pa.array(list('.?"。'), last_chars.type)
    ).to_numpy(zero_copy_only=False)

    def mean_per_text(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, num_texts) / np.maximum(
            np.bincount(rows, minlength=num_texts), 1
        )

    def compute_repetition_ratios(
        hashes: np.ndarray, rows: np.ndarray, n: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text, the fraction of n-grams equal to the most frequent one and the fraction seen earlier."""
        ngrams = hash_ngrams(hashes, n)
        within_text = rows[: len(ngrams)] == rows[n - 1 :]
        rows = rows[: len(ngrams)][within_text]
        # The row index occupies the high bits of the sort key, so sorting preserves row order.
        keys = np.sort(
            rows.astype(np.uint64) << np.uint64(44)
            | (ngrams[within_text] * HASH_MULTIPLIER) >> np.uint64(20)
        )
        run_starts = np.flatnonzero(
            np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))
        )
        top_count = np.zeros(num_texts, np.int64)
        total = np.bincount(rows, minlength=num_texts)
        np.maximum.at(
            top_count, rows[run_starts], np.diff(run_starts, append=len(keys))
        )
        return top_count / np.maximum(total, 1), (
            total - np.bincount(rows[run_starts], minlength=num_texts)
        ) / np.maximum(total, 1)

    return np.column_stack(
        [
            char_count,
            word_count,
            mean_per_text(word_lengths, word_rows),
            word_count / np.maximum(np.bincount(line_rows, minlength=num_texts), 1),
            class_counts / np.maximum(char_count, 1)[:, None],
            mean_per_text((word_lengths > 1) & (word_lengths < 4), word_rows),
            mean_per_text(word_lengths > 15, word_rows),
            *compute_repetition_ratios(word_hashes, word_rows),
            compute_repetition_ratios(word_hashes, word_rows, 2)[1],
            compute_repetition_ratios(word_hashes, word_rows, 5)[1],
            compute_repetition_ratios(hash_strings(lines), line_rows)[1],
            mean_per_text(ends_sentence, line_rows),
        ]
    )
