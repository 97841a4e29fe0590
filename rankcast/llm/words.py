"""Vectorised extraction of characters, words and word n-grams from text batches. Null texts are treated as empty."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def flatten_non_empty(string_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its non-empty strings and their row indices."""
    values = string_lists.flatten()
    non_empty = pc.greater(pc.binary_length(values), 0)
    return (
        values.filter(non_empty),
        pc.list_parent_indices(string_lists).filter(non_empty).to_numpy(),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``WORD_PATTERN`` matches in order, with A-Z lower-cased, and their row indices."""
    return flatten_non_empty(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngrams += hashes[offset : offset + num_ngrams]
        ngrams *= HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(29)
    return ngrams


def row_offsets(row_indices: np.ndarray, num_rows: int) -> list[int]:
    """Return each row's start offset in the ascending ``row_indices``, followed by the last row's end offset."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1)).tolist()


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct word ``n``-gram hashes of each text.

    A text with fewer than ``n`` words produces a single shingle, or none if it has no words.
    """
    words, row_indices = split_words(texts)
    hashes = hash_strings(words)
    offsets = row_offsets(row_indices, len(texts))
    ngrams, shingles = hash_ngrams(hashes, n), []
    for start, end in zip(offsets, offsets[1:]):
        if end - start <= n:
            shingles.append(hash_ngrams(hashes[start:end], max(end - start, 1)))
        else:
            sorted_ngrams = np.sort(ngrams[start : end - n + 1])
            shingles.append(
                sorted_ngrams[
                    np.concatenate(([True], sorted_ngrams[1:] != sorted_ngrams[:-1]))
                ]
            )
    return shingles
