"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. A within-family
classifier is trained on just two related languages, so it learns only the features that distinguish them.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    regexp_extract_all,
    row_number,
)

from rankcast.functions.columns import text as as_text
from rankcast.llm.additive import sigmoid
from rankcast.llm.frames import list_array, uniform, with_computed_columns
from rankcast.llm.words import code_points
from rankcast.sources.tables import create_small_dataframe

UNDETERMINED = "und"
# ISO 639-1 codes of languages that are easily confused, by family. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}
ROWS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 200
FEATURE_HASH_BITS = 12
NUM_HASH_FEATURES = 1 << FEATURE_HASH_BITS
EXCERPT_WORDS = 6
# Scaled so that a text on the margin boundary gets a confidence of 0.98.
MARGIN_SCALE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``families`` groups its languages, and ``weights`` has one row per class pair in ``contests``."""

    families: list[tuple[str, ...]]
    weights: np.ndarray

    @property
    def contests(self) -> list[tuple[tuple[str, ...], tuple[str, ...]]]:
        """Each binary classifier's positive and negative languages: family pairs, then pairs within each family."""
        language_pairs = [
            ((first,), (second,))
            for family in self.families
            for first, second in combinations(family, 2)
        ]
        return [*combinations(self.families, 2), *language_pairs]

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each n-gram profile."""
        languages = np.full(len(profiles), UNDETERMINED, object)
        if not self.families:
            return languages, np.zeros(len(profiles))
        pair_counts = [
            len(classes) * (len(classes) - 1) // 2
            for classes in (self.families, *self.families)
        ]
        family_weights, *language_weights = np.split(
            self.weights, np.cumsum(pair_counts)[:-1]
        )
        family_indices, scores = _predict_one_vs_one(
            profiles, family_weights, len(self.families)
        )
        has_letters = profiles.any(axis=1)
        for index, (family, weights) in enumerate(
            zip(self.families, language_weights, strict=True)
        ):
            rows = np.flatnonzero((family_indices == index) & has_letters)
            predictions, confidence = _predict_one_vs_one(
                profiles[rows], weights, len(family)
            )
            languages[rows] = np.array(family, object)[predictions]
            scores[rows] *= confidence
        return languages, scores * has_letters


def fit_languages(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    cost: float = 4.0,
) -> LanguageModel:
    """Train a model to predict ``language`` from ``text`` alone. Each binary classifier is fitted in its own task.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Empty input gives a model that
    always predicts ``und``. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct languages.

    Args:
        rows_per_language: Maximum texts per class of a binary classifier, sampled by hash. Each is used both in
            full and as an excerpt of a few words, so that short texts are recognised too.
        cost: Weight of the squared hinge loss relative to the L2 penalty.
    """
    spark = docs.sparkSession
    labelled = docs.select(as_text(language).alias("lang"), as_text(text).alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {language} has more than {MAX_LANGUAGES} languages")
    model = LanguageModel(
        _group_by_family(sorted(counts), families), np.zeros((0, NUM_HASH_FEATURES))
    )
    if not model.contests:
        return model

    # Downsample by hash before the window, so that no task has to rank all texts of a language.
    sampling_rates = [
        (lang, 1.25 * rows_per_language / count) for lang, count in counts.items()
    ]
    sample = (
        labelled.withColumn("draw", uniform("text"))
        .join(
            broadcast(
                create_small_dataframe(
                    spark, sampling_rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .filter("draw < rate")
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= rows_per_language)
    )
    assignment_rows = [
        (classifier_id, lang, sign, max(rows_per_language // len(class_languages), 1))
        for classifier_id, class_pair in enumerate(model.contests)
        for sign, class_languages in zip((1, -1), class_pair)
        for lang in class_languages
    ]
    assignments = create_small_dataframe(
        spark, assignment_rows, "contest int, lang string, sign int, quota int"
    )
    examples = (
        _build_sparse_profiles(sample)
        .join(broadcast(assignments), "lang")
        .filter("place <= quota")
    )

    def fit_classifier(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("lang", "ascending"), ("place", "ascending"), ("pos", "ascending")]
        )
        feature_indices = rows["slots"].combine_chunks()
        profiles = np.zeros((len(rows), NUM_HASH_FEATURES), np.float32)
        profiles[feature_indices.value_parent_indices(), feature_indices.flatten()] = (
            rows["shares"].combine_chunks().flatten()
        )
        weights = fit_svm(profiles, rows["sign"].to_numpy().astype(np.float32), cost)
        return pa.table(
            {
                "contest": rows["contest"][:1],
                "weights": list_array(weights, [NUM_HASH_FEATURES]),
            }
        )

    fitted = (
        examples.groupBy("contest")
        .applyInArrow(fit_classifier, "contest int, weights array<float>")
        .toArrow()
    )
    weights = fitted.sort_by("contest")["weights"].combine_chunks().flatten().to_numpy()
    return LanguageModel(model.families, weights.reshape(-1, NUM_HASH_FEATURES))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score``, from 0 to 1, without a shuffle.

    Texts are never truncated. A null text, or one with no letters, gets ``und`` with score 0. Identical texts get
    identical results, and ties go to the language that sorts first. Empty input gives empty output, and existing
    columns with these two names are replaced.
    """
    letter_bitmap = _letter_bitmap()

    def predict_chunks(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for chunk in chunks:
            languages, scores = model.predict(ngram_profiles(chunk, letter_bitmap))
            yield [pa.array(languages, pa.string()), pa.array(scores.round(9))]

    return with_computed_columns(
        docs,
        as_text(text),
        predict_chunks,
        "lang_pred string, score double",
        chunk_size=1 << 19,
    )


def ngram_profiles(texts: pa.Array, letter_bitmap: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative frequencies of each text's hashed character 1- to 4-grams.

    Each profile is a unit vector, or zero if the text has no letters. Case is ignored, and every run of non-letters
    counts as one space.
    """
    is_letter = np.unpackbits(letter_bitmap).view(bool)
    counts = np.zeros((len(texts), NUM_HASH_FEATURES))
    for row, text in enumerate(texts.fill_null("").to_pylist()):
        char_codes = code_points(f" {text.lower()} ")
        letter_mask = is_letter.take(char_codes)
        char_codes = (char_codes * letter_mask)[
            letter_mask | np.concatenate(([True], letter_mask[:-1]))
        ] + np.uint32(1)
        if len(char_codes) > 1:
            hashes = np.zeros(len(char_codes) + 1, np.uint32)
            for offset in range(min(4, len(char_codes))):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ char_codes[offset:]
                ) * np.uint32(0x9E3779B1)
                counts[row] += np.bincount(
                    hashes >> (32 - FEATURE_HASH_BITS), minlength=NUM_HASH_FEATURES
                )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Minimise ``|w|^2 + cost * sum(max(0, 1 - label * dot(w, x))^2)`` with the Newton conjugate gradient method."""

    def loss(w: np.ndarray) -> float:
        return (
            w @ w + cost * np.square(np.maximum(1 - labels * (features @ w), 0)).sum()
        )

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(12):
        slack = np.maximum(1 - labels * (features @ weights), 0)
        direction = residual = cost * (labels * slack) @ features - weights
        step, residual_sq, previous_loss = (
            np.zeros_like(weights),
            residual @ residual,
            loss(weights),
        )
        for _ in range(12):
            if residual_sq < 1e-8:
                break
            hessian_product = (
                direction + cost * ((features @ direction) * (slack > 0)) @ features
            )
            alpha = residual_sq / (direction @ hessian_product)
            step, residual = (
                step + alpha * direction,
                residual - alpha * hessian_product,
            )
            direction = residual + (residual @ residual) / residual_sq * direction
            residual_sq = residual @ residual
        weights = min(
            (weights + step_size * step for step_size in (1, 0.5, 0.1, 0)), key=loss
        )
        if loss(weights) > 0.995 * previous_loss:
            break
    return weights


def _predict_one_vs_one(
    profiles: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most votes and its confidence. Ties go to the largest minimum margin."""
    margins = np.full((len(profiles), num_classes, num_classes), np.inf)
    positive, negative = np.triu_indices(num_classes, 1)
    margins[:, positive, negative] = profiles @ weights.T
    margins[:, negative, positive] = -margins[:, positive, negative]
    confidence = sigmoid(MARGIN_SCALE * margins.min(axis=2))
    predictions = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
    return predictions, confidence[np.arange(len(profiles)), predictions]


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    groups = [
        tuple(lang for lang in languages if lang in members)
        for members in families.values()
    ]
    membership_counts = Counter(lang for group in groups for lang in group)
    if duplicates := [lang for lang, count in membership_counts.items() if count > 1]:
        raise ValueError(
            f"These languages are in several families: {', '.join(duplicates)}"
        )
    return sorted(
        [
            *filter(None, groups),
            *((lang,) for lang in languages if lang not in membership_counts),
        ]
    )


def _build_sparse_profiles(sample: DataFrame) -> DataFrame:
    """Build sparse profiles for each text and an excerpt of it, with indices in ``slots`` and values in ``shares``."""
    letter_bitmap = _letter_bitmap()

    def extract_features(chunks: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for chunk in chunks:
            profiles = ngram_profiles(chunk, letter_bitmap).astype(np.float32)
            nonzero = profiles.nonzero()
            lengths = np.count_nonzero(profiles, axis=1)
            yield [
                list_array(nonzero[1].astype(np.int16), lengths),
                list_array(profiles[nonzero], lengths),
            ]

    tokenized = sample.withColumn(
        "words", regexp_extract_all("text", lit(r"\p{L}+"), 0)
    )
    excerpt = f"array_join(slice(words, 1 + pmod(hash(draw), size(words)), 1 + place % {EXCERPT_WORDS}), ' ')"
    texts = tokenized.selectExpr(
        "lang", "place", f"posexplode(array(text, {excerpt})) AS (pos, text)"
    )
    return with_computed_columns(
        texts,
        col("text"),
        extract_features,
        "slots array<short>, shares array<float>",
        1 << 19,
    ).drop("text")


def _letter_bitmap() -> np.ndarray:
    """Return a bitmap with one bit per code point, set for letters."""
    return np.packbits(
        np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    )
