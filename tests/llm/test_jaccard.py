import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from rankcast.llm import jaccard, parcels, prefixes
from rankcast.llm.count_tree import CountIndex
from rankcast.llm.jaccard import JaccardJoin
from rankcast.llm.queries import near_duplicate_groups
from rankcast.llm.words import shingle_sets
from rankcast.sources.tables import create_small_dataframe
from tests.llm import plain

# Limits low enough that a few hundred texts exercise hot shingles, oversized candidate groups and tile grids.
SMALL_LIMITS_JOIN = JaccardJoin(tile_texts=16, crowd_bits=4, shingles_per_bucket=2000)


def generate_text_variants():
    """Generate distinct texts: near-duplicate groups, sliding windows, and a shared prefix with varied suffixes."""
    rng, texts = random.Random(0), []
    for group, count in enumerate([120, 20, 5, 3, 2, 2, 1, 1]):
        for _ in range(count):
            words = plain.generate_prose(group, 90 + 10 * group).split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y", "z", ""])
            texts.append(" ".join(words))
    source_words = plain.generate_prose("chain", 600).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 500, 10)
    ]
    texts += [
        f"{plain.generate_prose('passage', 80)} {plain.generate_prose(f'tail {suffix_length}', suffix_length)}"
        for suffix_length in range(1, 60)
    ]
    return list(dict.fromkeys(texts))


def test_count_index_prunes_most_pairs_without_false_negatives():
    texts = generate_text_variants()
    doc_ids = np.arange(len(texts))
    candidate_mask = CountIndex(shingle_sets(pa.array(texts), 5), doc_ids).candidates(
        doc_ids, Fraction(3, 4)
    )
    assert (
        all(
            candidate_mask[pair]
            for pair in plain.find_similar_pairs(dict(enumerate(texts)))
        )
        and candidate_mask.mean() < 0.3
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), SMALL_LIMITS_JOIN, replace(SMALL_LIMITS_JOIN, n=2, threshold=0.5)],
)
def test_each_similar_pair_is_found_exactly_once(as_docs, monkeypatch, join):
    monkeypatch.setattr(prefixes, "HOT_COUNT", 1 << join.crowd_bits)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    texts = generate_text_variants()
    pairs_df, members_df = join.pairs(as_docs(texts + texts[:7]))
    expected = plain.find_similar_pairs(
        dict(enumerate(texts)), join.n, str(join.threshold)
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert all(row.text_id == row.doc_id % len(texts) for row in members_df.collect())


def test_link_counts_match_brute_force_and_include_exact_duplicates(as_docs):
    texts = dict(
        enumerate(
            [
                *generate_text_variants(),
                *generate_text_variants()[:7],
                *generate_text_variants()[:1] * 3,
                "alone",
                "alone",
                None,
                None,
                "",
                " ",
            ]
        )
    )
    pairs = plain.find_similar_pairs(texts)
    roots = plain.find_connected_components(texts, pairs)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    expected = [
        (doc_id, len(plain.shingles(text)), roots[doc_id], link_counts[doc_id])
        for doc_id, text in texts.items()
    ]
    assert (
        sorted(
            map(tuple, SMALL_LIMITS_JOIN.link_counts(as_docs(texts.values())).collect())
        )
        == expected
    )


def test_groups_are_exact_when_oversized_groups_are_resolved_first(
    as_docs, monkeypatch
):
    monkeypatch.setattr(prefixes, "HOT_COUNT", 16)
    texts = dict(
        enumerate(generate_text_variants() + generate_text_variants()[:1] * 150)
    )
    actual = {
        row.doc_id: row.component_id
        for row in SMALL_LIMITS_JOIN.groups(as_docs(texts.values())).collect()
    }
    assert actual == plain.find_connected_components(
        texts, plain.find_similar_pairs(texts)
    )


@pytest.fixture
def dealt(monkeypatch):
    """Record the number of text-to-tile assignments in each comparison pass."""
    original_links = jaccard._Corpus.links
    assignment_counts = []

    def spy_on_links(corpus, tiles, spanning):
        assignment_counts.append(tiles.count())
        return original_links(corpus, tiles, spanning)

    monkeypatch.setattr(jaccard._Corpus, "links", spy_on_links)
    return assignment_counts


def test_large_near_duplicate_group_needs_few_tiles_per_text(as_docs, dealt):
    groups_df = SMALL_LIMITS_JOIN.groups(
        as_docs(f"{plain.generate_prose(0, 100)} page {page}" for page in range(800))
    )
    assert {row.component_id for row in groups_df.collect()} == {0} and sum(
        dealt
    ) <= 4 * 800


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(as_docs, dealt):
    groups_df = SMALL_LIMITS_JOIN.groups(
        as_docs(
            f"{plain.generate_prose('', 104)} {plain.generate_prose(i, 28 if i else 12)}"
            for i in range(800)
        )
    )
    assert (
        groups_df.filter("doc_id != component_id").isEmpty() and sum(dealt) <= 5 * 800
    )


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    long_text = plain.generate_prose(1, 60_000)
    rows = [
        *[(1, "a b c d e f g"), (2, "A\tb c d e f G h"), (3, "a b c d e f x")],
        *[(4, None), (5, None), (6, ""), (7, " \n")],
        *[(8, "Two words"), (9, "two  WORDS"), (9, "two  WORDS"), (10, "É"), (11, "é")],
        *[
            (None, "two words"),
            (None, "no id at all"),
            (-12, long_text),
            (13, long_text + " end"),
            (13, "same id, other text"),
        ],
    ]
    docs_df = create_small_dataframe(
        spark,
        [(*row, "x", "y") for row in rows],
        "doc_id long, text string, digest string, row string",
    )
    assert Counter(map(tuple, JaccardJoin().groups(docs_df).collect())) == Counter(
        [
            *[
                (1, 3, 1),
                (2, 4, 1),
                (3, 3, 3),
                (4, 0, 4),
                (5, 0, 5),
                (6, 0, 6),
                (7, 0, 7),
            ],
            *[
                (8, 1, 8),
                (9, 1, 8),
                (9, 1, 8),
                (10, 1, 10),
                (11, 1, 11),
                (None, 1, 8),
                (None, 1, None),
            ],
            *[
                (-12, len(plain.shingles(long_text)), -12),
                (13, len(plain.shingles(long_text)) + 1, -12),
                (13, 1, 13),
            ],
        ]
    )
    expected = [
        (*row, "x", "y") for i, row in enumerate(rows) if i not in (1, 8, 9, 12, 15)
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        docs_df.union(docs_df.filter("doc_id = 1"))
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_empty_input_returns_no_groups(as_docs):
    assert JaccardJoin().groups(as_docs([])).collect() == []
    assert JaccardJoin().link_counts(as_docs([])).collect() == []


def test_near_duplicate_groups_match_brute_force(spark, data_dir, documents):
    texts = documents.text.to_dict()
    pairs = plain.find_similar_pairs(texts)
    roots = plain.find_connected_components(texts, pairs)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    expected = [
        (doc_id, len(plain.shingles(text)), roots[doc_id], link_counts[doc_id])
        for doc_id, text in texts.items()
    ]
    assert pairs
    assert (
        sorted(map(tuple, near_duplicate_groups(spark, data_dir).collect())) == expected
    )
