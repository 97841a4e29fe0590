"""Sanitising personal data, and the terms that would give it away, with built-in functions only.

Removing an address does not protect its owner if the surname beside it occurs nowhere else. Following Sánchez and
Batet (2016), the corpus itself tells how much a term t says about a protected entity c. With shares p of all documents,

    disclosure(c, t) = PMI(c, t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

is the part of the entity's information that the term carries: 0 if they are independent, and 1 if the term never
occurs without the entity. A term is paired with the nearest entity on either side of it, so a directory of addresses
makes as many pairs as it has words, and not the square of that. A pair is then counted in every document that holds
both, however far apart they are and whatever stands between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    format_string,
    get,
    inline,
    least,
    lit,
    log,
    lower,
    map_contains_key,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rankcast.functions.columns import to_expr_columns
from rankcast.functions.columns import text as as_text
from rankcast.llm.bloom import BlockedBloomFilter, bloom_filter_join
from rankcast.llm.frames import pack_row_struct, unpack_row_struct
from rankcast.llm.identifiers import IDENTIFIER_TYPES, TERM_CHARACTER, find_identifiers
from rankcast.llm.spans import blank_spans, find_all, gaps_between, let, replace_spans
from rankcast.operators.joins import join_skewed
from rankcast.sources.storage import reliable_checkpoint

TERM_PATTERN = TERM_CHARACTER + "+"
SPAN_FIELDS = ("kind", "start", "end", "replacement")
PAIR_KEYS = ["entity", "term"]


@dataclass(frozen=True)
class RedactionPolicy:
    """When a term counts as a disclosure, and what becomes of it.

    Attributes:
        generalise_at: From this disclosure on, a term gives way to a broader term, or to its class of word.
        remove_at: From this disclosure on, nothing of it remains.
        min_support: A term that occurs with an entity in so many unrelated texts is sanitised in the whole corpus.
            Near copies, which share more than half of their word triples, are one piece of evidence, however many.
        reach: With less evidence, a term is sanitised only in texts where it is within so many words of an entity.
        protected: Words or phrases to protect besides addresses and numbers.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_support: int = 4
    reach: int = 2
    protected: Sequence[str] = ()


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    *,
    text: str = "text",
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add the ``spans`` to hide, as ``kind, start, end, replacement`` by start, and the ``sanitised`` text.

    The kinds are those of ``find_identifiers``, whose spans all stay, and ``generalised`` and ``removed`` for terms.
    Whole texts are read, however long, and every row counts in the statistics. Null and empty texts have no spans
    and stay as they are. Equal texts get equal results, and a disclosure exactly at a threshold reaches it. Every
    row is kept, an empty table stays empty, and input columns with the two new names are replaced.

    Args:
        taxonomy: ``term, broader``. A broader term is used unless it discloses too much itself. Of several, the
            first in sort order counts.
    """
    rows = pack_row_struct(docs, text=as_text(text)).withColumn("doc", xxhash64("text"))
    texts = rows.select("doc", "text")
    private = _find_texts_with_pii(texts, policy)
    meetings = _find_candidate_pairs(private, policy)
    risky = _score_term_disclosure(texts, private, meetings, policy, taxonomy)

    flagged = meetings.filter("close").selectExpr("doc", "term", "copies", "close")
    everywhere = risky.filter(col("anywhere") >= policy.generalise_at)
    if not everywhere.isEmpty():
        seen = BlockedBloomFilter.of(everywhere, "term").possible_hits(
            _explode_terms(texts)
        )
        flagged = flagged.unionByName(
            seen.groupBy("doc", "term").agg(
                *to_expr_columns("count(*) copies", "false close")
            )
        )
    by_doc = (
        join_skewed(flagged, risky, ["term"])
        .withColumn("disclosure", expr("IF(close, nearby, anywhere)"))
        .filter(col("disclosure") >= policy.generalise_at)
        .groupBy("doc", "term", "broader")
        .agg(
            F.max("copies").alias("copies"),
            (F.max("disclosure") >= policy.remove_at).alias("remove"),
        )
        .groupBy("doc")
        .agg(
            expr("max(copies) AS group_rows"),
            expr(
                "map_from_entries(collect_list(struct(term, struct(remove, broader)))) AS terms"
            ),
        )
    )
    marked = bloom_filter_join(rows, reliable_checkpoint(by_doc), "doc")
    spans = let(find_identifiers(col("text"), policy.protected), _with_term_spans)
    sanitised = marked.withColumn("spans", spans).withColumn(
        "sanitised", replace_spans(col("text"), col("spans"))
    )
    return unpack_row_struct(sanitised, ["spans", "sanitised"])


def _find_texts_with_pii(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """The distinct texts that name an entity, with their number of ``copies``, ``identifiers`` and ``terms``."""
    identifiers = find_identifiers(col("text"), policy.protected)
    private = texts.filter(size(identifiers) > 0).groupBy("doc")
    private = private.agg(*to_expr_columns("first(text) AS text", "count(*) AS copies"))
    return reliable_checkpoint(
        private.withColumns(
            {
                "identifiers": identifiers,
                "terms": array_distinct(_extract_terms(col("text"))),
            }
        )
    )


def _find_candidate_pairs(private: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """One row per distinct text, entity and term beside it, where that could matter. These name the pairs to count."""

    def between(gaps: Column) -> Column:
        return transform(
            "identifiers",
            lambda span, at: struct(_entity_hash(span), gaps[at], gaps[at + 1]),
        )

    mentions = let(gaps_between(col("text"), col("identifiers")), between)
    mentioned = private.select(
        "doc", "copies", inline(mentions).alias("entity", "before", "after")
    )
    entities = private.select("copies", _explode_entities()).groupBy("entity")
    entities = entities.agg(
        *to_expr_columns("sum(copies) AS group_rows", "count(*) AS n_texts")
    )

    sides = {
        "before": reverse(_extract_terms(col("before"))),
        "after": _extract_terms(col("after")),
    }
    worded = join_skewed(mentioned, entities, ["entity"]).withColumns(sides)
    worded = worded.withColumn(
        "near", array_union(*(F.slice(side, 1, policy.reach) for side in sides))
    )
    # Distant terms of an entity that is too rare could never gather enough support.
    terms = when(col("n_texts") >= policy.min_support, array_union(*sides)).otherwise(
        col("near")
    )
    met = worded.withColumn("term", explode(terms)).withColumnRenamed(
        "group_rows", "entity_docs"
    )
    met = met.groupBy("doc", "entity", "term", "copies", "entity_docs")
    return reliable_checkpoint(
        met.agg(expr("bool_or(array_contains(near, term)) AS close"))
    )


def _find_cooccurrences(private: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per pair and distinct text that holds both its entity and its term, anywhere.

    For each text and entity, the shorter list is looked up in the other: the text's terms, or the entity's. So
    neither a directory nor an address on every page multiplies two long lists.
    """
    held = private.withColumn("n_terms", size("terms")).select(
        "doc", "copies", "n_terms", _explode_entities()
    )
    entities = pairs.groupBy("entity").agg(
        *to_expr_columns("max(entity_docs) AS group_rows", "count(*) AS n_pairs")
    )
    held = reliable_checkpoint(join_skewed(held, entities, ["entity"]))
    words = BlockedBloomFilter.of(pairs, "term").possible_hits(
        private.select("doc", explode("terms").alias("term"))
    )
    wanted = pairs.select(PAIR_KEYS)
    by_entity = (
        held.filter("n_pairs < n_terms")
        .join(wanted, "entity")
        .join(words, ["doc", "term"], "semi")
    )
    by_text = (
        held.filter("n_pairs >= n_terms")
        .join(words, "doc")
        .join(wanted, PAIR_KEYS, "semi")
    )
    return reliable_checkpoint(
        by_entity.unionByName(by_text).select(*PAIR_KEYS, "doc", "copies")
    )


def _filter_by_min_support(
    private: DataFrame, sightings: DataFrame, min_support: int
) -> DataFrame:
    """The pairs that are sighted in at least ``min_support`` unrelated texts.

    Each pass takes one text of a pair as a witness, and sets it aside with all its near copies. Texts are compared
    exactly and with the witness alone, so a crowd of copies neither splits by chance nor chains unrelated texts.
    """
    sighted = BlockedBloomFilter.of(sightings, "doc").possible_hits(private)
    shingled = reliable_checkpoint(
        sighted.select(
            "doc", let(_extract_terms(col("text")), _trigram_hashes).alias("own")
        )
    )
    unrelated = (
        "2 * size(array_intersect(own, theirs)) <= size(array_union(own, theirs))"
    )
    for _ in range(min_support - 1):
        if sightings.isEmpty():
            break
        chosen = sightings.groupBy(PAIR_KEYS).agg(
            *to_expr_columns("count(*) AS group_rows", "min(doc) AS witness")
        )
        others = (
            join_skewed(sightings, chosen, PAIR_KEYS)
            .filter("doc != witness")
            .groupBy("doc", "witness")
        )
        others = reliable_checkpoint(
            others.agg(collect_list(struct(*PAIR_KEYS)).alias("pairs"))
        )
        witnesses = others.groupBy("witness").agg(count("*").alias("group_rows"))
        witnesses = witnesses.join(shingled.toDF("witness", "theirs"), "witness")
        compared = join_skewed(others.join(shingled, "doc"), witnesses, ["witness"])
        sightings = reliable_checkpoint(
            compared.filter(unrelated).selectExpr("doc", "inline(pairs)")
        )
    return sightings.select(PAIR_KEYS).distinct()


def _score_term_disclosure(
    texts: DataFrame,
    private: DataFrame,
    meetings: DataFrame,
    policy: RedactionPolicy,
    taxonomy: DataFrame | None,
) -> DataFrame:
    """Per term, its documents ``group_rows``, a safe ``broader`` term, and two disclosures, null if harmless.

    ``anywhere`` is the highest among well-supported pairs, and ``nearby`` also counts pairs that stand close together.
    """
    information = log(lit(texts.count()) / col("entity_docs"))

    def disclosure(together: Column) -> Column:
        return 1 - try_divide(log(col("group_rows") / together), information)

    pairs = reliable_checkpoint(
        meetings.groupBy(*PAIR_KEYS, "entity_docs").agg(expr("bool_or(close) AS close"))
    )
    counts = (
        BlockedBloomFilter.of(pairs, "term")
        .possible_hits(_explode_terms(texts))
        .groupBy("term")
    )
    counts = reliable_checkpoint(counts.agg(count("*").alias("group_rows")))
    # Most pairs would be harmless even if the rarer of the two never occurred without the other.
    at_most = disclosure(least("entity_docs", "group_rows"))
    pairs = reliable_checkpoint(
        join_skewed(pairs, counts, ["term"]).filter(at_most >= policy.generalise_at)
    )

    sightings = _find_cooccurrences(private, pairs)
    seen = sightings.groupBy(PAIR_KEYS).agg(
        *to_expr_columns("sum(copies) AS together", "count(*) AS n_texts")
    )
    pairs = pairs.join(seen, PAIR_KEYS).withColumn(
        "disclosure", disclosure(col("together"))
    )
    pairs = reliable_checkpoint(pairs.filter(col("disclosure") >= policy.generalise_at))
    recurring = reliable_checkpoint(
        sightings.join(
            pairs.filter(col("n_texts") >= policy.min_support), PAIR_KEYS, "semi"
        )
    )
    supported = _filter_by_min_support(
        private, recurring, policy.min_support
    ).withColumn("supported", lit(True))
    pairs = pairs.join(supported, PAIR_KEYS, "left")
    highest = to_expr_columns(
        "max(disclosure) AS nearby", "max(IF(supported, disclosure, NULL)) AS anywhere"
    )
    scored = reliable_checkpoint(
        counts.join(
            pairs.filter("close OR supported").groupBy("term").agg(*highest),
            "term",
            "left",
        )
    )
    if taxonomy is None:
        return scored.withColumn("broader", lit(None).cast("string"))
    telling = scored.filter(col("nearby") >= policy.generalise_at).selectExpr(
        "term AS telling"
    )
    safe = taxonomy.join(telling, expr("lower(broader) = telling"), "anti")
    broader = safe.groupBy(lower("term").alias("term")).agg(
        F.min("broader").alias("broader")
    )
    return scored.join(broader, "term", "left")


def _with_term_spans(identifiers: Column) -> Column:
    """The spans of a text's identifiers, and of its flagged ``terms`` outside them."""
    text, terms = col("text"), col("terms")

    def span(
        found: Column, priority: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {
            "start": found["start"],
            "priority": priority,
            "end": found["end"],
            "kind": kind,
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()),
            replacement.alias("replacement"),
        )

    def of_identifier(found: Column) -> Column:
        return span(
            found,
            found["priority"],
            found["kind"],
            format_string("[%S]", found["kind"]),
        )

    def of_term(found: Column) -> Column:
        word = found["value"]
        treatment = terms[lower(word)]
        shape = (
            when(word.rlike(r"\p{N}"), "[NUMBER]")
            .when(word.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        kind = when(treatment["remove"], "removed").otherwise("generalised")
        replacement = when(treatment["remove"], "[REMOVED]").otherwise(
            coalesce(treatment["broader"], shape)
        )
        return span(found, lit(len(IDENTIFIER_TYPES) + 1), kind, replacement)

    words = find_all(blank_spans(text, identifiers), TERM_PATTERN)
    flagged = F.filter(
        words, lambda found: map_contains_key(terms, lower(found["value"]))
    )
    added = when(terms.isNotNull(), transform(flagged, of_term)).otherwise(array())
    ordered = sort_array(concat(transform(identifiers, of_identifier), added))
    return transform(
        ordered, lambda s: struct(*(s[name].alias(name) for name in SPAN_FIELDS))
    )


def _entity_hash(span: Column) -> Column:
    return xxhash64(span["entity"])


def _explode_entities() -> Column:
    return explode(array_distinct(transform("identifiers", _entity_hash))).alias(
        "entity"
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _explode_terms(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc", explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )


def _trigram_hashes(words: Column) -> Column:
    """The distinct hashes of three consecutive words, which near copies mostly share and other texts mostly do not."""
    hashes = transform(
        words, lambda word, at: xxhash64(word, get(words, at + 1), get(words, at + 2))
    )
    return array_distinct(hashes)
