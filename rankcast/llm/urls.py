"""Judging URLs against rules and a block list of any length, with built-in functions only.

Rules and listed URLs become one table of keys, and each URL asks for the few keys that could apply to it. A blocked
Bloom filter turns away nearly all absent keys inside the scan. An exact hash join removes its false hits.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from rankcast.functions.columns import text as as_text
from rankcast.llm.bloom import MAX_BLOCKS, BlockedBloomFilter, bloom_filter_join
from rankcast.llm.frames import pack_row_struct, unpack_row_struct
from rankcast.operators.joins import join_skewed
from rankcast.sources.storage import reliable_checkpoint

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that only tell where a visitor came from.
TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|gclid|fbclid|ref)(=|\z)"
MAX_RULE_SHAPES = 10_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for all addresses of a page; null without a host.

    Scheme, user, ``www.``, default ports, doubled and trailing slashes, ``index.html``, tracking parameters and the
    fragment are dropped, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(
        regexp_replace(url_path(url), "//+", "/"), r"/(index\.html?)?\z", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked: DataFrame | None = None,
    *,
    url: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, the deciding ``rule``, ``listed`` and the ``verdict``.

    The longest rule that fits decides. Among equally long ones, ``block`` wins, then the one that sorts last.
    Without a rule, a page is blocked if its canonical URL is listed and is allowed otherwise.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Every row is kept, repeated ones
    too, whatever its length. Any of the tables may be empty. Input columns with the new names are replaced.

    Args:
        rules: ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all subdomains, if the
            URL's path starts with its own. A null path fits all; rules without host or verdict are ignored.
        blocked: A column ``url`` of single pages, with or without a scheme. Nulls and repeats are ignored.
        max_blocks: The largest Bloom filter to broadcast, in blocks of 64 bytes. It never changes a verdict.
    """
    rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    entries = reliable_checkpoint(_entries(rules, blocked))
    address = col("url")
    parts = {
        "host": url_host(address),
        "path": url_path(address),
        "canonical_url": canonical_url(address),
    }
    rows = pack_row_struct(pages, url=as_text(url))

    asked = (
        rows.select("url")
        .withColumns(parts)
        .select("url", explode(_rule_join_keys(rules)).alias("key"))
    )
    possible = BlockedBloomFilter.of(entries, "key", max_blocks).possible_hits(
        asked.filter("key IS NOT NULL")
    )
    possible = reliable_checkpoint(
        possible.groupBy("url", "key").agg(count("*").alias("pages"))
    )
    # Each key is looked up once, however many URLs ask for it.
    keys = possible.groupBy("key").agg(count("*").alias("group_rows"))
    hits = join_skewed(
        possible, keys.hint("shuffle_hash").join(entries, "key", "left"), ["key"]
    )
    decisions = (
        hits.filter("verdict IS NOT NULL")
        .groupBy("url")
        .agg(
            expr("max(pages) AS group_rows"),
            expr("max(struct(length(rule), verdict, rule)) AS best"),
            expr("bool_or(rule IS NULL) AS listed"),
        )
    )
    judged = bloom_filter_join(rows, reliable_checkpoint(decisions), "url").withColumns(
        parts
    )
    outcome = {
        "rule": "best.rule",
        "listed": "coalesce(listed, false)",
        "verdict": "coalesce(best.verdict, 'allow')",
    }
    return unpack_row_struct(
        judged.withColumns({name: expr(value) for name, value in outcome.items()}),
        [*parts, *outcome],
    )


def _entries(rules: DataFrame, blocked: DataFrame | None) -> DataFrame:
    entries = rules.selectExpr(
        "concat('rule ', host, path) AS key", "concat(host, path) AS rule", "verdict"
    )
    if blocked is not None:
        address = regexp_replace("url", "^([A-Za-z][A-Za-z0-9+.-]*://)?", "://")
        listed = blocked.select(
            concat(lit("page "), canonical_url(address)).alias("key")
        )
        entries = entries.unionByName(
            listed.withColumn("verdict", lit("block")), allowMissingColumns=True
        )
    blocks = entries.groupBy("key", "rule").agg(
        expr("bool_or(verdict = 'block') AS blocks")
    )
    return blocks.selectExpr("key", "rule", "IF(blocks, 'block', 'allow') AS verdict")


def _rule_join_keys(rules: DataFrame) -> Column:
    """A URL's own key, and its host and path cut to every shape that some rule has."""
    shapes = rules.selectExpr("size(split(host, '[.]'))", "length(path)").distinct()
    shapes = sorted(shapes.limit(MAX_RULE_SHAPES + 1).collect())
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have more than {MAX_RULE_SHAPES} combinations of host depth and path length"
        )

    def cut(shape: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(lit("rule "), suffix, left("path", shape[1]))

    known = from_json(lit(json.dumps(shapes)), "array<array<int>>")
    cuts = transform(F.filter(known, lambda shape: shape[1] <= length("path")), cut)
    return array_union(cuts, array(concat(lit("page "), "canonical_url")))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)


def _ascii_lower(value: Column) -> Column:
    return translate(value, UPPER_CASE, UPPER_CASE.lower())
