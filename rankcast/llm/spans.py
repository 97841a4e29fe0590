"""Find and replace text spans using built-in Spark functions.

Positions are zero-based code point offsets, and a span's ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    rpad,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Appending to an array copies it, and seeking to a string offset scans from the start. Processing items in chunks
# of this size keeps both cheap for texts with very many spans.
SLICE_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Otherwise Spark re-evaluates it for each array element ``body`` visits."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for the leftmost non-overlapping matches. ``pattern`` must not yield empty matches."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def gaps_between(text: Column, spans: Column) -> Column:
    """Return the text outside ``spans`` (sorted by ``start``): one string before each span and one after the last."""

    def extract_chunk_gaps(chunk: Column) -> Column:
        offset = chunk[0][0]

        def extract_gaps(segment: Column) -> Column:
            return transform(
                chunk, lambda gap: segment.substr(gap[0] - offset + 1, gap[1] - gap[0])
            )

        return let(
            substring(text, offset + 1, element_at(chunk, -1)[1] - offset), extract_gaps
        )

    return flatten(
        transform(let(_gap_bounds(text, spans), _slice_array), extract_chunk_gaps)
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each sorted span with its ``replacement``. All covered text is removed, even where spans overlap."""
    parts = zip_with(
        gaps_between(text, spans),
        spans["replacement"],
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    return when(size(spans) > 0, array_join(parts, "")).otherwise(text)


def blank_spans(text: Column, spans: Column) -> Column:
    """Mask the sorted spans with spaces, preserving the offsets of all other characters."""

    def compute_widths(bounds: Column) -> Column:
        return transform(
            bounds, lambda gap, i: coalesce(get(bounds, i + 1)[0], gap[1]) - gap[0]
        )

    gaps = gaps_between(text, spans)
    padded_widths = let(_gap_bounds(text, spans), compute_widths)
    return array_join(
        zip_with(gaps, padded_widths, lambda gap, width: rpad(gap, width, " ")), ""
    )


def _gap_bounds(text: Column, spans: Column) -> Column:
    starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], length(text))
    return zip_with(starts, ends, lambda start, end: array(start, greatest(start, end)))


def _slice_array(items: Column) -> Column:
    starts = sequence(lit(1), greatest(size(items), lit(1)), lit(SLICE_SIZE))
    return transform(starts, lambda start: F.slice(items, start, SLICE_SIZE))


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers."""

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return aggregate(items, array(initial), accumulate)

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks,
            lambda chunk: aggregate(chunk, lit(0), lambda acc, x: combine(acc, x)),
        )
        initial_values = F.slice(scan(totals, lit(0)), 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                initial_values,
                lambda chunk, initial: F.slice(scan(chunk, initial), 2, SLICE_SIZE),
            )
        )

    return let(let(numbers, _slice_array), scan_chunks)
