"""Ranks, running totals and order statistics without sorting a whole group in one task.

A plain window sends a whole group to one task. Here the sort key is first split into ranges with
roughly equal numbers of distinct keys. Windows run within each range, and only per-range totals are
combined across ranges. The cut points affect performance only, not the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    first,
    lead,
    lit,
    row_number,
)
from pyspark.sql.types import DateType

from rankcast.functions.columns import (
    quote_identifiers,
    column,
    to_expr_columns,
    literal,
    quote_identifier,
)
from rankcast.operators.bins import with_bin_index
from rankcast.operators.partitioning import shuffle_partitions

RANGES_PER_PARTITION = 16
MAX_RANGES = 1 << 15
DIRECT_SELECTION_ROWS = 20_000


@dataclass(frozen=True)
class KeyRanges:
    """Ascending, JSON-encoded cut points for the column ``key``."""

    key: str
    key_type: str
    cuts: Sequence[str]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``_range`` index that is non-decreasing in the key. Null keys go to range 0."""

        def cut_condition(cut_index: str, step: int) -> str:
            candidate_cuts_json = literal(
                "[" + ",".join(self.cuts[step - 1 :: 2 * step]) + "]"
            )
            cuts = f"from_json({candidate_cuts_json}, 'array<{self.key_type}>')"
            return f"{cuts}[shiftright({cut_index}, {step.bit_length()})] <= {quote_identifier(self.key)}"

        return with_bin_index(df, "_range", len(self.cuts), cut_condition)


def find_ranges(df: DataFrame, key: str, groups: Sequence[str] = ()) -> KeyRanges:
    """Sample range cut points in a single Spark job.

    Distinct (group, key) pairs are hashed into a fixed number of buckets, and each bucket contributes one
    cut point. Duplicate values therefore count only once, however frequent they are.
    """
    num_buckets = min(RANGES_PER_PARTITION * shuffle_partitions(df), MAX_RANGES) - 1
    cuts_df = (
        df.selectExpr(
            f"{quote_identifier(key)} AS key",
            f"xxhash64({', '.join(quote_identifiers([key, *groups]))}) AS draw",
        )
        .filter("key IS NOT NULL")
        .groupBy(expr(f"pmod(draw, {num_buckets})"))
        .agg(expr("min_by(key, draw) AS key"))
    )
    json_rows = (
        cuts_df.orderBy("key")
        .limit(num_buckets)
        .selectExpr("to_json(array(key))")
        .collect()
    )
    return KeyRanges(
        key,
        cuts_df.schema["key"].dataType.simpleString(),
        [row[0][1:-1] for row in json_rows],
    )


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    key: str,
    value_cols: Sequence[str],
    *,
    descending: bool = False,
    ranges: KeyRanges | None = None,
    look_ahead: bool = False,
) -> DataFrame:
    """Add cumulative sums per group, ordered by ``key``, which must be unique within a group.

    For each value column, adds ``<col>_through`` (the sum up to and including the row) and ``<col>_total``.
    With ``look_ahead``, also adds ``<col>_next`` (the value in the next row).

    Args:
        ranges: Precomputed cut points, for when they are cheaper to find upstream. Alternatively, ``df`` may
            already have a ``_range`` column, which is then used and preserved.
    """
    group_cols = quote_identifiers(groups)
    sort_order, first_value_agg = (desc, "max_by") if descending else (asc, "min_by")
    has_ranges = "_range" in df.columns
    ranged_df = (
        df if has_ranges else (ranges or find_ranges(df, key, groups)).assign(df)
    )

    group_window = Window.partitionBy(*group_cols).orderBy(sort_order("_range"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(
        desc("_opener"), sort_order(quote_identifier(key))
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # Prepend an offset row to each range, holding the sum of the preceding ranges and the group total.
    range_aggs = []
    offset_cols = {"_opener": lit(True)}
    output_cols = {}
    for value_col in value_cols:
        total_col = f"{value_col}_total"
        next_col = f"{value_col}_next"
        range_aggs.append(expr(f"sum({value_col}) AS {value_col}"))
        offset_cols |= {
            value_col: F.sum(value_col).over(preceding_window),
            total_col: F.sum(value_col).over(total_window),
        }
        output_cols |= {
            f"{value_col}_through": F.sum(value_col).over(running_window),
            total_col: first(total_col).over(running_window),
        }
        if look_ahead:
            range_aggs.append(
                expr(
                    f"{first_value_agg}({value_col}, {quote_identifier(key)}) AS {next_col}"
                )
            )
            offset_cols[next_col] = lead(next_col).over(group_window)
            output_cols[next_col] = coalesce(
                lead(value_col).over(range_window), first(next_col).over(running_window)
            )
    offsets_df = (
        ranged_df.groupBy(*group_cols, "_range")
        .agg(*range_aggs)
        .withColumns(offset_cols)
    )
    return (
        ranged_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(output_cols)
        .filter("_opener IS NULL")
        .drop("_opener", *([] if has_ranges else ["_range"]))
    )


def with_index(
    df: DataFrame, groups: Sequence[str], key: str, name: str, descending: bool = False
) -> DataFrame:
    """Add a zero-based row index per group, ordered by ``key``, which must be unique within a group."""
    ones_df = df.withColumn("_one", lit(1))
    counted_df = running_totals(ones_df, groups, key, ["_one"], descending=descending)
    return counted_df.withColumn(name, expr("_one_through - 1")).drop(
        "_one", "_one_through", "_one_total"
    )


def nulls_last_key(names: Sequence[str]) -> Column:
    """Build a composite sort key that orders by the given columns, each with nulls last."""
    fields = [
        f"{name} IS NULL AS n{i}, {name} AS v{i}"
        for i, name in enumerate(quote_identifiers(names))
    ]
    return expr(f"struct({', '.join(fields)})")


class _Bucket(NamedTuple):
    low: Any
    high: Any
    size: int
    is_constant: bool


def find_row_at_quantile(
    df: DataFrame, order_cols: Sequence[str], quantile: float
) -> dict | None:
    """Return ``order_cols`` of the row at zero-based rank ``floor(quantile * n)``, or None if out of range.

    Only counts are sorted or shuffled. Each iteration counts rows per bucket of one column and selects the
    bucket containing the target row with a pushed-down filter, until few enough rows remain for a top-k.
    """
    candidates_df = df.select(*quote_identifiers(order_cols))
    remaining_cols = list(order_cols)
    offset = None
    while remaining_cols:
        buckets, sort_col = _compute_buckets(candidates_df, remaining_cols[0]), column(
            remaining_cols[0]
        )
        if offset is None:
            offset = math.floor(quantile * sum(bucket.size for bucket in buckets))
        for bucket in buckets:
            if offset < bucket.size:
                break
            offset -= bucket.size
        else:
            return None
        candidates_df = candidates_df.filter(
            sort_col.isNull()
            if bucket.low is None
            else sort_col.between(bucket.low, bucket.high)
        )
        if bucket.size <= DIRECT_SELECTION_ROWS:
            candidates_df = candidates_df.orderBy(nulls_last_key(order_cols)).offset(
                offset
            )
            break
        if bucket.is_constant:
            remaining_cols.pop(0)
    return candidates_df.limit(1).toArrow().to_pylist()[0]


def _compute_buckets(rows: DataFrame, name: str) -> list[_Bucket]:
    """Split a column's values into a bounded number of ascending buckets, with nulls last."""
    quoted_col = quote_identifier(name)
    min_expr = f"min({quoted_col})"
    max_expr = f"max({quoted_col})"
    bucket_aggs = to_expr_columns(
        f"{min_expr} AS low",
        f"{max_expr} AS high",
        "count(*) AS size",
        f"{min_expr} <=> {max_expr} AS is_constant",
    )

    def collect_buckets(df: DataFrame, bucket_key: Column) -> list[_Bucket]:
        stats_df = df.groupBy(
            expr(f"{quoted_col} IS NULL AS missing"), bucket_key.alias("slice_no")
        ).agg(*bucket_aggs)
        sorted_stats = stats_df.toArrow().sort_by(
            [("missing", "ascending"), ("slice_no", "ascending")]
        )
        return [
            _Bucket(**row) for row in sorted_stats.select(_Bucket._fields).to_pylist()
        ]

    # Dates have bounded cardinality, so they need no cut points.
    if isinstance(rows.schema[name].dataType, DateType):
        return collect_buckets(rows, column(name))
    buckets = collect_buckets(find_ranges(rows, name).assign(rows), col("_range"))
    # With few distinct values, the sampled cut points may leave them all in one bucket.
    needs_split = len(buckets) == 1 and not buckets[0].is_constant
    return (
        collect_buckets(rows, column(name) > buckets[0].low) if needs_split else buckets
    )


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task writes at most ``n`` rows per group.
    """
    window = Window.partitionBy(*quote_identifiers(groups)).orderBy(*order_cols)
    return df.withColumn("place", row_number().over(window)).filter(
        f"place <= {int(n)}"
    )
