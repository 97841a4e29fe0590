"""Discretise each feature into a bounded number of bins, using exact value counts over all rows.

Bin code 0 is reserved for missing values.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from rankcast.functions.columns import cast_features, quote_identifier
from rankcast.operators.ordering import running_totals
from rankcast.sources.storage import reliable_checkpoint
from rankcast.spec import Features
from rankcast.trees.ensemble import Split

# Bin edges are computed on the driver up to this many distinct values, and in Spark above it, with identical results.
FETCHED_VALUES = 1 << 16
# Bins are sent to every task, so exceeding this count or size in bytes raises an error.
MAX_BINS, MAX_BIN_BYTES = 2_000_000, 256 << 20


class NumericBins(NamedTuple):
    """Bins of a numeric feature. Code ``k`` covers the interval ``(edge k - 1, edge k]``, with 1-based edges."""

    feature: str
    edges: np.ndarray
    rows_through: np.ndarray
    rows: int
    has_every_value: bool

    @property
    def size(self) -> int:
        return len(self.edges) + 2

    def cut_codes(self, max_bin: int) -> np.ndarray:
        """Return the bin codes after which a tree may split when limited to ``max_bin`` bins."""
        return (
            np.flatnonzero(
                _is_bin_edge(self.rows_through, self.rows, len(self.edges), max_bin)
            )
            + 1
        )

    def encode(self, values: pa.Array) -> np.ndarray:
        numeric_values = values.to_numpy(zero_copy_only=False)
        return np.where(
            np.isnan(numeric_values), 0, self.edges.searchsorted(numeric_values) + 1
        )

    def goes_left(self, codes: np.ndarray, split: Split) -> np.ndarray:
        max_left_code = int(self.edges.searchsorted(split.threshold)) + 1
        # Codes are unsigned, so subtracting 1 wraps the missing-value code around to the maximum.
        return (
            codes <= max_left_code if split.default_left else codes - 1 < max_left_code
        ).view(np.uint8)


class CategoryBins(NamedTuple):
    """Bins of a categorical feature. ``codes`` maps each binned category to its 1-based code."""

    feature: str
    codes: dict[str, int]

    @property
    def size(self) -> int:
        return len(self.codes) + 1

    def cut_codes(self, max_bin: int) -> np.ndarray:
        return np.arange(1, self.size)

    def encode(self, values: pa.Array) -> np.ndarray:
        return (
            pc.index_in(values, pa.array(self.codes.keys(), values.type))
            .fill_null(-1)
            .to_numpy()
            + 1
        )

    def goes_left(self, codes: np.ndarray, split: Split) -> np.ndarray:
        left_mask = np.zeros(self.size, np.uint8)
        left_mask[[self.codes[category] for category in split.categories]] = 1
        return left_mask.take(codes)


FeatureBins = tuple[NumericBins | CategoryBins, ...]


def histogram_offsets(bins: FeatureBins) -> np.ndarray:
    """Return each feature's start offset in the flattened histogram, followed by the total bin count."""
    return np.cumsum([0, *(feature_bins.size for feature_bins in bins)])


def fit_bins(
    rows: DataFrame, features: Features, max_bin: int, min_category_rows: int
) -> FeatureBins:
    """Compute the bins of each feature independently.

    Numeric features get one bin per value if they have fewer than ``max_bin`` distinct values, and approximately
    equal-frequency bins otherwise. Each category with at least ``min_category_rows`` rows gets a bin; rarer ones are
    treated as missing. Bins are never truncated: exceeding ``MAX_BINS`` or ``MAX_BIN_BYTES`` raises a ValueError.
    """
    stack_args = ", ".join(
        (
            f"{feature_idx}, double(NULL), {quote_identifier(name)}"
            if name in features.categorical
            else f"{feature_idx}, {quote_identifier(name)}, string(NULL)"
        )
        for feature_idx, name in enumerate(features.names)
    )
    counts_df = (
        rows.select(*cast_features(features))
        .selectExpr(
            f"stack({len(features.names)}, {stack_args}) AS (feature_no, number, category)"
        )
        .filter("number IS NOT NULL OR category IS NOT NULL")
        .groupBy("feature_no", "number", "category")
        .agg(expr("count(*) AS n"))
        .filter(f"number IS NOT NULL OR n >= {min_category_rows}")
    )
    table = counts_df.limit(FETCHED_VALUES + 1).toArrow()
    if table.num_rows > FETCHED_VALUES:
        table = (
            _merge_values_by_bin(reliable_checkpoint(counts_df), max_bin)
            .limit(MAX_BINS + 1)
            .toArrow()
        )
    if table.num_rows > MAX_BINS or table.nbytes > MAX_BIN_BYTES:
        raise ValueError(
            f"Too many categories have {min_category_rows} rows or more; raise min_category_rows"
        )

    def build_bins(feature_idx: int, name: str) -> NumericBins | CategoryBins:
        values = table.filter(pc.field("feature_no") == feature_idx)
        if name in features.categorical:
            categories = sorted(values["category"].to_pylist())
            return CategoryBins(
                name, {category: code for code, category in enumerate(categories, 1)}
            )
        values = values.sort_by("number")
        counts = values["n"].to_numpy()
        num_distinct = (
            int(values["merged"].to_numpy().sum())
            if "merged" in table.column_names
            else len(counts)
        )
        cum_counts = counts.cumsum()
        total = int(counts.sum())
        is_edge = _is_bin_edge(cum_counts, total, num_distinct, max_bin)
        return NumericBins(
            name,
            values["number"].to_numpy()[is_edge],
            cum_counts[is_edge],
            total,
            num_distinct < max_bin,
        )

    return tuple(
        build_bins(feature_idx, name) for feature_idx, name in enumerate(features.names)
    )


def _is_bin_edge(
    cum_counts: np.ndarray, rows: int, num_distinct: int, max_bin: int
) -> np.ndarray:
    """Return a mask of the sorted values that are bin edges, i.e. that reach the next of ``max_bin`` quantiles.

    With fewer than ``max_bin`` distinct values, every value is an edge. A value that spans several quantiles gets
    its own bin, so the preceding value is also an edge.
    """
    quantile_steps = np.diff(
        np.minimum(cum_counts * max_bin // max(rows, 1), max_bin - 1),
        prepend=0,
        append=0,
    )
    return (
        (quantile_steps[:-1] > 0) | (quantile_steps[1:] > 1) | (num_distinct < max_bin)
    )


def _merge_values_by_bin(counts_df: DataFrame, max_bin: int) -> DataFrame:
    """Aggregate numeric values by bin, keeping each bin's maximum and its distinct value count (``merged``)."""
    numeric_df = counts_df.filter("number IS NOT NULL").withColumn("merged", lit(1))
    start_bin, end_bin = (
        f"({rows}) * {max_bin} DIV n_total" for rows in ("n_through - n", "n_through")
    )
    bin_expr = f"IF(merged_total < {max_bin}, merged_through, 2 * ({start_bin}) + int({end_bin} - {start_bin} > 1))"
    binned_df = (
        running_totals(numeric_df, ["feature_no"], "number", ["n", "merged"])
        .groupBy("feature_no", expr(bin_expr).alias("bin_no"))
        .agg(
            F.max("number").alias("number"),
            F.sum("n").alias("n"),
            count("*").alias("merged"),
        )
    )
    return binned_df.unionByName(
        counts_df.filter("category IS NOT NULL"), allowMissingColumns=True
    )
