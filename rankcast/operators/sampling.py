"""Deterministic hash-based sampling. A row's random value depends on its key and the seed, not on partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rankcast.functions.columns import quote_identifiers, require_columns


def uniform_draw(key_cols: Sequence[str], seed: int) -> Column:
    """Hash the key columns and seed to a pseudo-random value in [0, 1)."""
    hash_expr = f"xxhash64({int(seed)}L, {', '.join(quote_identifiers(key_cols))})"
    return expr(f"shiftrightunsigned({hash_expr}, 11) / {2**53}D")


def sample_prefilter(
    sample_size: int, total_rows: int, key_cols: Sequence[str], seed: int
) -> Column:
    """Build a predicate that drops rows whose random value is almost certainly too large to be sampled."""
    # The probability that fewer than ``sample_size`` rows pass this filter is below 1e-20.
    return uniform_draw(key_cols, seed) < (
        sample_size + 10 * math.sqrt(sample_size) + 100
    ) / max(total_rows, 1)


def sample_exactly(
    df: DataFrame,
    sample_size: int,
    key_cols: Sequence[str] = ("row_id",),
    seed: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest random values. A plain top-k would send ``sample_size`` rows from
    every task to a single task, so rows whose values are clearly too large are filtered out first.

    Args:
        row_count: The exact row count of the full input, if known. This skips the counting pass and allows
            ``df`` to be filtered beforehand with :func:`sample_prefilter`.
    """
    require_columns(df, key_cols)
    total_rows = df.count() if row_count is None else row_count
    if total_rows <= sample_size:
        return df
    candidates_df = df.filter(sample_prefilter(sample_size, total_rows, key_cols, seed))
    return candidates_df.orderBy(
        uniform_draw(key_cols, seed), *quote_identifiers(key_cols)
    ).limit(sample_size)
