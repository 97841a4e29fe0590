"""Helpers for adjusting the partition count when the input partitioning does not suit the workload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rankcast.functions.columns import quote_identifiers

SKETCHES_PER_CORE = 4


def default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition the input only if it has fewer files than cores. Use before expensive per-row work."""
    return (
        df.repartition(default_parallelism(df), *quote_identifiers(key_cols))
        if 0 < len(df.inputFiles()) < default_parallelism(df)
        else df
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce without a shuffle so the partition count scales with cluster size rather than data size.

    Each task builds its own sketch of a group, and a single task has to merge them all.
    """
    return df.coalesce(
        max(SKETCHES_PER_CORE * default_parallelism(df), shuffle_partitions(df))
    )
