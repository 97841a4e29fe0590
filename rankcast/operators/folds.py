"""Group k-fold cross-validation: folds are balanced by row count and no group is split across folds.

The greedy algorithm is sequential: it assigns each group, largest first, to the fold with the fewest rows.
However, equal-sized groups follow a round-robin pattern. The patterns are therefore planned from the
group count per size, and each group's fold is looked up by its index among groups of the same size.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from rankcast.functions.columns import column, quote_identifier, require_columns
from rankcast.operators.ordering import with_index
from rankcast.sources.storage import reliable_checkpoint
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import RACE_SPEC, ColumnSpec

NUM_FOLDS = 5


class FoldAssignment(NamedTuple):
    """Round-robin assignment of equal-sized groups with indices in ``[start, stop)`` to the folds in ``cycle``."""

    size: int
    start: int
    stop: int
    cycle: list[int]


def plan_fold_assignments(
    size_counts: Iterable[tuple[int, int]], num_folds: int
) -> tuple[list[FoldAssignment], list[int]]:
    """Return the assignments (at most ``num_folds`` per group size) and the final row count of each fold."""
    fold_sizes, assignments = [0] * num_folds, []
    for group_size, num_groups in sorted(size_counts, reverse=True):
        num_assigned = 0
        while num_assigned < num_groups:
            # Measure folds in multiples of the group size; fill the smallest round-robin until they reach the next level.
            levels = [fold_size // group_size for fold_size in fold_sizes]
            min_level = min(levels)
            cycle = sorted(
                (fold for fold in range(num_folds) if levels[fold] == min_level),
                key=fold_sizes.__getitem__,
            )
            deficits = [
                (level - min_level) * len(cycle)
                for level in levels
                if level > min_level
            ]
            num_to_assign = min([num_groups - num_assigned, *deficits])
            for offset, fold in enumerate(cycle):
                fold_sizes[fold] += group_size * len(
                    range(offset, num_to_assign, len(cycle))
                )
            assignments.append(
                FoldAssignment(
                    group_size, num_assigned, num_assigned + num_to_assign, cycle
                )
            )
            num_assigned += num_to_assign
    return assignments, fold_sizes


def assign_folds(
    groups_df: DataFrame, key: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold`` and ``fold_rows`` to a DataFrame with one row per group and its size in ``group_rows``."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")
    groups_df = reliable_checkpoint(groups_df)
    # Safe to collect: distinct sizes sum to at most the row count n, so there are fewer than sqrt(2n) of them.
    size_counts = [
        tuple(row) for row in groups_df.groupBy("group_rows").count().collect()
    ]
    num_groups = sum(count for _, count in size_counts)
    if num_groups < num_folds:
        raise ValueError(f"Cannot fill {num_folds} folds with {num_groups} groups")
    assignments, fold_sizes = plan_fold_assignments(size_counts, num_folds)
    assignments_df = create_small_dataframe(
        groups_df.sparkSession,
        assignments,
        "_size bigint, _start bigint, _stop bigint, _cycle array<int>",
    )
    return (
        with_index(groups_df, ["group_rows"], key, "_place")
        .join(
            broadcast(assignments_df),
            expr("group_rows = _size AND _place >= _start AND _place < _stop"),
        )
        .withColumn(
            "fold", expr("_cycle[CAST((_place - _start) % size(_cycle) AS INT)]")
        )
        .withColumn("fold_rows", lit(fold_sizes).cast("array<bigint>")[col("fold")])
        .drop("_place", *assignments_df.columns)
    )


def group_folds(
    df: DataFrame, spec: ColumnSpec = RACE_SPEC, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return one row per non-null group with its ``group_rows``, its ``fold`` and that fold's ``fold_rows``."""
    require_columns(df, [spec.group])
    grouped = df.filter(column(spec.group).isNotNull()).groupBy(
        quote_identifier(spec.group)
    )
    return assign_folds(
        grouped.agg(expr("count(*) AS group_rows")), spec.group, num_folds
    )
