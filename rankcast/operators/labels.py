"""Soft labels based on each non-winner's margin gap to the best non-winner in its group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, posexplode, row_number, when
from pyspark.sql.types import IntegralType

from rankcast.functions.columns import (
    column,
    to_expr_columns,
    number,
    quote_identifier,
    require_columns,
)
from rankcast.functions.scores import SoftLabelParams, soft_label
from rankcast.operators.joins import join_skewed
from rankcast.operators.roc import auc_from_counts
from rankcast.sources.storage import reliable_checkpoint
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import RACE_SPEC, ColumnSpec


def is_non_winner(df: DataFrame, spec: ColumnSpec = RACE_SPEC) -> Column:
    """Return a predicate for positions greater than 1. Missing positions and 0 (did not finish) do not match."""
    require_columns(df, [spec.position])
    is_integral = isinstance(df.schema[spec.position].dataType, IntegralType)
    return (column if is_integral else number)(spec.position) > 1


def non_winners(df: DataFrame, spec: ColumnSpec = RACE_SPEC) -> DataFrame:
    """Filter to non-winners, the rows used for training and scoring."""
    return df.filter(is_non_winner(df, spec))


def group_baselines(df: DataFrame, spec: ColumnSpec = RACE_SPEC) -> DataFrame:
    """Compute each group's row count and ``baseline`` (minimum margin). The baseline is null for a null group key."""
    margin = when(column(spec.group).isNotNull(), number(spec.margin))
    return df.groupBy(quote_identifier(spec.group)).agg(
        expr("count(*) AS group_rows"), F.min(margin).alias("baseline")
    )


def with_gap(df: DataFrame, spec: ColumnSpec = RACE_SPEC) -> DataFrame:
    """Filter to non-winners and add ``gap``, the row's margin minus the smallest non-winner margin in its group.

    Baselines are computed from ``df`` alone, so split the data first. The gap is null if the group or margin is missing.
    """
    require_columns(df, [spec.group, spec.position, spec.margin])
    non_winners_df = non_winners(df, spec)
    return join_baselines(non_winners_df, group_baselines(non_winners_df, spec), spec)


def join_baselines(
    df: DataFrame, baselines_df: DataFrame, spec: ColumnSpec = RACE_SPEC
) -> DataFrame:
    """Join the output of :func:`group_baselines` to add ``gap`` and any extra columns in ``baselines_df``."""
    joined_df = join_skewed(df, baselines_df, [spec.group])
    return joined_df.withColumn("gap", number(spec.margin) - col("baseline")).drop(
        "group_rows", "baseline"
    )


def soft_target(
    shape: SoftLabelParams = SoftLabelParams(), spec: ColumnSpec = RACE_SPEC
) -> Column:
    """Build the soft label from an existing ``gap`` column. Changing ``shape`` requires no extra shuffle."""
    return soft_label(col("gap"), column(spec.position), shape)


def with_soft_label(
    df: DataFrame,
    spec: ColumnSpec = RACE_SPEC,
    shape: SoftLabelParams = SoftLabelParams(),
) -> DataFrame:
    """Filter to non-winners and add ``gap`` and the soft label ``y_soft``."""
    return with_gap(df, spec).withColumn("y_soft", soft_target(shape, spec))


def label_by_position(
    labelled_df: DataFrame, spec: ColumnSpec = RACE_SPEC
) -> DataFrame:
    """Compare the mean soft label with the binary label's positive rate for each position."""
    label_col = quote_identifier(spec.label)
    return labelled_df.groupBy(quote_identifier(spec.position)).agg(
        *to_expr_columns(
            "count(*) AS row_count",
            "count(y_soft) AS soft_rows",
            "avg(y_soft) AS mean_soft",
            f"avg(IF({label_col} IN (0, 1), {label_col}, NULL)) AS positive_rate",
        )
    )


def evaluate_label_shapes(
    df: DataFrame, param_grid: Sequence[SoftLabelParams], spec: ColumnSpec = RACE_SPEC
) -> DataFrame:
    """Compute the soft label's AUC against the binary label for each parameter set, without fitting a model.

    Rows are pre-aggregated by gap and position before being exploded across the grid. Labels are rounded
    to nine decimals so that floating-point error in the gap does not break ties.
    """
    label_col = quote_identifier(spec.label)
    gap_counts_df = reliable_checkpoint(
        with_gap(df, spec)
        .filter("gap IS NOT NULL")
        .groupBy("gap", quote_identifier(spec.position))
        .agg(
            *to_expr_columns(
                "count(*) AS row_count",
                f"count_if({label_col} = 1) AS positives",
                f"count_if({label_col} = 0) AS negatives",
            )
        )
    )
    soft_labels = array(*(soft_target(params, spec) for params in param_grid))
    score_counts_df = gap_counts_df.select(
        posexplode(soft_labels).alias("grid_no", "score"),
        "row_count",
        "positives",
        "negatives",
    ).withColumn("score", F.round("score", 9))
    grid_df = create_small_dataframe(
        df.sparkSession,
        [
            (grid_no, params.alpha, params.gamma)
            for grid_no, params in enumerate(param_grid)
        ],
        "grid_no int, alpha double, gamma double",
    )
    auc_window = Window.orderBy(desc("auc"), "grid_no")
    return grid_df.join(
        auc_from_counts(score_counts_df, ["grid_no"]), "grid_no", "left"
    ).select(
        *grid_df.columns,
        col("mean_score").alias("mean_soft"),
        "auc",
        (col("auc").isNotNull() & (row_number().over(auc_window) == 1)).alias(
            "is_best"
        ),
    )
