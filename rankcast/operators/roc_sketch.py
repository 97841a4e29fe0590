"""Approximate AUC and ROC curves with bounded error, for score tables too large to sort.

Each group's scores are bucketed by the quantiles of its positives: one bucket per quantile value and one
per interval between them. Order is unknown only within an interval, which holds at most
``1 / NUM_QUANTILES + 2 / SKETCH_ACCURACY`` of the positives. That fraction bounds the error, regardless of
skew or ties in the scores. Only sketches and bucket counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, desc, expr, percentile_approx

from rankcast.functions.columns import (
    quote_identifiers,
    double_array_literal,
    to_expr_columns,
)
from rankcast.operators.bins import with_bin_index
from rankcast.operators.joins import HOT_GROUPS, join_summary
from rankcast.operators.partitioning import coalesce_for_sketches
from rankcast.operators.roc import filter_labelled

NUM_QUANTILES = 800
SKETCH_ACCURACY = 4000


def _bucket_class_counts(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute class counts per bucket, with cumulative sums in descending score order and group totals."""
    group_cols = quote_identifiers(groups)
    labelled_df = filter_labelled(scored).select(*group_cols, "pred_prob", "true_label")
    quantile_levels = double_array_literal(
        step / NUM_QUANTILES for step in range(NUM_QUANTILES + 1)
    )
    quantiles = percentile_approx(
        expr("IF(true_label = 1, pred_prob, NULL)"), quantile_levels, SKETCH_ACCURACY
    )
    summary_aggs = [
        expr("count(*) AS group_rows"),
        array_distinct(quantiles).alias("edges"),
    ]
    summary_df = (
        coalesce_for_sketches(labelled_df).groupBy(*group_cols).agg(*summary_aggs)
    )
    running_window = Window.partitionBy(*group_cols).orderBy(desc("cell"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    joined_df = join_summary(labelled_df, summary_df, groups, limit=HOT_GROUPS)
    return (
        with_bin_index(
            joined_df,
            "below",
            NUM_QUANTILES + 1,
            lambda edge_index, _: f"get(edges, {edge_index} - 1) < pred_prob",
        )
        .groupBy(
            *group_cols,
            expr("2 * below + int(get(edges, below) <=> pred_prob)").alias("cell"),
        )
        .agg(
            *to_expr_columns(
                "count_if(true_label = 1) AS cell_positives",
                "count_if(true_label = 0) AS cell_negatives",
                "min(pred_prob) < max(pred_prob) AS unordered",
            )
        )
        .withColumns(
            {
                "tp": F.sum("cell_positives").over(running_window),
                "fp": F.sum("cell_negatives").over(running_window),
                "positives": F.sum("cell_positives").over(total_window),
                "negatives": F.sum("cell_negatives").over(total_window),
            }
        )
    )


def bounded_auc(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Estimate ``auc``. ``auc_low`` and ``auc_high`` bound the true value and are at most 0.00175 apart."""
    group_cols = quote_identifiers(groups)
    return (
        _bucket_class_counts(scored, groups)
        .groupBy(*group_cols, "positives", "negatives")
        .agg(
            *to_expr_columns(
                "sum(cell_negatives * (tp - cell_positives / 2)) AS wins",
                "sum(IF(unordered, cell_negatives * (cell_positives / 2), 0)) AS doubt",
                "nullif(double(positives) * negatives, 0) AS pairs",
            )
        )
        .selectExpr(
            *group_cols,
            "positives",
            "negatives",
            "wins / pairs AS auc",
            "(wins - doubt) / pairs AS auc_low",
            "(wins + doubt) / pairs AS auc_high",
        )
    )


def coarse_roc_curve(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Estimate the true positive rate at each 1% step of false positive rate, for groups with both classes.

    Each bucket is a linear segment of the curve and emits the integer percentages it spans.
    """
    first_pct = "(100 * (fp - cell_negatives) + negatives - 1) DIV negatives"
    bucket_pcts = f"filter(sequence({first_pct}, 100), pct -> pct * negatives < 100 * fp OR fp = negatives)"
    interpolated_tp = (
        "tp - cell_positives * ((100 * fp - pct * negatives) / (100 * cell_negatives))"
    )
    return (
        _bucket_class_counts(scored, groups)
        .filter("cell_negatives > 0 AND positives > 0")
        .selectExpr("*", f"explode({bucket_pcts}) AS pct")
        .selectExpr(
            *quote_identifiers(groups),
            "int(pct) AS fpr_pct",
            f"IF(pct = 100, 1D, ({interpolated_tp}) / positives) AS tpr",
        )
    )
