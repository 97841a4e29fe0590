"""Binary classification metrics: exact AUC, ROC curves and optimal thresholds.

A scored table has ``pred_prob`` and ``true_label``. Rows are first aggregated to counts per distinct
score and then partitioned by score range, so large groups and heavily tied scores do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from rankcast.functions.columns import (
    quote_identifiers,
    to_expr_columns,
    require_columns,
)
from rankcast.operators.ordering import find_ranges, running_totals, with_index

_CLASS_COUNT_AGGS = (
    "coalesce(sum(positives), 0) AS positives",
    "coalesce(sum(negatives), 0) AS negatives",
)


def filter_labelled(scored: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score that is neither null nor NaN."""
    require_columns(scored, ["pred_prob", "true_label"])
    return scored.filter(
        "true_label IN (0, 1) AND pred_prob IS NOT NULL AND NOT isnan(pred_prob)"
    )


def _to_class_counts(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    return filter_labelled(scored).selectExpr(
        *quote_identifiers(groups),
        "CAST(pred_prob AS DOUBLE) AS score",
        "IF(true_label = 1, 1, 0) AS positives",
        "IF(true_label = 0, 1, 0) AS negatives",
    )


def _aggregate_by_score(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Sum counts per group and distinct score, and assign each row its score range."""
    count_cols = [name for name in counts_df.columns if name not in (*groups, "score")]
    sum_aggs = to_expr_columns(*(f"sum({name}) AS {name}" for name in count_cols))
    return find_ranges(counts_df, "score", groups).assign(
        counts_df.groupBy(*quote_identifiers(groups), "score").agg(*sum_aggs)
    )


def _wins_per_range(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each score range's class counts, Mann-Whitney U (``_wins``) and cumulative negatives (``_through``)."""
    group_cols = quote_identifiers(groups)
    weight_expr = (
        "row_count" if "row_count" in counts_df.columns else "(positives + negatives)"
    )
    score_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _aggregate_by_score(counts_df, groups)
        .withColumn("_through", F.sum("negatives").over(score_window))
        .groupBy(*group_cols, "_range")
        .agg(
            *to_expr_columns(
                *_CLASS_COUNT_AGGS,
                "sum(positives * (_through - negatives / 2)) AS _wins",
                f"sum(score * {weight_expr}) AS _score_sum",
                f"sum({weight_expr}) AS _weight",
            )
        )
        .withColumn("_through", F.sum("negatives").over(group_window))
    )


def _wins_per_score(totals: DataFrame) -> DataFrame:
    """Derive the :func:`_wins_per_range` columns from :func:`cumulative_score_counts`, with one range per score."""
    return totals.selectExpr(
        "*",
        "positives * (negatives / 2) AS _wins",
        "score * (positives + negatives) AS _score_sum",
        "positives + negatives AS _weight",
        "negatives_total - negatives_through + negatives AS _through",
    )


def auc_from_counts(counts_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the exact AUC per group from the ``positives`` and ``negatives`` counts at each ``score``.

    A score may appear in multiple rows. An optional ``row_count``, which may include unlabelled rows,
    weights ``mean_score``. Each positive outranks the lower-scored negatives in its own range and all
    negatives in lower ranges. Counts from :func:`cumulative_score_counts` are not ranked again.
    """
    is_ranked = "negatives_through" in counts_df.columns
    wins_df = (
        _wins_per_score(counts_df) if is_ranked else _wins_per_range(counts_df, groups)
    )
    return wins_df.groupBy(*quote_identifiers(groups)).agg(
        *to_expr_columns(
            *_CLASS_COUNT_AGGS,
            "try_divide(sum(_score_sum), sum(_weight)) AS mean_score",
            """try_divide(sum(_wins + double(positives) * (_through - negatives)),
                          double(sum(positives)) * sum(negatives)) AS auc""",
        )
    )


def roc_auc(
    scored: DataFrame, groups: Sequence[str] = (), totals: DataFrame | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``mean_score`` and the exact ``auc`` per group.

    Tied pairs count as 0.5. The AUC is null if either class is missing.

    Args:
        totals: Precomputed :func:`cumulative_score_counts` for the same rows and groups, if available.
    """
    return auc_from_counts(
        _to_class_counts(scored, groups) if totals is None else totals, groups
    )


def fold_auc(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the AUC per ``fold``, plus ``cv_auc``: the unweighted mean of the non-null fold AUCs."""
    group_cols = quote_identifiers(groups)
    return (
        roc_auc(scored.filter("fold IS NOT NULL"), [*groups, "fold"])
        .selectExpr(*group_cols, "fold", "positives + negatives AS row_count", "auc")
        .withColumn("cv_auc", avg("auc").over(Window.partitionBy(*group_cols)))
    )


def _cumulative_class_counts(
    scored: DataFrame, groups: Sequence[str], look_ahead: bool = False
) -> DataFrame:
    """Count positives and negatives at or above each distinct score."""
    counts_df = _aggregate_by_score(_to_class_counts(scored, groups), groups)
    count_cols = ["positives", "negatives"]
    return running_totals(
        counts_df, groups, "score", count_cols, descending=True, look_ahead=look_ahead
    )


def cumulative_score_counts(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the counts shared by the AUC, ROC curve and box plot statistics; cache them if several are needed.

    Returns one row per group and distinct ``score``, with its ``positives`` and ``negatives`` and their
    :func:`running_totals` in descending score order.
    """
    return _cumulative_class_counts(scored, groups, look_ahead=True)


def roc_curve(
    scored: DataFrame,
    groups: Sequence[str] = (),
    drop_intermediate: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact ROC curve per group, starting at the origin, in descending score order.

    Args:
        drop_intermediate: Drop interior points whose incoming and outgoing steps are equal. They are
            collinear with their neighbours, so the shape of the curve is unchanged.
        totals: Precomputed :func:`cumulative_score_counts` for the same rows and groups, if available.
    """
    group_cols = quote_identifiers(groups)
    points_df = (
        _cumulative_class_counts(scored, groups, look_ahead=drop_intermediate)
        if totals is None
        else totals
    )
    if drop_intermediate:
        points_df = points_df.filter(
            """positives_through + negatives_through = positives + negatives
               OR NOT (positives <=> positives_next AND negatives <=> negatives_next)"""
        )
    origin_expr = (
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
    )
    point_expr = "struct(_at + 1 AS point_no, score AS threshold, negatives_through AS fp, positives_through AS tp)"
    return (
        with_index(points_df, groups, "score", "_at", descending=True)
        .selectExpr(
            "*",
            f"inline(IF(_at = 0, array({origin_expr}, {point_expr}), array({point_expr})))",
        )
        .selectExpr(
            *group_cols,
            "point_no",
            "threshold",
            "fp",
            "tp",
            "try_divide(fp, negatives_total) AS fpr",
            "try_divide(tp, positives_total) AS tpr",
        )
    )


def best_thresholds(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Find the best threshold for accuracy and for F1 per group. Ties go to the higher threshold."""
    group_cols = quote_identifiers(groups)
    criteria = {
        "accuracy": "(tp + tn) / (tp + tn + fp + fn)",
        "f1": "2 * tp / (2 * tp + fp + fn)",
    }
    argmax_exprs = [
        f"max(struct('{name}' AS criterion, {formula} AS best_value, threshold, tn, fp, fn, tp))"
        for name, formula in criteria.items()
    ]
    return (
        _cumulative_class_counts(scored, groups)
        .selectExpr(
            *group_cols,
            "score AS threshold",
            "negatives_total - negatives_through AS tn",
            "negatives_through AS fp",
            "positives_total - positives_through AS fn",
            "positives_through AS tp",
        )
        .groupBy(*group_cols)
        .agg(expr(f"array({', '.join(argmax_exprs)}) AS winners"))
        .selectExpr(*group_cols, "inline(winners)")
        .filter("criterion IS NOT NULL")
        .select(
            *group_cols, "criterion", "threshold", "best_value", "tn", "fp", "fn", "tp"
        )
    )
