"""Threshold-based classification metrics. A score equal to the threshold is classified as positive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnan

from rankcast.functions.columns import quote_identifiers, to_expr_columns
from rankcast.functions.scores import confusion_outcome
from rankcast.operators.joins import join_summary
from rankcast.operators.ordering import top_n_per_group
from rankcast.operators.roc import filter_labelled
from rankcast.spec import DEFAULT_THRESHOLD

SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
HIGH_CONFIDENCE = 0.7
ACCURACY = "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy"


def confusion_count_exprs(threshold: float) -> list[str]:
    """Return SQL aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    threshold_sql = f"{float(threshold)!r}D"
    return [
        f"count_if(true_label = 0 AND pred_prob < {threshold_sql}) AS tn",
        f"count_if(true_label = 0 AND pred_prob >= {threshold_sql}) AS fp",
        f"count_if(true_label = 1 AND pred_prob < {threshold_sql}) AS fn",
        f"count_if(true_label = 1 AND pred_prob >= {threshold_sql}) AS tp",
    ]


def threshold_sweep(
    scored: DataFrame,
    groups: Sequence[str] = (),
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and accuracy per group and threshold in a single pass."""
    keys = quote_identifiers(groups)
    count_structs = [
        f"struct({float(t)!r}D AS threshold, {', '.join(confusion_count_exprs(t))})"
        for t in thresholds
    ]
    return (
        filter_labelled(scored)
        .groupBy(*keys)
        .agg(expr(f"array({', '.join(count_structs)}) AS lines"))
        .selectExpr(*keys, "inline(lines)")
        .selectExpr("*", ACCURACY)
    )


def confusion_matrix(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return four rows per group, one per (true label, predicted label) pair, including zero counts."""
    unpivot_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (true_label, pred_label, row_count)"
    return threshold_sweep(scored, groups, [threshold]).selectExpr(
        *quote_identifiers(groups), unpivot_expr
    )


def classification_report(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages. 0/0 is treated as 0."""

    def class_metrics_expr(name: str, tp_col: str, fp_col: str, fn_col: str) -> str:
        return f"""struct(
            '{name}' AS report_line,
            coalesce(try_divide({tp_col}, {tp_col} + {fp_col}), 0) AS precision_score,
            coalesce(try_divide({tp_col}, {tp_col} + {fn_col}), 0) AS recall_score,
            coalesce(try_divide(2 * {tp_col}, 2 * {tp_col} + {fp_col} + {fn_col}), 0) AS f1_score,
            {tp_col} + {fn_col} AS support) AS {name}"""

    def average_metrics_expr(name: str, weight_0: str, weight_1: str) -> str:
        means = [
            f"try_divide({weight_0} * class_0.{metric} + {weight_1} * class_1.{metric}, "
            f"{weight_0} + {weight_1}) AS {metric}"
            for metric in ("precision_score", "recall_score", "f1_score")
        ]
        support = "class_0.support + class_1.support AS support"
        return f"struct('{name}' AS report_line, {', '.join(means)}, {support})"

    macro = average_metrics_expr("macro_avg", "1", "1")
    weighted = average_metrics_expr(
        "weighted_avg", "class_0.support", "class_1.support"
    )
    return (
        threshold_sweep(scored, groups, [threshold])
        .selectExpr(
            "*",
            class_metrics_expr("class_0", "tn", "fn", "fp"),
            class_metrics_expr("class_1", "tp", "fp", "fn"),
        )
        .selectExpr(
            *quote_identifiers(groups),
            f"inline(array(class_0, class_1, {macro}, {weighted}))",
            "accuracy",
        )
    )


def find_misclassified(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return misclassified rows with their ``error_kind`` and its per-group count, ``kind_count``."""
    errors_df = (
        filter_labelled(scored)
        .filter(confusion_outcome(threshold).isin("fp", "fn"))
        .withColumn(
            "error_kind", expr("IF(true_label = 0, 'false_positive', 'false_negative')")
        )
    )
    group_cols = [*groups, "error_kind"]
    counts_df = errors_df.groupBy(*quote_identifiers(group_cols)).agg(
        expr("count(*) AS group_rows")
    )
    return join_summary(errors_df, counts_df, group_cols).withColumnRenamed(
        "group_rows", "kind_count"
    )


def filter_high_confidence(
    scored: DataFrame, threshold: float = HIGH_CONFIDENCE
) -> DataFrame:
    """Return rows scored at or above ``threshold``, including unlabelled rows."""
    return scored.filter((col("pred_prob") >= threshold) & ~isnan("pred_prob"))


def high_confidence_hit_rate(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = HIGH_CONFIDENCE
) -> DataFrame:
    """Compute the count and precision of :func:`filter_high_confidence` rows per group, including groups with none."""
    predicate = f"pred_prob >= {float(threshold)!r}D AND NOT isnan(pred_prob)"
    count_exprs = to_expr_columns(
        f"count_if({predicate}) AS selected_rows",
        f"count_if({predicate} AND true_label IN (0, 1)) AS labelled_rows",
        f"count_if({predicate} AND true_label = 1) AS hits",
    )
    counts_df = scored.groupBy(*quote_identifiers(groups)).agg(*count_exprs)
    return counts_df.selectExpr("*", "try_divide(hits, labelled_rows) AS hit_rate")


def top_predictions(
    scored: DataFrame, key: Sequence[str], groups: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Return the highest-scoring rows per group with their rank in ``place``, breaking ties by row key."""
    return top_n_per_group(
        scored, groups, [desc("pred_prob"), *quote_identifiers(key)], top_n
    )
