"""Score distributions for the positive and negative classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rankcast.functions.columns import quote_identifiers, to_expr_columns
from rankcast.operators.bins import equal_width_edge, with_equal_width_bin
from rankcast.operators.joins import join_summary
from rankcast.operators.ordering import find_ranges, running_totals
from rankcast.operators.partitioning import coalesce_for_sketches
from rankcast.operators.roc import filter_labelled

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def score_histogram(
    scored: DataFrame, groups: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram over the score range of each group and true label, including empty bins.

    Bins are left-closed and the last includes the maximum. For constant scores, the range is padded by 0.5 on each side.
    """
    group_cols = [*groups, "true_label"]
    keys = quote_identifiers(group_cols)
    labelled_df = filter_labelled(scored).select(*keys, "pred_prob")
    padding = "IF(min(pred_prob) = max(pred_prob), 0.5D, 0D)"
    bounds_df = labelled_df.groupBy(*keys).agg(
        *to_expr_columns(
            "count(*) AS group_rows",
            f"min(pred_prob) - {padding} AS low",
            f"max(pred_prob) + {padding} AS high",
        )
    )
    return (
        with_equal_width_bin(
            join_summary(labelled_df, bounds_df, group_cols),
            "pred_prob",
            bins,
            right_closed=False,
        )
        .groupBy(*keys, "low", "high", "bin_no")
        .count()
        .groupBy(*keys, "low", "high")
        .agg(expr("map_from_entries(collect_list(struct(bin_no, count))) AS filled"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            f"{equal_width_edge('bin_no', bins)} AS bin_left",
            f"{equal_width_edge('bin_no + 1', bins)} AS bin_right",
            "coalesce(filled[bin_no], 0) AS row_count",
        )
    )


def box_statistics(
    scored: DataFrame, groups: Sequence[str] = (), totals: DataFrame | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group and true label.

    Quartiles are linearly interpolated from distributed ranks, because Spark's exact
    ``percentile`` holds all of a group's distinct values in one task's memory.

    Args:
        totals: Precomputed :func:`~rankcast.operators.roc.cumulative_score_counts` for the same rows and groups.
    """
    group_cols = [*groups, "true_label"]
    keys = quote_identifiers(group_cols)
    labelled_df = filter_labelled(scored).select(*keys, "pred_prob")
    if totals is None:
        counts_df = labelled_df.groupBy(*keys, "pred_prob").agg(expr("count(*) AS n"))
        ranks_df = running_totals(
            counts_df,
            group_cols,
            "pred_prob",
            ["n"],
            ranges=find_ranges(labelled_df, "pred_prob", group_cols),
        )
    else:
        ranks_df = _class_ranks(totals, groups)

    def quantile_expr(name: str, probability: float) -> str:
        rank = f"{probability}D * (n_total - 1)"
        lower, upper = (
            f"min(IF(n_through > {round_fn}({rank}), pred_prob, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank})) AS {name}"

    quartiles_df = ranks_df.groupBy(*keys).agg(
        *to_expr_columns(
            "sum(n) AS group_rows",
            *(quantile_expr(*quartile) for quartile in QUARTILES.items()),
        )
    )
    max_whisker_length = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    return (
        join_summary(labelled_df, quartiles_df, group_cols)
        .groupBy(*keys, col("group_rows").alias("row_count"), *QUARTILES)
        .agg(
            *to_expr_columns(
                f"least(q1, min(IF(pred_prob >= q1 - {max_whisker_length}, pred_prob, NULL))) AS whisker_low",
                f"greatest(q3, max(IF(pred_prob <= q3 + {max_whisker_length}, pred_prob, NULL))) AS whisker_high",
                f"count_if(pred_prob < q1 - {max_whisker_length}) AS outliers_low",
                f"count_if(pred_prob > q3 + {max_whisker_length}) AS outliers_high",
            )
        )
    )


def _class_ranks(totals: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Unpivot cumulative counts to one row per class and score, converting from descending to ascending score order."""
    stack_args = ", ".join(
        f"{label}, {count_col}, {count_col}_total - {count_col}_through + {count_col}, {count_col}_total"
        for label, count_col in enumerate(("negatives", "positives"))
    )
    unpivot_expr = f"stack(2, {stack_args}) AS (true_label, n, n_through, n_total)"
    return totals.selectExpr(
        *quote_identifiers(groups), "score AS pred_prob", unpivot_expr
    ).filter("n > 0")


def approximate_quartiles(
    scored: DataFrame, groups: Sequence[str] = (), accuracy: int = 1000
) -> DataFrame:
    """Estimate quartiles per group and true label in a single pass, with relative rank error up to ``1 / accuracy``."""
    keys = quote_identifiers([*groups, "true_label"])
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    agg_exprs = to_expr_columns(
        "count(*) AS row_count",
        "min(pred_prob) AS min_prob",
        f"percentile_approx(pred_prob, array({probabilities}), {int(accuracy)}) AS quartiles",
        "max(pred_prob) AS max_prob",
    )
    quartile_exprs = [f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)]
    stats_df = (
        coalesce_for_sketches(filter_labelled(scored)).groupBy(*keys).agg(*agg_exprs)
    )
    return stats_df.selectExpr(
        *keys, "row_count", "min_prob", *quartile_exprs, "max_prob"
    )
