"""Probability calibration: reliability bins and logistic recalibration of scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rankcast.functions.columns import quote_identifiers, to_expr_columns
from rankcast.functions.scores import logit, sigmoid
from rankcast.operators.bins import equal_width_edge, with_equal_width_bin
from rankcast.operators.joins import join_summary, materialise_summary
from rankcast.operators.roc import filter_labelled

RANGE_PADDING = 0.001
MAX_NEWTON_ITERATIONS = 100
NEWTON_TOLERANCE = 1e-6


def calibration_bins(
    scored: DataFrame, groups: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Return the row count, positive count and positive rate per non-empty bin of each group's observed score range.

    Bins have equal width and are right-closed, so the first edge is lowered slightly to include the
    minimum. If all scores are equal, the range is padded on both sides.
    """
    keys = quote_identifiers(groups)
    labelled = filter_labelled(scored).select(*keys, "pred_prob", "true_label")
    padding = (
        f"IF(lowest = highest, {RANGE_PADDING}D * IF(lowest = 0, 1, abs(lowest)), 0)"
    )
    score_ranges = (
        labelled.groupBy(*keys)
        .agg(
            *to_expr_columns(
                "count(*) AS group_rows",
                "min(pred_prob) AS lowest",
                "max(pred_prob) AS highest",
            )
        )
        .selectExpr(
            *keys,
            "group_rows",
            f"lowest - {padding} AS low",
            f"highest + {padding} AS high",
            f"{RANGE_PADDING}D * (highest - lowest) AS overhang",
        )
    )
    return (
        with_equal_width_bin(
            join_summary(labelled, score_ranges, groups),
            "pred_prob",
            bins,
            right_closed=True,
        )
        .groupBy(*keys, "low", "high", "overhang", "bin_no")
        .agg(
            *to_expr_columns(
                "count(*) AS row_count", "count_if(true_label = 1) AS positive_count"
            )
        )
        .selectExpr(
            *keys,
            "bin_no",
            f"{equal_width_edge('bin_no', bins)} - IF(bin_no = 0, overhang, 0) AS bin_left",
            f"{equal_width_edge('bin_no + 1', bins)} AS bin_right",
            "(bin_left + bin_right) / 2 AS bin_center",
            "row_count",
            "positive_count",
            "positive_count / row_count AS positive_rate",
        )
    )


def fit_calibration(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Fit a maximum-likelihood logistic regression on the scores' log-odds for each group.

    Returns ``row_count``, ``intercept``, ``slope``, ``log_loss_before`` and ``log_loss_after``. If the
    classes do not overlap, no fit exists and the three fitted columns are null. Each Newton iteration
    updates all groups in a single aggregation.
    """
    keys = quote_identifiers(groups)
    labelled = filter_labelled(scored).select(
        *keys, logit(col("pred_prob")).alias("z"), expr("true_label AS y")
    )
    state = materialise_summary(_initialise_curves(labelled, keys))
    not_converged = f"abs(step_a) + abs(step_b) > {NEWTON_TOLERANCE}D"
    for _ in range(MAX_NEWTON_ITERATIONS):
        if state.filter(not_converged).isEmpty():
            break
        state = materialise_summary(_newton_step(labelled, state, groups))
    else:
        raise ArithmeticError(
            f"Calibration did not converge in {MAX_NEWTON_ITERATIONS} passes"
        )
    return state.selectExpr(
        *keys,
        "group_rows AS row_count",
        "a + step_a - (b + step_b) * centre / spread AS intercept",
        "(b + step_b) / spread AS slope",
        "log_loss_before",
        "IF(loss > log_loss_before, log_loss_before, loss) AS log_loss_after",
    )


def with_calibrated_prob(
    scored: DataFrame, curves: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``calibrated_prob`` using the curves from :func:`fit_calibration`; null for groups without a curve."""
    summary = curves.selectExpr(
        *quote_identifiers(groups), "row_count AS group_rows", "intercept", "slope"
    )
    calibrated = sigmoid(col("intercept") + col("slope") * logit(col("pred_prob")))
    joined = join_summary(scored, summary, groups)
    return joined.withColumn("calibrated_prob", calibrated).drop(
        "group_rows", "intercept", "slope"
    )


def _log_loss(log_odds: str) -> str:
    return (
        f"avg(greatest({log_odds}, 0) - y * {log_odds} + log1p(exp(-abs({log_odds}))))"
    )


def _initialise_curves(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Initialise each group's curve at its base rate. The curve is ``a + b * x`` over standardised log-odds ``x``.

    The first step targets the linear discriminant solution, which assumes normal classes with equal variance.
    """
    positive = "IF(y = 1, z, NULL)"
    negative = "IF(y = 0, z, NULL)"
    overlap = f"max({positive}) > min({negative}) AND max({negative}) > min({positive})"
    aggregates = to_expr_columns(
        "count(*) AS group_rows",
        f"{_log_loss('z')} AS log_loss_before",
        "avg(z) AS centre",
        f"IF({overlap}, stddev_pop(z), NULL) AS spread",
        f"IF({overlap}, avg(y), NULL) AS rate",
        f"avg({positive}) - avg({negative}) AS apart",
    )
    return (
        labelled.groupBy(*keys)
        .agg(*aggregates)
        .selectExpr(
            "* EXCEPT (rate, apart)",
            "-rate * ln(rate) - (1 - rate) * ln(1 - rate) AS loss",
            "ln(rate / (1 - rate)) AS a",
            "0D AS b",
            "apart / spread / greatest(1 - rate * (1 - rate) * pow(apart / spread, 2), 1e-3) AS step_b",
            "step_b * (rate - 0.5) * apart / spread AS step_a",
        )
    )


def _newton_step(
    labelled: DataFrame, state: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Evaluate each group's pending step. Accept it and compute the next one, or halve it if the loss increased."""
    aggregates = to_expr_columns(
        f"{_log_loss('t')} AS new_loss",
        "avg(y - q) AS g_a",
        "avg((y - q) * x) AS g_b",
        "avg(q * (1 - q)) AS h_aa",
        "avg(q * (1 - q) * x) AS h_ab",
        "avg(q * (1 - q) * x * x) AS h_bb",
    )
    determinant = "(h_aa * h_bb - h_ab * h_ab)"
    accepted = f"new_loss <= loss + 1e-12 AND {determinant} > 0"
    updates = {
        "a": f"IF({accepted}, a + step_a, a)",
        "b": f"IF({accepted}, b + step_b, b)",
        "loss": f"IF({accepted}, new_loss, loss)",
        "step_a": f"IF({accepted}, (h_bb * g_a - h_ab * g_b) / {determinant}, step_a / 2)",
        "step_b": f"IF({accepted}, (h_aa * g_b - h_ab * g_a) / {determinant}, step_b / 2)",
    }
    return (
        join_summary(labelled, state, groups)
        .selectExpr(
            "*",
            "(z - centre) / spread AS x",
            "a + step_a + (b + step_b) * x AS t",
            "1 / (1 + exp(-t)) AS q",
        )
        .groupBy(*quote_identifiers(state.columns))
        .agg(*aggregates)
        .withColumns({name: expr(update) for name, update in updates.items()})
        .select(*quote_identifiers(state.columns))
    )
