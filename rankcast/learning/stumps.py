"""Boosted decision stumps with exact thresholds: an additive baseline with no lossy binning or randomness."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, desc, expr, lit, when

from rankcast.functions.columns import to_expr_columns, number
from rankcast.learning.block import FitRequest, quantise
from rankcast.learning.booster import Fit, boost
from rankcast.learning.growth import leaf_value
from rankcast.learning.params import TrainingBudget, Hyperparameters, TreeParams
from rankcast.learning.training import TrainingSet, prepare_training
from rankcast.operators.labels import soft_target
from rankcast.operators.ordering import KeyRanges, find_ranges, running_totals
from rankcast.sources.storage import reliable_checkpoint
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import RACE_SPEC, ColumnSpec, Features
from rankcast.trees.ensemble import Node, Split

HISTOGRAM_VALUES = 1 << 14


def fit_stumps(
    rows: DataFrame,
    hyperparams: Hyperparameters,
    rounds: int,
    spec: ColumnSpec = RACE_SPEC,
) -> Fit:
    """Fit one stump per round, using the best split over all numeric feature values, until no split has positive gain.

    Ties are broken by earlier feature, then smaller threshold, then missing values going right. If the
    distinct values fit in a histogram, each gets its own bin; otherwise Spark sorts them again in
    every round.
    """
    spec = replace(spec, features=Features(spec.features.numeric))
    params = replace(
        hyperparams.trees,
        num_leaves=2,
        feature_fraction=1.0,
        bagging_freq=0,
        max_bin=HISTOGRAM_VALUES,
    )
    training = prepare_training(rows, spec, params)
    if not all(feature.has_every_value for feature in training.bins):
        return _fit_exact_greedy(
            training, soft_target(hyperparams.shape, spec), params, rounds
        )
    (fit,) = boost(
        training, [FitRequest(hyperparams.shape, params)], TrainingBudget(rounds)
    )
    num_stumps = next(
        (index for index, tree in enumerate(fit.trees) if len(tree) == 1), rounds
    )
    return replace(
        fit,
        trees=fit.trees[:num_stumps],
        offered=fit.offered[:num_stumps],
        train_mse=fit.train_mse[:num_stumps],
    )


def stump_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return one row per round with its split, leaf values excluding the base score, and resulting training MSE."""
    records = []
    for round_no, ((root, left, right), mse) in enumerate(
        zip(fit.trees, fit.train_mse), 1
    ):
        base_score = fit.target_mean if round_no == 1 else 0.0
        split_fields = (
            root.split.feature,
            root.split.threshold,
            root.split.default_left,
        )
        records.append(
            (
                round_no,
                *split_fields,
                left.cover,
                left.value - base_score,
                right.value - base_score,
                root.gain,
                mse,
            )
        )
    schema = (
        "round_no int, feature string, threshold double, default_left boolean, left_rows bigint, "
        "left_value double, right_value double, gain double, train_mse double"
    )
    return create_small_dataframe(spark, records, schema)


def _fit_exact_greedy(
    training: TrainingSet, target: Column, params: TreeParams, rounds: int
) -> Fit:
    feature_names = training.spec.features.names
    train_df = reliable_checkpoint(
        training.rows.select(
            array(*map(number, feature_names)).alias("values"), target.alias("y")
        )
    )
    ranges = find_ranges(
        train_df.selectExpr("posexplode(values) AS (at, value)"), "value", ["at"]
    )
    fit = Fit(params, training.row_count, quantise(train_df.agg(avg("y")).first()[0]))
    residual, base_score = col("y"), fit.target_mean
    for _ in range(rounds):
        best = _best_split(
            train_df.withColumn("residual", quantise(residual - base_score)),
            ranges,
            params,
        )
        if best is None:
            break
        left = Node(
            best.left_n, base_score + leaf_value(best.left_n, best.left_g, params)
        )
        right = Node(
            best.right_n, base_score + leaf_value(best.right_n, best.right_g, params)
        )
        split = Split(feature_names[best.at], best.value, None, best.default_left)
        goes_left = coalesce(
            col("values")[best.at] <= best.value, lit(best.default_left)
        )
        residual = residual - when(goes_left, left.value).otherwise(right.value)
        base_score = 0.0
        fit.trees.append(
            (Node(left.cover + right.cover, 0.0, split, 1, 2, best.gain), left, right)
        )
        fit.offered.append(sorted(feature_names))
        fit.train_mse.append(train_df.agg(avg(residual**2)).first()[0])
    return fit


def _best_split(rows: DataFrame, ranges: KeyRanges, params: TreeParams) -> Row | None:
    def score_sql(count_col: str, sum_col: str) -> str:
        return f"pow(greatest(abs({sum_col}) - {params.lambda_l1!r}D, 0), 2) / ({count_col} + {params.lambda_l2!r}D)"

    value_stats_df = (
        rows.selectExpr("residual", "posexplode(values) AS (at, value)")
        .groupBy("at", "value")
        .agg(*to_expr_columns("count(*) AS n", "sum(residual) AS g"))
        .selectExpr(
            "*",
            "IF(value IS NULL, n, 0) AS missing_n",
            "IF(value IS NULL, g, 0) AS missing_g",
        )
    )
    # Nulls sort first, so the running totals include missing values.
    return (
        running_totals(
            value_stats_df,
            ["at"],
            "value",
            ["n", "g", "missing_n", "missing_g"],
            ranges=ranges,
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", "explode(array(false, true)) AS default_left")
        .selectExpr(
            "*",
            "n_through - IF(default_left, 0, missing_n_total) AS left_n",
            "g_through - IF(default_left, 0, missing_g_total) AS left_g",
            "n_total - left_n AS right_n",
            "g_total - left_g AS right_g",
        )
        .filter(f"least(left_n, right_n) >= {params.min_data_in_leaf}")
        .withColumn(
            "gain",
            expr(
                f"{score_sql('left_n', 'left_g')} + {score_sql('right_n', 'right_g')} - {score_sql('n_total', 'g_total')}"
            ),
        )
        .filter("gain > 0")
        .orderBy(desc("gain"), "at", "value", "default_left")
        .first()
    )
