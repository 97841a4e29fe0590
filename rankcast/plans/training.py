"""Train models on historical runs.

Queries with early stopping default to the full budget; see ``rankcast.plans.previews`` for shorter versions. The others
are diagnostics that use ``TEN_ROUND_BUDGET``. Those that fit a single model save it as a package in their output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankcast.functions.scores import to_probability
from rankcast.jobs import promotion
from rankcast.jobs.training import train_package
from rankcast.learning.fitting import compare_targets, walk_forward, with_auc
from rankcast.learning.params import (
    SEARCH_SPACE,
    TrainingBudget,
    Hyperparameters,
    TreeParams,
)
from rankcast.learning.search import search_parameters
from rankcast.learning.stumps import fit_stumps, stump_table
from rankcast.learning.training import prepare_training
from rankcast.learning.validation import CrossValidator
from rankcast.operators.features import with_unseen_count
from rankcast.operators.labels import non_winners, with_soft_label
from rankcast.operators.scoring import raw_score, raw_score_map, score_labelled
from rankcast.plans.inputs import deploy_package, load_time_split
from rankcast.sources.packages import load_package, load_vocabulary
from rankcast.sources.storage import new_output_folder
from rankcast.sources.tables import read_table
from rankcast.spec import WIDE_FEATURES, ColumnSpec
from rankcast.trees.ensemble import node_table

TEN_ROUND_BUDGET = TrainingBudget(rounds=10)

# Ten boosting rounds need a high learning rate, and shallow trees limit the resulting overfitting.
SHALLOW_CONFIG = Hyperparameters(
    trees=TreeParams(
        learning_rate=0.35, max_depth=3, min_data_in_leaf=50, lambda_l2=1.0
    )
)
REGULARISED_CONFIG = Hyperparameters(
    trees=TreeParams(max_depth=6, lambda_l1=0.1, lambda_l2=1.0, max_bin=63)
)
BAGGED_CONFIG = Hyperparameters(
    trees=TreeParams(
        max_depth=4, feature_fraction=0.75, bagging_fraction=0.8, bagging_freq=2
    )
)


def boosted_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TEN_ROUND_BUDGET,
) -> DataFrame:
    """Fit boosted trees to the soft label, and return each training row's label and raw score."""
    train = load_time_split(spark, data_dir).train
    folder = output_dir or new_output_folder(spark, "boosted")
    model = train_package(train, folder, SHALLOW_CONFIG, budget, stop_early=False).model
    labelled = with_soft_label(train).filter("y_soft IS NOT NULL")
    return labelled.select(
        "row_id", "y_soft", raw_score(model.ensemble).alias("raw_score")
    )


def regularised_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TEN_ROUND_BUDGET,
) -> DataFrame:
    """Fit trees with L1/L2 penalties and limits on leaf count, depth and leaf size, and return their nodes."""
    train = load_time_split(spark, data_dir).train
    folder = output_dir or new_output_folder(spark, "regularised")
    model = train_package(
        train, folder, REGULARISED_CONFIG, budget, stop_early=False
    ).model
    return node_table(spark, model.ensemble)


def bagged_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TEN_ROUND_BUDGET,
) -> DataFrame:
    """Fit with row bagging and feature sampling, and report each tree's sample size and feature usage."""
    train = load_time_split(spark, data_dir).train
    folder = output_dir or new_output_folder(spark, "bagged")
    fit = train_package(train, folder, BAGGED_CONFIG, budget, stop_early=False).fit
    return fit.history(spark).selectExpr(
        "round_no - 1L AS tree_no",
        f"{fit.fit_rows}L AS fit_rows",
        "bag_rows",
        "offered_features",
        "used_features",
        "train_mse",
    )


def boosted_stumps(
    spark: SparkSession, data_dir: str, budget: TrainingBudget = TEN_ROUND_BUDGET
) -> DataFrame:
    """Fit a deterministic baseline of boosted stumps, and return each round's best regularised split."""
    return stump_table(
        spark,
        fit_stumps(
            load_time_split(spark, data_dir).train, REGULARISED_CONFIG, budget.rounds
        ),
    )


def early_stopped_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TrainingBudget(),
) -> DataFrame:
    """Fit with early stopping on holdout AUC, and return the learning curve."""
    split = load_time_split(spark, data_dir)
    folder = output_dir or new_output_folder(spark, "early-stopped")
    fit = train_package(
        split.train, folder, SHALLOW_CONFIG, budget, validation=split.test
    ).fit
    limits = [f"{budget.rounds} AS round_limit", f"{budget.patience} AS patience"]
    return fit.history(spark).selectExpr(
        "round_no", "train_mse", "watch_auc", "is_best", *limits
    )


def holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TrainingBudget(),
) -> DataFrame:
    """Fit the final model on the training set, and return its holdout predictions and AUC."""
    split = load_time_split(spark, data_dir)
    folder = output_dir or new_output_folder(spark, "holdout")
    scored = score_labelled(
        split.test, train_package(split.train, folder, SHALLOW_CONFIG, budget).model
    )
    return with_auc(scored.select("row_id", "true_label", "pred_prob"), "test_auc")


def refit_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TrainingBudget(),
) -> DataFrame:
    """Refit the current model, promote it if better, and score the holdout with the saved, refit and served models."""
    runs = read_table(spark, data_dir, "race_runs")
    folder = output_dir or new_output_folder(spark, "promotion")
    result = promotion.refit_and_promote(
        runs, deploy_package(spark, data_dir), folder, budget
    )
    served = load_package(spark, promotion.get_serving_package(spark, folder))
    models = {
        "saved_prob": result.saved,
        "refit_prob": result.refit,
        "served_prob": served,
    }
    scores = raw_score_map({name: model.ensemble for name, model in models.items()})
    probs = {
        name: to_probability(col("scores")[name], model.link).alias(name)
        for name, model in models.items()
    }
    return (
        non_winners(result.holdout)
        .withColumn("scores", scores)
        .select(
            "row_id",
            col("next_top3").alias("true_label"),
            probs["saved_prob"],
            probs["refit_prob"],
            lit(result.saved_auc).cast("double").alias("saved_auc"),
            lit(result.refit_auc).cast("double").alias("refit_auc"),
            lit(result.promoted).alias("promoted"),
            probs["served_prob"],
        )
    )


def many_category_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TEN_ROUND_BUDGET,
) -> DataFrame:
    """Fit with all five categorical features, and score the holdout with the reloaded package."""
    split = load_time_split(spark, data_dir)
    folder = output_dir or new_output_folder(spark, "many-categories")
    train_package(
        split.train,
        folder,
        SHALLOW_CONFIG,
        budget,
        ColumnSpec(features=WIDE_FEATURES),
        stop_early=False,
    )
    model = load_package(spark, folder)
    holdout = with_unseen_count(
        split.test, load_vocabulary(spark, folder), model.features.categorical
    )
    return score_labelled(holdout, model).select(
        "row_id", "true_label", "unseen_values", "pred_prob"
    )


def cross_validate(
    spark: SparkSession, data_dir: str, budget: TrainingBudget = TrainingBudget()
) -> DataFrame:
    """Cross-validate with folds grouped by race, and return out-of-fold predictions and per-fold AUCs."""
    validator = CrossValidator(
        prepare_training(load_time_split(spark, data_dir).train), budget
    )
    (cv_result,) = validator.validate([SHALLOW_CONFIG])
    scores = validator.held_out_scores(cv_result)
    return scores.select(
        "row_id", "race_id", "fold", "true_label", "pred_prob", "fold_auc", "cv_auc"
    )


def parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TrainingBudget(),
) -> DataFrame:
    """Jointly tune soft label and tree parameters, and return the trials. Reuse ``output_dir`` to resume."""
    training = prepare_training(load_time_split(spark, data_dir).train)
    search = search_parameters(
        training, output_dir or new_output_folder(spark, "search"), budget
    )
    return search.history.select(
        "trial_no", "trial_state", *SEARCH_SPACE, "cv_auc", "is_best"
    )


def soft_versus_binary_fit(
    spark: SparkSession, data_dir: str, budget: TrainingBudget = TEN_ROUND_BUDGET
) -> DataFrame:
    """Train the same learner on soft and binary labels, and compare the models on the same holdout set."""
    split = load_time_split(spark, data_dir)
    return compare_targets(split.train, split.test, SHALLOW_CONFIG, budget)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, budget: TrainingBudget = TEN_ROUND_BUDGET
) -> DataFrame:
    """Run a walk-forward backtest of yearly refitting over the last three years."""
    return walk_forward(
        read_table(spark, data_dir, "race_runs"), 3, SHALLOW_CONFIG, budget
    )
