"""Analyse the trials and learning curves logged by past hyperparameter searches.

Trials have ``trial_id``, ``study_id``, ``trial_no``, ``trial_state`` and the hyperparameter columns.
Curves have ``trial_id``, ``fold`` and ``aucs``, and may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, row_number, try_divide

from rankcast.functions.columns import to_expr_columns
from rankcast.functions.curves import early_stop
from rankcast.learning.params import EARLY_STOPPING_ROUNDS, SEARCH_SPACE, ParamRange
from rankcast.operators.folds import NUM_FOLDS

TRIALS_PER_BUCKET = 4096
IMPORTANCE_BINS = 5

# The best trial sorts first: highest AUC, with ties broken by the earliest trial.
_TRIAL_SORT_KEY = (
    "IF(cv_auc IS NULL, NULL, struct(-cv_auc AS shortfall, trial_no, trial_id))"
)


def replay_early_stopping(
    curves: DataFrame, patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Simulate early stopping on each non-empty curve and return its stopping round and best round."""
    return (
        _early_stopping_rounds(curves, patience)
        .distinct()
        .selectExpr("*", "rounds - stop_round AS rounds_saved")
    )


def _early_stopping_rounds(curves: DataFrame, patience: int) -> DataFrame:
    with_stop = curves.filter("size(aucs) > 0").withColumn(
        "stop", early_stop("aucs", patience)
    )
    return with_stop.selectExpr("trial_id", "fold", "size(aucs) AS rounds", "stop.*")


def with_cv_auc(
    trials: DataFrame,
    curves: DataFrame,
    folds: int = NUM_FOLDS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Add ``cv_auc``, the mean early-stopped AUC across folds; null for incomplete trials or missing folds."""
    auc_sum = " + ".join(
        f"max(IF(fold = {fold}, best_auc, NULL))" for fold in range(folds)
    )
    cv_aucs = (
        _early_stopping_rounds(curves, patience)
        .groupBy("trial_id")
        .agg(expr(f"({auc_sum}) / {folds} AS cv_auc"))
    )
    joined = trials.join(cv_aucs, "trial_id", "left")
    return joined.withColumn(
        "cv_auc", expr("IF(trial_state = 'complete', cv_auc, NULL)")
    )


def with_running_best(scored_trials: DataFrame) -> DataFrame:
    """Add ``best_so_far``, the study's running maximum AUC, and ``is_best``, which flags its best trial.

    The window is partitioned by buckets of trial numbers, so a large study is spread across tasks.
    """
    bucketed = scored_trials.withColumn(
        "_stretch", expr(f"floor(trial_no / {TRIALS_PER_BUCKET})")
    )
    study_window = Window.partitionBy("study_id").orderBy("_stretch")
    bucket_stats = (
        bucketed.groupBy("study_id", "_stretch")
        .agg(
            *to_expr_columns(
                "max(cv_auc) AS _top", f"min({_TRIAL_SORT_KEY}) AS _standing"
            )
        )
        .select(
            "study_id",
            "_stretch",
            F.max("_top")
            .over(study_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_earlier"),
            F.min("_standing")
            .over(Window.partitionBy("study_id"))["trial_id"]
            .alias("_winner"),
        )
    )
    bucket_window = Window.partitionBy("study_id", "_stretch").orderBy("trial_no")
    return (
        bucketed.join(bucket_stats, ["study_id", "_stretch"])
        .withColumn(
            "best_so_far", greatest(F.max("cv_auc").over(bucket_window), "_earlier")
        )
        .withColumn("is_best", expr("trial_id <=> _winner"))
        .drop("_stretch", "_earlier", "_winner")
    )


def best_trials(scored_trials: DataFrame) -> DataFrame:
    """Return each study's best trial, with ``valued_trials`` counting its trials with a non-null ``cv_auc``."""
    trial_columns = ", ".join(
        name for name in scored_trials.columns if name != "study_id"
    )
    return (
        scored_trials.filter("cv_auc IS NOT NULL")
        .groupBy("study_id")
        .agg(
            *to_expr_columns(
                f"min_by(struct({trial_columns}), {_TRIAL_SORT_KEY}) AS best",
                "count(*) AS valued_trials",
            )
        )
        .select("study_id", "best.*", "valued_trials")
    )


def parameter_importance(
    scored_trials: DataFrame, search_space: Mapping[str, ParamRange] = SEARCH_SPACE
) -> DataFrame:
    """Compute the share of ``cv_auc`` variance that each hyperparameter explains on its own, per study.

    Each parameter's range is split into equal-width bins on its search scale (linear or log), so effects
    need not be monotonic. ``variance_share`` is the bias-corrected share of variance between bins
    (Kelley's epsilon squared), clipped at 0. ``importance`` normalises a study's shares to sum to 1;
    it is null when they are all 0, as in a study with a single scored trial.
    """

    def build_stack_entry(name: str, param_range: ParamRange) -> str:
        scale_template = "ln({})" if param_range.log else "double({})"
        value, low, high = (
            scale_template.format(term)
            for term in (name, param_range.low, param_range.high)
        )
        normalised = f"nanvl(({value} - {low}) / ({high} - {low}), NULL)"
        bin_no = f"least(greatest(floor({normalised} * {IMPORTANCE_BINS}), 0), {IMPORTANCE_BINS - 1})"
        return f"'{name}', IF({normalised} IS NULL, -1, {bin_no})"

    stack_args = ", ".join(
        build_stack_entry(name, param_range)
        for name, param_range in search_space.items()
    )
    study_window = Window.partitionBy("study_id")
    return (
        scored_trials.filter("cv_auc IS NOT NULL")
        .selectExpr(
            "study_id",
            "cv_auc",
            f"stack({len(search_space)}, {stack_args}) AS (parameter, bin_no)",
        )
        .groupBy("study_id", "parameter", "bin_no")
        .agg(
            *to_expr_columns(
                "count(*) AS n", "avg(cv_auc) AS mean", "var_pop(cv_auc) AS variance"
            )
        )
        .selectExpr(
            "*",
            "sum(n * mean) OVER (PARTITION BY study_id) / sum(n) OVER (PARTITION BY study_id) AS centre",
        )
        .groupBy("study_id", "parameter")
        .agg(
            *to_expr_columns(
                "sum(n) AS valued_trials",
                "try_divide(sum(n * variance), sum(n) - count(*)) AS within_bins",
                "try_divide(sum(n * (variance + pow(mean - centre, 2))), sum(n) - 1) AS overall",
            )
        )
        .selectExpr(
            "study_id",
            "parameter",
            "valued_trials",
            "IF(overall > 1e-24, greatest(1 - within_bins / overall, 0D), 0D) AS variance_share",
        )
        .withColumn(
            "importance",
            try_divide("variance_share", F.sum("variance_share").over(study_window)),
        )
        .withColumn(
            "place",
            row_number().over(
                study_window.orderBy(desc("variance_share"), "parameter")
            ),
        )
    )
