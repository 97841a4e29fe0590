"""Analyse the logs of past hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.learning.params import SEARCH_SPACE
from rankcast.operators import pruning, trials
from rankcast.sources.tables import read_table


def _read_search_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_trials"), read_table(
        spark, data_dir, "trial_curves"
    )


def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's cross-validated AUC and the running best within its study."""
    history = trials.with_running_best(
        trials.with_cv_auc(*_read_search_logs(spark, data_dir))
    )
    return history.select(
        "trial_id",
        "study_id",
        "trial_no",
        "trial_state",
        "cv_auc",
        "best_so_far",
        "is_best",
    )


def best_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best trial, with the hyperparameters to use for the final fit."""
    best = trials.best_trials(trials.with_cv_auc(*_read_search_logs(spark, data_dir)))
    return best.select(
        "study_id", "trial_id", "trial_no", "cv_auc", "valued_trials", *SEARCH_SPACE
    )


def parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the variation in AUC each hyperparameter explains within each study."""
    return trials.parameter_importance(
        trials.with_cv_auc(*_read_search_logs(spark, data_dir))
    )


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on each logged learning curve, and return the best round and the rounds saved."""
    return trials.replay_early_stopping(read_table(spark, data_dir, "trial_curves"))


def median_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and at which round, the median stopping rule would have pruned each trial."""
    return pruning.replay_median_rule(*_read_search_logs(spark, data_dir))
