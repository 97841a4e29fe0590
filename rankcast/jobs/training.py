"""Train and save a single model with fixed hyperparameters."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from rankcast.learning.fitting import FittedModel, fit_model
from rankcast.learning.params import TrainingBudget, Hyperparameters
from rankcast.learning.training import TrainingSet, prepare_training
from rankcast.operators.features import category_counts
from rankcast.sources.packages import save_package
from rankcast.sources.storage import write_text
from rankcast.spec import RACE_SPEC, ColumnSpec

FIT_REPORT_FILE = "fit_report.json"


def train_package(
    train_df: DataFrame,
    package_dir: str,
    params: Hyperparameters = Hyperparameters(),
    budget: TrainingBudget = TrainingBudget(),
    spec: ColumnSpec = RACE_SPEC,
    *,
    stop_early: bool = True,
    validation: DataFrame | None = None,
) -> FittedModel:
    """Fit a model on ``train_df`` and save it; see :func:`fit_model` for the options."""
    training_set = prepare_training(train_df, spec, params.trees)
    fitted = fit_model(
        training_set, params, budget, stop_early=stop_early, validation=validation
    )
    save_fitted(fitted, training_set, package_dir)
    return fitted


def save_fitted(
    fitted: FittedModel, training_set: TrainingSet, package_dir: str
) -> None:
    """Save the model package with the training data's category vocabulary and a report of training metrics."""
    spark = training_set.rows.sparkSession
    vocabulary = category_counts(
        training_set.source, training_set.spec.features.categorical
    )
    save_package(spark, fitted.model, package_dir, vocabulary)
    report = {
        "fitted_rows": fitted.fit.fit_rows,
        "rows_without_soft_label": fitted.unlabelled_rows,
        "best_round": fitted.fit.best_round,
        "train_mse": fitted.fit.train_mse,
        "watch_auc": fitted.fit.watch_auc,
    }
    if metric := fitted.fit.metric:
        report["metric"] = {
            "name": metric.name,
            "higher_is_better": metric.higher_is_better,
        }
        report["watch_metric"] = fitted.fit.watch_metric
    write_text(spark, f"{package_dir}/{FIT_REPORT_FILE}", json.dumps(report, indent=2))
