"""Refit a saved model on newer data and promote it to serving only if it outperforms the original."""

from __future__ import annotations

import json
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rankcast.jobs.training import save_fitted
from rankcast.learning.fitting import fit_model
from rankcast.learning.params import TrainingBudget, Metric, Hyperparameters
from rankcast.learning.training import prepare_training
from rankcast.operators.comparison import compare_ensembles
from rankcast.operators.splits import split_by_time
from rankcast.sources.packages import copy_package, load_package
from rankcast.sources.storage import (
    claim_output,
    max_name_in_folder,
    uri_path,
    write_text,
)
from rankcast.spec import RACE_SPEC, ColumnSpec
from rankcast.trees.model import RankModel

REFIT = "refit"
SERVED = "served"
DECISION = "decision.json"


class PromotionResult(NamedTuple):
    """The saved and refitted models, their ``holdout`` AUCs and whether the refitted model was promoted."""

    saved: RankModel
    refit: RankModel
    holdout: DataFrame
    saved_auc: float | None
    refit_auc: float | None
    promoted: bool


def refit_and_promote(
    rows: DataFrame,
    package_dir: str,
    output_dir: str,
    budget: TrainingBudget = TrainingBudget(),
    metric: Metric | None = None,
    spec: ColumnSpec = RACE_SPEC,
) -> PromotionResult:
    """Refit a saved model on earlier rows with the same features and hyperparameters, then evaluate both on later rows.

    The refitted model is saved to ``<output_dir>/refit`` and promoted only if its AUC is strictly higher. The selected
    model is published as a new version for :func:`get_serving_package`, including ``decision.json``. The source
    package is never modified and may be the current serving package.

    Args:
        metric: Early stopping metric, defaulting to AUC. It is evaluated only on rows from the training split.
    """
    spark = rows.sparkSession
    if uri_path(spark, package_dir) == uri_path(spark, f"{output_dir}/{REFIT}"):
        raise ValueError(
            "The refit would replace its own source package; choose another output folder"
        )
    saved_model = load_package(spark, package_dir)
    spec = replace(spec, features=saved_model.features)
    params = Hyperparameters.from_values(saved_model.best_params)
    split = split_by_time(rows, spec)
    training_set = prepare_training(split.train, spec, params.trees)
    fitted = fit_model(training_set, params, budget, metric=metric)
    refit_model = replace(saved_model, ensemble=fitted.model.ensemble)
    save_fitted(
        replace(fitted, model=refit_model), training_set, f"{output_dir}/{REFIT}"
    )

    comparison = compare_ensembles(
        split.test,
        [{"saved_auc": saved_model.ensemble, "refit_auc": refit_model.ensemble}],
        spec,
    )
    aucs = {row.package_name: row.auc for row in comparison.collect()}
    decision = aucs | {
        "promoted": aucs["refit_auc"] is not None
        and aucs["refit_auc"] > aucs["saved_auc"]
    }
    _publish(
        spark,
        f"{output_dir}/{REFIT}" if decision["promoted"] else package_dir,
        output_dir,
        decision,
    )
    return PromotionResult(saved_model, refit_model, split.test, **decision)


def get_serving_package(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest fully published model package."""
    version = max_name_in_folder(spark, f"{output_dir}/{SERVED}/_published")
    if version is None:
        raise FileNotFoundError(f"No package has been published in {output_dir}")
    return f"{output_dir}/{SERVED}/{version}"


def _publish(
    spark: SparkSession, package_dir: str, output_dir: str, decision: dict
) -> None:
    """Publish a new package version. Readers use the previous version until the commit marker is written."""
    versions_dir = claim_output(spark, output_dir, SERVED)
    latest_version = max_name_in_folder(spark, f"{versions_dir}/_published")
    version = f"{int(latest_version or 0) + 1:06d}"
    copy_package(spark, package_dir, f"{versions_dir}/{version}")
    write_text(
        spark, f"{versions_dir}/{version}/{DECISION}", json.dumps(decision, indent=2)
    )
    write_text(spark, f"{versions_dir}/_published/{version}", "")
