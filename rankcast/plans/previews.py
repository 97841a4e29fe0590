"""Previews of the training queries, using all rows but only ten trees and two trials. Full runs take hours."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankcast.learning.params import TrainingBudget
from rankcast.plans import training, workflows

PREVIEW_BUDGET = TrainingBudget(rounds=10, trials=2)


def early_stopped_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return training.early_stopped_fit(
        spark, data_dir, output_dir, replace(PREVIEW_BUDGET, patience=3)
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return training.holdout_evaluation(spark, data_dir, output_dir, PREVIEW_BUDGET)


def refit_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return training.refit_and_promote(spark, data_dir, output_dir, PREVIEW_BUDGET)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.cross_validate(spark, data_dir, PREVIEW_BUDGET)


def parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return training.parameter_search(spark, data_dir, output_dir, PREVIEW_BUDGET)


def full_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return workflows.full_workflow(spark, data_dir, output_dir, PREVIEW_BUDGET)
