"""Run batch jobs on the archived exports and saved models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankcast.jobs.analysis import (
    analyse_exports,
    analyse_model,
    summarise_model_analysis,
    summarise_export_analysis,
)
from rankcast.jobs.ingest import ingest_exports, recover_exports
from rankcast.jobs.workflow import run_workflow
from rankcast.learning.params import TrainingBudget
from rankcast.plans.inputs import CURRENT_PACKAGE, deploy_package, load_split_and_model
from rankcast.sources.exports import LINE_KEY, check_columns, read_lines
from rankcast.sources.storage import new_output_folder
from rankcast.sources.tables import table_path
from rankcast.spec import DEFAULT_THRESHOLD


def export_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for the expected columns and report its shape before training."""
    return check_columns(read_lines(spark, table_path(data_dir, "run_exports")))


def export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exports into a typed table, quarantine invalid lines, and return every line with its ``status``."""
    folder = output_dir or new_output_folder(spark, "ingest")
    return ingest_exports(spark, table_path(data_dir, "run_exports"), folder).lines


def quarantine_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess quarantined export lines with lenient parsing, and return each with its new ``status``."""
    folder = output_dir or new_output_folder(spark, "recovery")
    return recover_exports(spark, table_path(data_dir, "run_exports"), folder).lines


def analyse_package_on_exports(
    spark: SparkSession,
    data_dir: str,
    package_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Analyse a model package (default: the current model) on the labelled exports; return summary metrics."""
    package = package_dir or deploy_package(spark, data_dir)
    folder = output_dir or new_output_folder(spark, "analysis")
    tables = analyse_exports(
        spark, table_path(data_dir, "run_exports"), package, folder, DEFAULT_THRESHOLD
    )
    return summarise_export_analysis(tables, DEFAULT_THRESHOLD)


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full analysis of the current model at the default threshold; return summary metrics."""
    split, model = load_split_and_model(spark, data_dir, CURRENT_PACKAGE)
    model = replace(model, prob_threshold=DEFAULT_THRESHOLD)
    return summarise_model_analysis(
        analyse_model(model, split, output_dir or new_output_folder(spark, "analysis")),
        model,
    )


def full_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = TrainingBudget(),
) -> DataFrame:
    """Ingest the raw exports, then tune, save and analyse a model; return its holdout predictions."""
    folder = output_dir or new_output_folder(spark, "workflow")
    result = run_workflow(
        spark, table_path(data_dir, "run_exports"), folder, budget=budget
    )
    return result.predictions.select(
        *LINE_KEY,
        "race_id",
        "finish_pos",
        "margin",
        "true_label",
        "pred_prob",
        "pred_label",
    )
