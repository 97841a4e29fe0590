"""End-to-end workflow that ingests raw CSV exports, then tunes, saves and analyses a model."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.csv_fields import STRICT, ParseOptions
from rankcast.jobs.analysis import analyse_model
from rankcast.jobs.ingest import write_parsed
from rankcast.jobs.training import save_fitted
from rankcast.learning.fitting import FittedModel, fit_model
from rankcast.learning.params import TrainingBudget
from rankcast.learning.search import SearchResult, search_parameters
from rankcast.learning.training import prepare_training
from rankcast.operators.scoring import score_labelled
from rankcast.operators.splits import split_by_time
from rankcast.operators.trials import parameter_importance
from rankcast.session import run_concurrently
from rankcast.sources.exports import (
    LINE_KEY,
    check_columns,
    fields_for,
    parse_lines,
    read_lines,
)
from rankcast.sources.packages import load_package
from rankcast.sources.storage import cached
from rankcast.sources.tables import write_table
from rankcast.spec import (
    CORE_FEATURES,
    DEFAULT_THRESHOLD,
    TRAIN_FRACTION,
    ColumnSpec,
    Features,
)

PACKAGE_SUBDIR = "model"


@dataclass(frozen=True)
class WorkflowResult:
    """Workflow outputs, including the saved model's test set ``predictions`` and the written analysis ``tables``."""

    search: SearchResult
    fitted: FittedModel
    predictions: DataFrame
    tables: dict[str, DataFrame]


def run_workflow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    features: Features = CORE_FEATURES,
    budget: TrainingBudget = TrainingBudget(),
    train_fraction: float = TRAIN_FRACTION,
    threshold: float = DEFAULT_THRESHOLD,
    parse_options: ParseOptions = STRICT,
) -> WorkflowResult:
    """Ingest and split the data, tune hyperparameters, then refit, save and analyse the model.

    Writes the typed ``runs`` and ``quarantine`` tables, the search history and best hyperparameters, the
    ``model`` package and the outputs of :func:`analyse_model` to ``output_dir``. The ``tables`` directory also
    holds the per-file ``column_check`` and the search's ``parameter_importance``. An interrupted run
    resumes its search. ``threshold`` is saved with the model and used in every report.
    """
    spec = ColumnSpec(key=LINE_KEY, features=features)
    tables_dir = f"{output_dir}/tables"
    fields = fields_for(features)
    lines = read_lines(spark, input_dir, fields)
    with cached(
        parse_lines(
            lines, spec.roles, fields, spellings=parse_options, with_source=True
        )
    ) as parsed:
        writes = [
            lambda: write_parsed(parsed, output_dir, fields),
            lambda: write_table(
                check_columns(parsed, spec, fields), tables_dir, "column_check"
            ),
        ]
        ingested, column_check = run_concurrently(spark, writes)

    split = split_by_time(ingested.runs, spec, train_fraction)
    training_set = prepare_training(split.train, spec)
    search = search_parameters(training_set, output_dir, budget)
    fitted = fit_model(training_set, search.best, budget)
    fitted = replace(fitted, model=replace(fitted.model, prob_threshold=threshold))
    save_fitted(fitted, training_set, f"{output_dir}/{PACKAGE_SUBDIR}")

    saved_model = load_package(spark, f"{output_dir}/{PACKAGE_SUBDIR}")
    tables, param_importance_df = run_concurrently(
        spark,
        [
            lambda: analyse_model(saved_model, split, output_dir, spec),
            lambda: write_table(
                parameter_importance(search.history), tables_dir, "parameter_importance"
            ),
        ],
    )
    tables |= {
        "column_check": column_check,
        "parameter_importance": param_importance_df,
    }
    return WorkflowResult(
        search, fitted, score_labelled(split.test, saved_model, spec), tables
    )
