"""Train a model on the soft label and evaluate it on out-of-time data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit

from rankcast.functions.columns import quote_identifiers, column, quote_identifier
from rankcast.functions.scores import sigmoid
from rankcast.learning.block import FitRequest
from rankcast.learning.booster import Fit, boost
from rankcast.learning.params import TrainingBudget, Metric, Hyperparameters
from rankcast.learning.training import TrainingSet, prepare_training
from rankcast.operators.joins import join_summary
from rankcast.operators.labels import non_winners
from rankcast.operators.roc import roc_auc
from rankcast.operators.scoring import raw_score_by, raw_score_map
from rankcast.session import run_concurrently
from rankcast.sources.storage import reliable_checkpoint
from rankcast.spec import RACE_SPEC, ColumnSpec
from rankcast.trees.model import RankModel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedModel:
    """A trained model ready to save, its training history, and the number of rows without a soft label."""

    model: RankModel
    fit: Fit
    unlabelled_rows: int


def fit_model(
    training: TrainingSet,
    params: Hyperparameters = Hyperparameters(),
    budget: TrainingBudget = TrainingBudget(),
    *,
    stop_early: bool = True,
    validation: DataFrame | None = None,
    metric: Metric | None = None,
) -> FittedModel:
    """Fit boosted trees to the soft label.

    Args:
        stop_early: Monitor the AUC against the binary label and keep the best round.
        validation: Validation data whose non-winners are used for evaluation only. If omitted, the
            training rows are used for evaluation.
        metric: The metric that selects the best round. Defaults to AUC.
    """
    spec = training.spec
    request = FitRequest(params.shape, params.trees, stops_early=stop_early)
    if validation is not None:
        required_columns = dict.fromkeys([*spec.key, spec.label, *spec.features.names])
        holdout_df = non_winners(validation, spec).select(
            *quote_identifiers(required_columns)
        )
        combined_df = training.rows.unionByName(
            holdout_df.withColumn("fold", lit(1)), allowMissingColumns=True
        )
        training = replace(
            training,
            rows=combined_df,
            row_count=training.row_count + holdout_df.count(),
        )
        request = request._replace(held_out=1)
    (fit,) = boost(training, [request], budget, metric)
    log.info(
        "Fitted to %d rows; %d lacked a soft label",
        fit.fit_rows,
        training.unlabelled_rows,
    )
    model = RankModel(fit.ensemble, spec.features, best_params=params.values())
    return FittedModel(model, fit, training.unlabelled_rows)


def with_auc(
    scored_df: DataFrame, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a column with the AUC of each row's group. The input is checkpointed to avoid scoring it twice."""
    scored_df = reliable_checkpoint(scored_df)
    auc_df = roc_auc(scored_df, group_cols).selectExpr(
        *quote_identifiers(group_cols),
        "positives + negatives AS group_rows",
        f"auc AS {quote_identifier(output_col)}",
    )
    return join_summary(scored_df, auc_df, group_cols).drop("group_rows")


def compare_targets(
    train_df: DataFrame,
    test_df: DataFrame,
    params: Hyperparameters = Hyperparameters(),
    budget: TrainingBudget = TrainingBudget(),
    spec: ColumnSpec = RACE_SPEC,
) -> DataFrame:
    """Train one model per ``target`` ('soft' and 'binary'), using the same rows and hyperparameters.

    Returns each test non-winner's ``pred_prob`` under both models, and each model's ``test_auc``.
    """
    label = column(spec.label)
    training = prepare_training(train_df, spec, params.trees)
    targets = {"soft": params.shape, "binary": None}
    requests = [
        FitRequest(target, params.trees, labelled_only=True)
        for target in targets.values()
    ]
    ensembles = {
        name: fit.ensemble
        for name, fit in zip(targets, boost(training, requests, budget))
    }
    scored_df = (
        non_winners(test_df, spec)
        .select("*", explode(raw_score_map(ensembles)).alias("target", "_raw"))
        .select(
            "target",
            *quote_identifiers(spec.key),
            label.alias("true_label"),
            sigmoid(col("_raw")).alias("pred_prob"),
        )
    )
    return with_auc(scored_df, "test_auc", ["target"])


def walk_forward(
    df: DataFrame,
    num_years: int = 3,
    params: Hyperparameters = Hyperparameters(),
    budget: TrainingBudget = TrainingBudget(),
    spec: ColumnSpec = RACE_SPEC,
) -> DataFrame:
    """Score the non-winners of each of the last ``num_years`` years with a model trained on all prior years.

    Labels and bins are recomputed for each ``test_year`` to prevent data leakage. Returns each row's
    ``pred_prob``, along with the ``fit_rows`` and ``year_auc`` of its year.
    """
    spark = df.sparkSession
    year_col = F.year(column(spec.time))
    dated_df = non_winners(df, spec).filter(year_col.isNotNull())
    test_years = sorted(
        row[0] for row in dated_df.select(year_col).distinct().collect()
    )[1:][-num_years:]

    def fit_on_prior_years(test_year: int) -> Fit:
        train_df = dated_df.filter(
            column(spec.time) < expr(f"make_date({test_year}, 1, 1)")
        )
        training = prepare_training(train_df, spec, params.trees)
        return fit_model(training, params, budget, stop_early=False).fit

    fits = dict(
        zip(
            test_years,
            run_concurrently(
                spark, [partial(fit_on_prior_years, year) for year in test_years]
            ),
        )
    )
    train_counts = create_map(
        *(lit(value) for year, fit in fits.items() for value in (year, fit.fit_rows))
    )
    scored_df = dated_df.filter(year_col.isin(test_years)).select(
        *quote_identifiers(spec.key),
        year_col.alias("test_year"),
        train_counts.cast("map<int, bigint>")[year_col].alias("fit_rows"),
        column(spec.label).alias("true_label"),
        sigmoid(
            raw_score_by(year_col, {year: fit.ensemble for year, fit in fits.items()})
        ).alias("pred_prob"),
    )
    return with_auc(scored_df, "year_auc", ["test_year"])
