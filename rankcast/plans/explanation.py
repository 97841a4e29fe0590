"""SHAP explanations of the saved models' predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import contributions
from rankcast.operators.cards import get_current_candidates
from rankcast.operators.importance import top_features
from rankcast.operators.labels import non_winners
from rankcast.operators.partitioning import ensure_parallelism
from rankcast.plans.inputs import (
    CURRENT_PACKAGE,
    WIDE_PACKAGE,
    load_saved_model,
    load_split_and_model,
)
from rankcast.sources.tables import read_table
from rankcast.spec import RACE_SPEC
from rankcast.trees.model import RankModel


def _load_shap_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RankModel]:
    split, model = load_split_and_model(spark, data_dir, CURRENT_PACKAGE)
    return ensure_parallelism(non_winners(split.train), RACE_SPEC.key), model


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each training row's raw score into per-feature SHAP values and a bias term."""
    train_df, model = _load_shap_inputs(spark, data_dir)
    shap_df = contributions.with_shap_values(train_df, model)
    return shap_df.select("row_id", *contributions.shap_columns(model), "raw_score")


def shap_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values and SHAP values in long format, one row per training row and feature."""
    return contributions.unpivot_shap_values(
        *_load_shap_inputs(spark, data_dir), keep=RACE_SPEC.key
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value over all training rows."""
    return contributions.compute_shap_importance(*_load_shap_inputs(spark, data_dir))


def shap_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feature pairs by interaction strength, to help choose a dependence plot's colour feature."""
    return contributions.interaction_importance(*_load_shap_inputs(spark, data_dir))


def approx_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wide model's mean absolute SHAP values to within 5%, sampling only as many rows as needed."""
    split, model = load_split_and_model(spark, data_dir, WIDE_PACKAGE)
    return contributions.estimate_importance(non_winners(split.train), model)


def shap_dependence(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample SHAP dependence plot points for the top three features, coloured by finishing position."""
    split, model = load_split_and_model(spark, data_dir, CURRENT_PACKAGE)
    points = contributions.dependence_sample(
        non_winners(split.train),
        model,
        top_features(model, 3),
        colour="finish_pos",
        seed=seed,
    )
    return points.select(
        "feature", "row_id", "number_value", "category_value", "shap", "colour_value"
    )


def shap_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SHAP values by feature and feature value over all training rows."""
    return contributions.dependence_curves(*_load_shap_inputs(spark, data_dir))


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by absolute SHAP value for each current race entry."""
    model = load_saved_model(spark, data_dir, CURRENT_PACKAGE)
    entries = get_current_candidates(
        ensure_parallelism(read_table(spark, data_dir, "race_cards"), ["entry_id"])
    )
    reasons = contributions.top_shap_features(entries, model)
    return reasons.select("entry_id", "place", "feature", "shap", "pred_prob")


def error_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean SHAP value by prediction outcome (TP, FP, TN, FN) on the holdout set."""
    split, model = load_split_and_model(spark, data_dir, CURRENT_PACKAGE)
    return contributions.mean_shap_by_outcome(
        ensure_parallelism(non_winners(split.test), RACE_SPEC.key), model
    )
