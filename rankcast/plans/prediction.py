"""Score historical runs, race cards and CSV exports with saved models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.columns import number
from rankcast.jobs import prediction as jobs
from rankcast.operators import cards, comparison, scoring
from rankcast.operators.features import category_counts
from rankcast.operators.labels import non_winners
from rankcast.plans.inputs import (
    CURRENT_PACKAGE,
    WIDE_PACKAGE,
    deploy_package,
    load_time_split,
    load_saved_model,
    load_split_and_model,
    load_training_rows,
)
from rankcast.sources.storage import new_output_folder
from rankcast.sources.tables import read_table, table_path
from rankcast.spec import CATEGORIES, DEFAULT_THRESHOLD
from rankcast.trees.ensemble import read_ensemble_batches


def batch_predict(
    spark: SparkSession, data_dir: str, package_dir: str | None = None
) -> DataFrame:
    """Score the race cards of previous non-winners with a model package (default: the current model)."""
    entries = read_table(spark, data_dir, "race_cards")
    scored = jobs.predict_table(entries, package_dir or deploy_package(spark, data_dir))
    return scored.select(
        "entry_id", "revision", "card_race_id", "finish_pos", "pred_prob", "pred_label"
    )


def predict_export_files(
    spark: SparkSession,
    data_dir: str,
    package_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the archived CSV exports, including those without a label or position, and write the predictions."""
    result = jobs.predict_exports(
        spark,
        table_path(data_dir, "run_exports"),
        package_dir or deploy_package(spark, data_dir),
        output_dir or new_output_folder(spark, "export-predictions"),
    )
    return result.predictions.select(
        "file_id", "line_no", "race_id", "finish_pos", "pred_prob", "pred_label"
    )


def annotate_exports(
    spark: SparkSession,
    data_dir: str,
    package_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append predictions to the archived exports, preserving all of their original columns."""
    package = package_dir or deploy_package(spark, data_dir)
    folder = output_dir or new_output_folder(spark, "annotated")
    return jobs.annotate_exports(
        spark, table_path(data_dir, "run_exports"), package, folder
    ).predictions


def score_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's holdout predictions at the default threshold, with the true labels."""
    split, model = load_split_and_model(spark, data_dir, CURRENT_PACKAGE)
    scored = scoring.score_labelled(
        split.test, replace(model, prob_threshold=DEFAULT_THRESHOLD)
    )
    margin = number("margin").alias("margin")
    return scored.select(
        "row_id",
        "race_id",
        "finish_pos",
        margin,
        "true_label",
        "pred_prob",
        "pred_label",
    )


def package_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved ensembles by AUC on the same holdout set."""
    batches = read_ensemble_batches(
        read_table(spark, data_dir, "tree_nodes"), "package_name"
    )
    return comparison.compare_ensembles(load_time_split(spark, data_dir).test, batches)


def staged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's holdout AUC after each boosting round to find the best tree count."""
    split, model = load_split_and_model(spark, data_dir, CURRENT_PACKAGE)
    return comparison.learning_curve(split.test, model.ensemble)


def race_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three previous non-winners in each upcoming race, ranked by the wide model."""
    picks = cards.select_top_entries(
        read_table(spark, data_dir, "race_cards"),
        load_saved_model(spark, data_dir, WIDE_PACKAGE),
    )
    return picks.select(
        "card_race_id", "place", "entry_id", "revision", "pred_prob", "candidates"
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find race card categories absent from the training data, which a model would treat as missing."""
    vocabulary = category_counts(load_training_rows(spark, data_dir), CATEGORIES)
    entries = non_winners(read_table(spark, data_dir, "race_cards"))
    return cards.find_unseen_categories(entries, vocabulary, CATEGORIES)
