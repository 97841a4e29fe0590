"""Prepare training data from historical runs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.columns import cast_features
from rankcast.functions.scores import SoftLabelParams
from rankcast.operators import features, folds, labels, splits
from rankcast.operators.sampling import sample_exactly
from rankcast.plans.inputs import load_time_split, load_training_rows
from rankcast.sources.tables import read_table
from rankcast.spec import CATEGORIES, CORE_FEATURES, NUMERIC_FEATURES, WIDE_FEATURES

ALPHA_GRID = (0.5, 1.0, 3.0, 8.0, 20.0)
GAMMA_GRID = (0.0, 0.3, 0.8, 1.5)
SAMPLE_ROWS = 5000
CANDIDATE_BINS = 63


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training input: its row count, and each expected column's role and missing values."""
    profile = features.profile_columns(read_table(spark, data_dir, "race_runs"))
    return profile.drop("present")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split runs chronologically into 70/30 train and test sets, and index the rows within each set."""
    indexed = splits.with_side_index(read_table(spark, data_dir, "race_runs"))
    return indexed.select("row_id", "race_date", "side", "side_index")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test date ranges, with row counts before and after dropping previous winners."""
    return splits.summarise_split(load_time_split(spark, data_dir))


def split_whole_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split chronologically, moving races that span the boundary to the training set to prevent leakage."""
    grouped_split = splits.prevent_group_leakage(load_time_split(spark, data_dir))
    return grouped_split.with_side.select("row_id", "race_id", "side", "moved")


def soft_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-winner's gap to the best non-winner in its race, and the resulting soft label."""
    labelled = labels.with_soft_label(read_table(spark, data_dir, "race_runs"))
    return labelled.select("row_id", "race_id", "finish_pos", "gap", "y_soft")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's non-winners with their features, soft labels and binary labels."""
    labelled = labels.with_soft_label(load_time_split(spark, data_dir).train)
    return labelled.select(
        "row_id", "race_id", *cast_features(CORE_FEATURES), "y_soft", "next_top3"
    )


def soft_label_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean soft label with the next-race top-three rate for each finishing position."""
    summary = labels.label_by_position(
        labels.with_soft_label(load_time_split(spark, data_dir).train)
    )
    return summary.withColumnRenamed("positive_rate", "top3_rate")


def label_shape_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of soft label parameters by AUC against the next-race outcome, without training."""
    param_grid = [
        SoftLabelParams(alpha, gamma)
        for alpha, gamma in product(ALPHA_GRID, GAMMA_GRID)
    ]
    return labels.evaluate_label_shapes(
        load_time_split(spark, data_dir).train, param_grid
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary for each categorical feature on the training rows."""
    return features.fit_vocabulary(load_training_rows(spark, data_dir), CATEGORIES)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode train and test non-winners as ordered feature vectors using the training vocabulary."""
    split = load_time_split(spark, data_dir)
    vocabulary = features.fit_vocabulary(labels.non_winners(split.train), CATEGORIES)
    encoded = features.with_feature_vectors(
        labels.non_winners(split.with_side), vocabulary, WIDE_FEATURES
    )
    return encoded.select("row_id", "side", "numbers", "codes")


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximately equal-frequency bin edges as split candidates for each numeric feature."""
    return features.quantile_edges(
        load_training_rows(spark, data_dir), NUMERIC_FEATURES, CANDIDATE_BINS
    )


def group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training race to a cross-validation fold, with row counts per race and per fold."""
    return folds.group_folds(load_training_rows(spark, data_dir)).withColumnRenamed(
        "group_rows", "race_rows"
    )


def row_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible uniform sample of non-winners for plots and inspection."""
    runs = labels.non_winners(read_table(spark, data_dir, "race_runs"))
    sample = sample_exactly(runs, SAMPLE_ROWS, seed=seed)
    return sample.select(
        "row_id", "race_id", "finish_pos", *cast_features(CORE_FEATURES)
    )
