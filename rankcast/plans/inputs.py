"""Input loaders shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators.labels import non_winners
from rankcast.operators.splits import TimeSplit, split_by_time
from rankcast.session import run_concurrently
from rankcast.sources.packages import load_registered_model, save_package
from rankcast.sources.storage import new_temp_folder
from rankcast.sources.tables import read_table
from rankcast.trees.model import RankModel

# Registered production packages: "current" uses the eight core features, "wide" includes every categorical one.
CURRENT_PACKAGE = "current"
WIDE_PACKAGE = "wide"


def load_time_split(spark: SparkSession, data_dir: str) -> TimeSplit:
    return split_by_time(read_table(spark, data_dir, "race_runs"))


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-winners from the training split."""
    return non_winners(load_time_split(spark, data_dir).train)


def read_registry(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the package manifests and tree nodes from the model registry."""
    return read_table(spark, data_dir, "model_packages"), read_table(
        spark, data_dir, "tree_nodes"
    )


def load_saved_model(
    spark: SparkSession, data_dir: str, package_name: str
) -> RankModel:
    return load_registered_model(*read_registry(spark, data_dir), package_name)


def deploy_package(
    spark: SparkSession, data_dir: str, package_name: str = CURRENT_PACKAGE
) -> str:
    """Save a registered model to a temporary package directory and return its path."""
    package_dir = new_temp_folder(spark, "package")
    save_package(spark, load_saved_model(spark, data_dir, package_name), package_dir)
    return package_dir


def load_split_and_model(
    spark: SparkSession, data_dir: str, package_name: str
) -> tuple[TimeSplit, RankModel]:
    loaders = [
        lambda: load_time_split(spark, data_dir),
        lambda: load_saved_model(spark, data_dir, package_name),
    ]
    return tuple(run_concurrently(spark, loaders))
