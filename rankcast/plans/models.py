"""Model registry queries: package export, validation and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators.importance import (
    COMPARISON_TOP_N,
    REPORT_TOP_N,
    filter_gain_importance,
    rank_features,
)
from rankcast.operators.joins import materialise_summary
from rankcast.plans.inputs import read_registry
from rankcast.sources import packages
from rankcast.sources.reports import write_importance
from rankcast.sources.storage import new_output_folder
from rankcast.sources.tables import table_path

PACKAGE_KEYS = ("package_name",)


def package_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every valid model to a package directory and return a summary of the reloaded packages."""
    export_dir = output_dir or new_output_folder(spark, "packages")
    package_names = packages.export_packages(
        *read_registry(spark, data_dir), export_dir
    )
    return packages.describe_packages(spark, export_dir, package_names)


def package_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each package can score the race cards, reporting the reason for any failure."""
    card_columns = spark.read.parquet(table_path(data_dir, "race_cards")).columns
    return packages.check_packages(*read_registry(spark, data_dir), card_columns)


def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each package's top features by total gain and write them as a CSV report."""
    manifests, nodes = read_registry(spark, data_dir)
    ranking = rank_features(
        nodes, packages.explode_manifest_features(manifests), REPORT_TOP_N, PACKAGE_KEYS
    )
    gain_importance = materialise_summary(filter_gain_importance(ranking))
    write_importance(
        gain_importance,
        output_dir or new_output_folder(spark, "importance"),
        PACKAGE_KEYS,
    )
    return gain_importance


def importance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's top features by total gain and by split count."""
    manifests, nodes = read_registry(spark, data_dir)
    return rank_features(
        nodes,
        packages.explode_manifest_features(manifests),
        COMPARISON_TOP_N,
        PACKAGE_KEYS,
    )
