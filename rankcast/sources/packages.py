"""Model packages: a folder with ``manifest.json``, the ``trees`` table and perhaps a ``vocabulary``.

A registry holds the same things as two tables: manifests (``package_name``, ``manifest``) and nodes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, expr, lit

from rankcast.functions.columns import to_expr_columns
from rankcast.session import run_concurrently
from rankcast.sources.storage import partition_folder, read_text, write_text
from rankcast.sources.tables import NODE_SCHEMA, create_small_dataframe, write_table
from rankcast.spec import DEFAULT_THRESHOLD, Features
from rankcast.trees.ensemble import Ensemble, node_table, read_ensemble
from rankcast.trees.model import RankModel

FORMAT_VERSION = 2
MAX_EXPORTED_PACKAGES = 10_000
NODES_PER_FILE = 250_000
MANIFEST_FILE = "manifest.json"
TREES_DIR = "trees"
VOCABULARY_DIR = "vocabulary"

_MANIFEST_SCHEMA = (
    "feature_names array<string>, cat_cols array<string>, num_cols array<string>, "
    "feature_dtype map<string, string>, prob_threshold double, num_features int, num_trees bigint, "
    "saved_at string"
)


def save_package(
    spark: SparkSession,
    model: RankModel,
    folder: str,
    vocabulary: DataFrame | None = None,
) -> None:
    """Save a model, overwriting any existing package in the folder."""
    settings = {
        "prob_threshold": model.prob_threshold,
        "link": model.link,
        "best_params": model.best_params,
    }
    base_manifest = {
        "feature_names": model.features.names,
        "cat_cols": model.features.categorical,
        **settings,
    }
    _write_package(
        node_table(spark, model.ensemble),
        model.ensemble,
        base_manifest,
        folder,
        vocabulary,
    )


def _write_package(
    nodes: DataFrame,
    ensemble: Ensemble,
    base_manifest: dict,
    folder: str,
    vocabulary: DataFrame | None = None,
) -> None:
    """Write the tables first, then a manifest regenerated from ``base_manifest``."""
    features = _features(base_manifest)
    manifest = {
        "feature_names": features.names,
        "cat_cols": features.categorical,
        "num_cols": features.numeric,
        "feature_dtype": {name: features.kind(name) for name in features.names},
        "num_features": len(features.names),
        "num_trees": len(ensemble.trees),
        "trees_sha256": _ensemble_digest(ensemble),
        **_settings_from_manifest(base_manifest),
        "saved_at": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "has_vocabulary": vocabulary is not None,
        "format_version": FORMAT_VERSION,
    }
    write_table(
        nodes.coalesce(1 + sum(map(len, ensemble.trees)) // NODES_PER_FILE),
        folder,
        TREES_DIR,
    )
    if vocabulary is not None:
        write_table(vocabulary, folder, VOCABULARY_DIR)
    write_text(
        nodes.sparkSession,
        f"{folder}/{MANIFEST_FILE}",
        json.dumps(manifest, ensure_ascii=False, indent=2),
    )


def load_package(spark: SparkSession, folder: str) -> RankModel:
    """Load a saved model. The only required manifest key is ``feature_names``.

    The trees are written first and the manifest last, so an interrupted overwrite fails checksum validation.
    """
    manifest = json.loads(read_text(spark, f"{folder}/{MANIFEST_FILE}"))
    ensemble = read_ensemble(
        spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/{TREES_DIR}")
    )
    model = _build_model(manifest, ensemble)
    if manifest.get("num_trees", len(ensemble.trees)) != len(ensemble.trees):
        raise ValueError(
            f"The manifest promises {manifest['num_trees']} trees, not {len(ensemble.trees)}"
        )
    if "trees_sha256" in manifest and manifest["trees_sha256"] != _ensemble_digest(
        ensemble
    ):
        raise ValueError(
            f"The trees in {folder} are not those of its manifest; save the package again"
        )
    return model


def _ensemble_digest(ensemble: Ensemble) -> str:
    digest = hashlib.sha256()
    for tree in ensemble.trees:
        nodes = [
            (
                (
                    int(cover),
                    split.feature,
                    float(split.threshold),
                    split.categories,
                    bool(split.default_left),
                    left,
                    right,
                )
                if split
                else (int(cover), float(value))
            )
            for cover, value, split, left, right, _ in tree
        ]
        digest.update(json.dumps(nodes).encode())
    return digest.hexdigest()


def load_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the category vocabulary that a saved model was trained on."""
    if not _has_vocabulary(spark, folder):
        raise ValueError(f"The package in {folder} was saved without a vocabulary")
    return spark.read.parquet(f"{folder}/{VOCABULARY_DIR}")


def copy_package(spark: SparkSession, source_folder: str, target_folder: str) -> None:
    """Validate a package and save it to another folder."""
    vocabulary = (
        load_vocabulary(spark, source_folder)
        if _has_vocabulary(spark, source_folder)
        else None
    )
    save_package(spark, load_package(spark, source_folder), target_folder, vocabulary)


def _has_vocabulary(spark: SparkSession, folder: str) -> bool:
    return json.loads(read_text(spark, f"{folder}/{MANIFEST_FILE}")).get(
        "has_vocabulary", False
    )


def _features(manifest: dict) -> Features:
    if "feature_names" not in manifest:
        raise ValueError("The manifest lacks feature_names")
    return Features(
        tuple(manifest["feature_names"]), tuple(manifest.get("cat_cols", ()))
    )


def _settings_from_manifest(manifest: dict) -> dict:
    defaults = {
        "prob_threshold": DEFAULT_THRESHOLD,
        "link": RankModel.link,
        "best_params": {},
    }
    return {key: manifest.get(key, default) for key, default in defaults.items()}


def _build_model(manifest: dict, ensemble: Ensemble) -> RankModel:
    features = _features(manifest)
    if not ensemble.trees:
        raise ValueError("The package has no trees")
    return RankModel(ensemble, features, **_settings_from_manifest(manifest))


def load_registered_model(
    manifests: DataFrame, nodes: DataFrame, name: str
) -> RankModel:
    """Load one model from a registry."""
    package_filter = col("package_name") == name
    entry = manifests.filter(package_filter).first()
    if entry is None:
        raise KeyError(f"No package is named {name!r}")
    return _build_model(
        json.loads(entry.manifest), read_ensemble(nodes.filter(package_filter))
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each JSON ``manifest`` into columns and apply defaults. They are null unless ``is_object`` is true."""
    # Spark's JSON functions stop after the first value. Wrapping it in an array makes trailing text an error too.
    json_array_expr = "concat('[', manifest, ']')"
    is_object = rf"""manifest RLIKE r'(?s)\A\s*\{{.*\}}\s*\z'
        AND try_parse_json({json_array_expr}) IS NOT NULL AND json_array_length({json_array_expr}) <=> 1"""
    return (
        manifests.selectExpr("*", f"{is_object} AS is_object")
        .selectExpr(
            "*",
            f"from_json(IF(is_object, manifest, NULL), '{_MANIFEST_SCHEMA}') AS parsed",
        )
        .selectExpr("* EXCEPT (parsed)", "parsed.*")
        .selectExpr(
            "* EXCEPT (cat_cols, prob_threshold)",
            "IF(feature_names IS NULL, NULL, nvl(cat_cols, array())) AS cat_cols",
            f"IF(feature_names IS NULL, NULL, nvl(prob_threshold, {DEFAULT_THRESHOLD}D)) AS prob_threshold",
        )
    )


def explode_manifest_features(manifests: DataFrame) -> DataFrame:
    """Return one row per package and ``feature`` in its manifest, skipping unparseable manifests."""
    return parse_manifests(manifests).selectExpr(
        "package_name", "explode(feature_names) AS feature"
    )


def _tree_counts(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("package_name").agg(
        expr("int(count(DISTINCT tree_no)) AS trees")
    )


def check_packages(
    manifests: DataFrame, nodes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Validate each package: ``status`` is 'ok' if it can score these columns, otherwise the first failed check."""
    unknown_features = array_except(
        "feature_names", lit(list(columns)).cast("array<string>")
    )
    return (
        parse_manifests(manifests)
        .withColumn("unknown", unknown_features)
        .join(_tree_counts(nodes), "package_name", "left")
        .selectExpr(
            "package_name",
            """CASE WHEN NOT is_object THEN 'bad_json'
                    WHEN feature_names IS NULL THEN 'no_feature_names'
                    WHEN trees IS NULL THEN 'no_trees'
                    WHEN size(unknown) > 0 THEN 'unknown_feature'
                    WHEN num_trees <> trees THEN 'tree_count_differs'
                    ELSE 'ok' END AS status""",
            "nvl(trees, 0) AS trees",
            "array_size(feature_names) AS features",
            "array_size(cat_cols) AS category_features",
            "prob_threshold",
        )
    )


def export_packages(manifests: DataFrame, nodes: DataFrame, folder: str) -> list[str]:
    """Export every registered model that has features and trees to ``<folder>/package_name=<name>``.

    Manifests are regenerated, so a stale tree count is corrected. Returns the exported package names.
    """
    exportable = (
        parse_manifests(manifests)
        .filter("feature_names IS NOT NULL")
        .join(_tree_counts(nodes), "package_name")
    )
    entries = (
        exportable.select("package_name", "manifest")
        .limit(MAX_EXPORTED_PACKAGES + 1)
        .collect()
    )
    if len(entries) > MAX_EXPORTED_PACKAGES:
        raise ValueError(f"Export at most {MAX_EXPORTED_PACKAGES:,} packages at a time")

    def export_package(name: str, manifest: str) -> str:
        package_nodes = nodes.filter(col("package_name") == name).drop("package_name")
        _write_package(
            package_nodes,
            read_ensemble(package_nodes),
            json.loads(manifest),
            partition_folder(folder, "package_name", name),
        )
        return name

    return run_concurrently(
        nodes.sparkSession, [partial(export_package, *entry) for entry in entries]
    )


def describe_packages(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Summarize each exported package: its manifest fields, ``node_count`` and a checksum of its leaf values."""
    package_paths = {
        name: partition_folder(folder, "package_name", name) for name in names
    }
    manifest_rows = [
        (name, read_text(spark, f"{path}/{MANIFEST_FILE}"))
        for name, path in package_paths.items()
    ]
    manifests = parse_manifests(
        create_small_dataframe(
            spark, manifest_rows, "package_name string, manifest string"
        )
    )
    nodes = create_small_dataframe(spark, [], f"{NODE_SCHEMA}, package_name string")
    for name, path in package_paths.items():
        trees = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/{TREES_DIR}")
        nodes = nodes.union(trees.withColumn("package_name", lit(name)))
    agg_exprs = to_expr_columns(
        "count(*) AS node_count", "sum(abs(leaf_value)) AS leaf_abs_sum"
    )
    return manifests.join(
        nodes.groupBy("package_name").agg(*agg_exprs), "package_name"
    ).selectExpr(
        "package_name",
        "feature_names",
        "cat_cols",
        "num_cols",
        "transform(feature_names, name -> feature_dtype[name]) AS feature_dtypes",
        "prob_threshold",
        "num_features",
        "int(num_trees) AS num_trees",
        "node_count",
        "leaf_abs_sum",
        "saved_at",
    )
