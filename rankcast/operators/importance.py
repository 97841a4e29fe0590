"""Gain and split feature importance, computed from a model's node table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from rankcast.functions.columns import quote_identifiers, to_expr_columns
from rankcast.operators.ordering import top_n_per_group
from rankcast.sources.tables import create_small_dataframe
from rankcast.trees.ensemble import node_table
from rankcast.trees.model import RankModel

REPORT_TOP_N = 30
COMPARISON_TOP_N = 20


def rank_features(
    nodes_df: DataFrame, features_df: DataFrame, top_n: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return each model's ``top_n`` features per ``importance_type``: 'gain' (total gain) and 'split' (split count).

    Args:
        features_df: One row per model and ``feature``. Features not used in any split have importance 0.
        groups: The columns that identify a model in both DataFrames.
    """
    keys = quote_identifiers([*groups, "feature"])
    totals_df = (
        nodes_df.filter("node_kind <> 'leaf'")
        .groupBy(*keys)
        .agg(*to_expr_columns("sum(gain) AS gain", "double(count(*)) AS splits"))
    )
    importance_df = features_df.join(
        totals_df, [*groups, "feature"], "left"
    ).selectExpr(
        *keys,
        "stack(2, 'gain', nvl(gain, 0D), 'split', nvl(splits, 0D)) AS (importance_type, importance)",
    )
    ranked_df = top_n_per_group(
        importance_df,
        [*groups, "importance_type"],
        [desc("importance"), "feature"],
        top_n,
    )
    return ranked_df.select(
        *quote_identifiers(groups), "importance_type", "feature", "importance", "place"
    )


def filter_gain_importance(importance_df: DataFrame) -> DataFrame:
    return importance_df.filter("importance_type = 'gain'").drop("importance_type")


def model_importance(
    spark: SparkSession, model: RankModel, top_n: int = REPORT_TOP_N
) -> DataFrame:
    """Run :func:`rank_features` for a single loaded model."""
    features_df = create_small_dataframe(
        spark, [(name,) for name in model.features.names], "feature string"
    )
    return rank_features(node_table(spark, model.ensemble), features_df, top_n)


def top_features(model: RankModel, top_n: int) -> list[str]:
    """Return the names of the ``top_n`` features by total gain, breaking ties by ascending name."""
    gains = dict.fromkeys(model.features.names, 0.0)
    for tree in model.ensemble.trees:
        for node in tree:
            if node.split:
                gains[node.split.feature] += node.gain
    return sorted(gains, key=lambda name: (-gains[name], name))[:top_n]
