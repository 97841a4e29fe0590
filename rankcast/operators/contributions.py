"""SHAP explanations: each feature's contribution to a row's score, relative to the model's bias.

Contributions are exact Shapley values, so their sum plus the bias equals the raw score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from rankcast.functions.columns import (
    quote_identifiers,
    column,
    to_expr_columns,
    cast_features,
    literal,
    number,
    require_columns,
    text,
)
from rankcast.functions.scores import confusion_outcome, to_probability
from rankcast.operators.batches import batch_column, map_batches
from rankcast.operators.ordering import top_n_per_group, with_index
from rankcast.operators.partitioning import ensure_parallelism
from rankcast.operators.sampling import sample_prefilter, sample_exactly, uniform_draw
from rankcast.operators.scoring import DOUBLE_ARRAY, to_list_array, used_feature_columns
from rankcast.sources.storage import reliable_checkpoint
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import RACE_SPEC
from rankcast.trees.model import RankModel
from rankcast.trees.routing import FeatureBatch
from rankcast.trees.shapley import (
    compute_shap_bounds,
    compute_shap_values,
    compute_shap_interactions,
)

DEPENDENCE_SAMPLE_SIZE = 5000
PILOT_ROWS = 16_000
SAMPLED_ROWS_PER_TASK = 1000

_SHAP_SCHEMA = StructType().add("raw_score", DoubleType()).add("shap", DOUBLE_ARRAY)
_MEAN_TEMPLATES = {
    "mean_shap": "{0}",
    "mean_abs_shap": "abs({0})",
    "mean_square_shap": "{0} * {0}",
}


def with_shap_values(rows: DataFrame, model: RankModel) -> DataFrame:
    """Add ``raw_score`` and ``shap``, an array of SHAP values in the model's feature order."""
    require_columns(rows, model.features.names)
    ensemble = model.ensemble
    names = model.features.names

    def explain_batch(batch: pa.RecordBatch) -> pa.Array:
        values = FeatureBatch(batch)
        arrays = [
            values.scores(ensemble.trees),
            to_list_array(compute_shap_values(ensemble.trees, values, names)),
        ]
        return pa.StructArray.from_arrays(arrays, _SHAP_SCHEMA.names)

    explanation_col = batch_column(
        "contributions",
        explain_batch,
        _SHAP_SCHEMA,
        used_feature_columns(model.ensemble),
    )
    explained_df = rows.drop(*_SHAP_SCHEMA.names).withColumn(
        "_explanation", explanation_col
    )
    return explained_df.selectExpr("* EXCEPT (_explanation)", "_explanation.*")


def shap_columns(model: RankModel) -> list[Column]:
    """Expand the array from :func:`with_shap_values` into ``shap_<feature>`` columns, followed by ``bias``."""
    shap_cols = [
        expr(f"shap[{i}]").alias(f"shap_{name}")
        for i, name in enumerate(model.features.names)
    ]
    return [*shap_cols, lit(model.ensemble.bias).alias("bias")]


def unpivot_shap_values(
    rows: DataFrame,
    model: RankModel,
    keep: Sequence[str] = (),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``shap`` and ``number_value`` or ``category_value``."""

    def build_feature_struct(name: str) -> Column:
        is_categorical = name in model.features.categorical
        values = (
            (lit(None), text(name)) if is_categorical else (number(name), lit(None))
        )
        shap = expr(f"shap[{model.features.names.index(name)}]")
        return struct(lit(name), *values, shap).cast(
            "struct<feature: string, number_value: double, category_value: string, shap: double>"
        )

    feature_structs = array(
        *map(build_feature_struct, features or model.features.names)
    )
    return with_shap_values(rows, model).select(
        *quote_identifiers(keep), inline(feature_structs)
    )


def _aggregate_shap(
    rows: DataFrame,
    model: RankModel,
    groups: Sequence[str],
    metrics: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with ``row_count``, the requested ``metrics`` per feature and any extra aggregates."""

    def feature_means_expr(index: int) -> str:
        # SHAP values are never null, so all means can share one count.
        exprs = [
            f"try_divide(sum({_MEAN_TEMPLATES[name].format(f'shap[{index}]')}), count(*)) AS {name}"
            for name in metrics
        ]
        return f"struct({', '.join(exprs)})"

    feature_structs = ", ".join(
        map(feature_means_expr, range(len(model.features.names)))
    )
    agg_exprs = to_expr_columns(
        "count(*) AS row_count", f"array({feature_structs}) AS means"
    )
    return (
        with_shap_values(rows, model)
        .groupBy(*quote_identifiers(groups))
        .agg(*agg_exprs, *extra_aggs)
    )


def summarise_shap(
    rows: DataFrame,
    model: RankModel,
    key: Sequence[str],
    row_count: int,
    size: int = DEPENDENCE_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Compute the inputs for both :func:`compute_shap_importance` and :func:`dependence_sample` in a single pass.

    Returns one row with the mean absolute SHAP values and ``candidates``, the keys and features of the rows eligible
    for sampling. There are slightly more than ``size`` candidates, however large the input. ``row_count`` must be exact.
    """
    row_struct = struct(
        *quote_identifiers(dict.fromkeys([*key, *model.features.names]))
    )
    flagged_df = rows.withColumn(
        "_candidate", when(sample_prefilter(size, row_count, key, seed), row_struct)
    )
    return _aggregate_shap(
        flagged_df,
        model,
        [],
        ["mean_abs_shap"],
        collect_list("_candidate").alias("candidates"),
    )


def mean_contributions(
    rows: DataFrame,
    model: RankModel,
    groups: Sequence[str] = (),
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute ``row_count`` and the mean signed, absolute and squared SHAP value per group and feature.

    Args:
        summary: Precomputed :func:`summarise_shap` output for the same rows, ungrouped. Provides only the absolute mean.
    """
    return (
        (
            _aggregate_shap(rows, model, groups, list(_MEAN_TEMPLATES))
            if summary is None
            else summary
        )
        .filter("row_count > 0")
        .selectExpr("*", "posexplode(means) AS (at, mean)")
        .withColumn("feature", lit(list(model.features.names))[col("at")])
        .select(*quote_identifiers(groups), "feature", "row_count", "mean.*")
    )


def _rank_by_mean_abs_shap(means_df: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(means_df, [], [desc("mean_abs_shap"), "feature"], top_n)


def compute_shap_importance(
    rows: DataFrame,
    model: RankModel,
    top_n: int | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Rank features by mean absolute SHAP value over all rows, optionally keeping only the ``top_n``.

    Args:
        summary: Precomputed :func:`summarise_shap` output for the same rows, if available.
    """
    ranked_df = _rank_by_mean_abs_shap(
        mean_contributions(rows, model, summary=summary),
        top_n or len(model.features.names),
    )
    return ranked_df.select(
        "feature", "mean_abs_shap", "place", lit(model.ensemble.bias).alias("bias")
    )


def interaction_importance(rows: DataFrame, model: RankModel) -> DataFrame:
    """Rank all feature pairs by mean absolute SHAP interaction value over all rows."""
    require_columns(rows, model.features.names)
    ensemble = model.ensemble
    names = sorted(model.features.names)
    pairs = list(combinations(names, 2))

    def sum_abs_interactions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if pairs:
            totals = np.abs(
                compute_shap_interactions(ensemble.trees, FeatureBatch(batch), names)
            ).sum(axis=0)
            yield pa.record_batch(
                [*zip(*pairs), [batch.num_rows] * len(pairs), totals],
                ["a", "b", "n", "total"],
            )

    features_df = rows.select(*cast_features(model.features))
    partial_sums_df = map_batches(
        features_df, sum_abs_interactions, "a string, b string, n bigint, total double"
    )
    means_df = partial_sums_df.groupBy(
        *to_expr_columns("a AS feature_a", "b AS feature_b")
    ).agg(
        *to_expr_columns(
            "sum(n) AS row_count", "sum(total) / sum(n) AS mean_abs_interaction"
        )
    )
    return top_n_per_group(
        means_df,
        [],
        [desc("mean_abs_interaction"), "feature_a", "feature_b"],
        len(pairs),
    )


def estimate_importance(
    rows: DataFrame,
    model: RankModel,
    key: Sequence[str] = RACE_SPEC.key,
    relative_error: float = 0.05,
    absolute_error: float = 1e-4,
    risk: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Approximate :func:`compute_shap_importance` from a uniform sample sized to meet the error tolerance.

    The sample grows until it covers the whole population, or until every feature is within tolerance according to the
    empirical Bernstein bound (Maurer and Pontil 2009). The bound uses the largest SHAP value the trees can produce,
    so it holds even if the sample misses a rare, large value. Its failure probability is at most ``risk``.
    SHAP values are computed at most once per row.
    """
    names = model.features.names
    draw = uniform_draw(key, seed)
    population_size = rows.count()
    shap_bounds = np.array(
        [*map(compute_shap_bounds(model.ensemble.trees).__getitem__, names)]
    )
    sample_size, abs_sums, square_sums = 0, np.zeros(len(names)), np.zeros(len(names))
    prev_fraction, required_size = 0.0, PILOT_ROWS
    while sample_size < min(required_size, population_size):
        fraction = 1.1 * max(required_size / population_size, prev_fraction)
        batch_stats = mean_contributions(
            ensure_parallelism(
                rows.filter((draw >= prev_fraction) & (draw < fraction)), key
            ),
            model,
        ).collect()
        # Each iteration spends half of the remaining failure probability budget.
        prev_fraction, risk = fraction, risk / 2
        for row in batch_stats:
            abs_sums[names.index(row.feature)] += row.row_count * row.mean_abs_shap
            square_sums[names.index(row.feature)] += (
                row.row_count * row.mean_square_shap
            )
        if batch_stats:
            sample_size += batch_stats[0].row_count
            means = abs_sums / sample_size
            log_term = math.log(4 * len(names) / risk)
            tolerance = (relative_error * means + absolute_error) / (1 + relative_error)
            # With n rows, the error is at most variance_term / sqrt(n - 1) + range_term / (n - 1).
            variance_term = np.sqrt(
                2 * log_term * (square_sums / sample_size - means**2).clip(0)
            )
            range_term = 7 * log_term * shap_bounds / 3
            required_size = 1 + math.ceil(
                np.max(
                    (
                        variance_term
                        + np.sqrt(variance_term**2 + 4 * tolerance * range_term)
                    )
                    / (2 * tolerance)
                )
                ** 2
            )
    estimates = [
        (name, total / sample_size, population_size)
        for name, total in zip(names, abs_sums)
        if sample_size
    ]
    schema = "feature string, mean_abs_shap double, population_rows bigint"
    ranked_df = _rank_by_mean_abs_shap(
        create_small_dataframe(rows.sparkSession, estimates, schema), len(names)
    )
    return ranked_df.select("feature", "mean_abs_shap", "place", "population_rows")


def dependence_sample(
    rows: DataFrame,
    model: RankModel,
    features: Sequence[str],
    key: Sequence[str] = RACE_SPEC.key,
    colour: str | None = None,
    size: int = DEPENDENCE_SAMPLE_SIZE,
    seed: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Sample points for dependence plots. SHAP values are computed only for the sampled rows.

    Args:
        colour: Any input column, returned as ``colour_value`` to show interactions.
        row_count: The exact input row count, if known. Avoids a counting pass and allows the
            ``candidates`` from :func:`summarise_shap` to be passed as ``rows``.
    """
    passthrough_cols = list(key)
    if colour:
        require_columns(rows, [colour])
        rows = rows.withColumn("colour_value", column(colour))
        passthrough_cols.append("colour_value")
    num_partitions = math.ceil(size / SAMPLED_ROWS_PER_TASK)
    sample_df = sample_exactly(rows, size, key, seed, row_count).repartition(
        num_partitions, *quote_identifiers(key)
    )
    return unpivot_shap_values(sample_df, model, passthrough_cols, features)


def dependence_curves(rows: DataFrame, model: RankModel) -> DataFrame:
    """Aggregate SHAP values over all rows by feature and distinct value.

    ``value_no`` is 0 for the missing value; other values are numbered from 1 in ascending order.
    """
    agg_exprs = to_expr_columns(
        "count(*) AS row_count",
        "avg(shap) AS mean_shap",
        "min(shap) AS min_shap",
        "max(shap) AS max_shap",
    )
    stats_df = reliable_checkpoint(
        unpivot_shap_values(rows, model)
        .groupBy("feature", "number_value", "category_value")
        .agg(*agg_exprs)
    ).selectExpr(
        "*",
        "number_value IS NULL AND category_value IS NULL AS _missing",
        "struct(number_value, category_value) AS _value",
    )
    return with_index(stats_df, ["feature", "_missing"], "_value", "_at").selectExpr(
        "feature",
        "IF(_missing, 0, _at + 1) AS value_no",
        "* EXCEPT (feature, _missing, _value, _at)",
    )


def _with_scores(rows: DataFrame, model: RankModel) -> DataFrame:
    return with_shap_values(rows, model).withColumn(
        "pred_prob", to_probability(col("raw_score"), model.link)
    )


def top_shap_features(rows: DataFrame, model: RankModel, top_n: int = 3) -> DataFrame:
    """Explode each row into its ``top_n`` features by absolute SHAP value.

    Adds ``pred_prob``, ``place`` (the rank), ``feature`` and ``shap``.
    """
    feature_structs = ", ".join(
        f"struct(-abs(shap[{i}]) AS size, {literal(name)} AS feature, shap[{i}] AS shap)"
        for i, name in enumerate(model.features.names)
    )
    return (
        _with_scores(rows, model)
        .selectExpr(
            "*",
            f"posexplode(slice(sort_array(array({feature_structs})), 1, {int(top_n)})) AS (_at, _reason)",
        )
        .selectExpr(
            "* EXCEPT (shap, _at, _reason)",
            "_at + 1 AS place",
            "_reason.feature",
            "_reason.shap",
        )
    )


def mean_shap_by_outcome(
    rows: DataFrame, model: RankModel, label: str = RACE_SPEC.label
) -> DataFrame:
    """Compute mean SHAP values per confusion outcome (TP, FP, TN, FN) to show which features drive errors."""
    labelled_df = rows.withColumn("true_label", column(label)).filter(
        "true_label IN (0, 1)"
    )
    outcomes_df = _with_scores(labelled_df, model).withColumn(
        "outcome", confusion_outcome(model.prob_threshold)
    )
    return mean_contributions(outcomes_df, model, ["outcome"]).drop("mean_square_shap")
