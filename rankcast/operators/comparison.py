"""Evaluation of multiple ensembles, or the boosting rounds of one ensemble, on the same labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankcast.functions.columns import column, cast_features, require_columns
from rankcast.operators.batches import map_batches
from rankcast.operators.labels import non_winners
from rankcast.operators.partitioning import ensure_parallelism
from rankcast.operators.series_auc import (
    SCORE_COUNTS_SCHEMA,
    ScoreSeries,
    compute_cut_points,
    series_auc,
    count_scores,
)
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import RACE_SPEC, ColumnSpec, Features
from rankcast.trees.ensemble import Ensemble, used_features
from rankcast.trees.routing import FeatureBatch, staged_scores


def _compute_auc_by_series(
    df: DataFrame,
    spec: ColumnSpec,
    features: Features,
    score_fn: Callable[[FeatureBatch], Iterable[np.ndarray]],
) -> DataFrame:
    """Compute the AUC on the labelled non-winners for each score series from ``score_fn``, numbered from 0."""
    require_columns(df, [spec.label, *features.names])
    label = column(spec.label)
    labelled = non_winners(df, spec).filter(label.isin(0, 1))
    inputs = [*cast_features(features), label.cast("int").alias("_label")]

    def sample_scores(downsample_factor: int) -> ScoreSeries:
        for batch in (
            labelled.select(inputs)
            .sample(1 / downsample_factor, seed=0)
            .toArrow()
            .combine_chunks()
            .to_batches()
        ):
            yield from enumerate(score_fn(FeatureBatch(batch)))

    cut_points = compute_cut_points(sample_scores, labelled.count())

    def count_batch_scores(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        return count_scores(
            enumerate(score_fn(FeatureBatch(batch))),
            batch["_label"].to_numpy(),
            cut_points,
        )

    return series_auc(
        map_batches(
            ensure_parallelism(labelled, spec.key).select(inputs),
            count_batch_scores,
            SCORE_COUNTS_SCHEMA,
        ),
        cut_points,
    )


def compare_ensembles(
    df: DataFrame,
    ensemble_groups: Iterable[Mapping[str, Ensemble]],
    spec: ColumnSpec = RACE_SPEC,
) -> DataFrame:
    """Return one row per ensemble, with its ``auc`` on the labelled non-winners and its AUC rank as ``place``.

    Each group of ensembles is scored in a shared pass over the data, and only one group is in memory at a time.
    """

    def evaluate_group(ensembles: Mapping[str, Ensemble]) -> Iterable[tuple]:
        def predict_probabilities(batch: FeatureBatch) -> Iterable[np.ndarray]:
            return (
                1 / (1 + np.exp(-batch.scores(ensemble.trees)))
                for ensemble in ensembles.values()
            )

        results = _compute_auc_by_series(
            df, spec, used_features(*ensembles.values()), predict_probabilities
        ).collect()
        metrics = {
            row.series: (row.positives + row.negatives, row.mean_score, row.auc)
            for row in results
        }
        for series, (name, ensemble) in enumerate(ensembles.items()):
            yield name, len(ensemble.trees), *metrics.get(series, (0, None, None))

    schema = (
        "package_name string, trees int, row_count bigint, mean_prob double, auc double"
    )
    summary = create_small_dataframe(
        df.sparkSession,
        [record for group in ensemble_groups for record in evaluate_group(group)],
        schema,
    )
    return summary.selectExpr(
        "*", "row_number() OVER (ORDER BY auc DESC NULLS LAST, package_name) AS place"
    )


def learning_curve(
    df: DataFrame, ensemble: Ensemble, spec: ColumnSpec = RACE_SPEC
) -> DataFrame:
    """Compute the ``auc`` on the labelled non-winners after each boosting round and flag the best round."""

    def score_rounds(batch: FeatureBatch) -> Iterable[np.ndarray]:
        return staged_scores(ensemble.trees, batch.goes_left, np.zeros(batch.size))

    return (
        create_small_dataframe(
            df.sparkSession, zip(range(len(ensemble.trees))), "series bigint"
        )
        .join(
            _compute_auc_by_series(df, spec, used_features(ensemble), score_rounds),
            "series",
            "left",
        )
        .selectExpr(
            "int(series + 1) AS round_no",
            "auc",
            "max(auc) OVER (ORDER BY series) AS best_so_far",
            "auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, series) = 1 AS is_best",
        )
    )
