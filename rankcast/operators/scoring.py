"""Shuffle-free model scoring for batch and streaming DataFrames.

Only the features used by the trees are sent to Python, in Arrow batches; all other columns stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays
from pyspark.sql.types import ArrayType, DoubleType

from rankcast.functions.columns import column, cast_features, require_columns
from rankcast.functions.scores import apply_threshold, to_probability
from rankcast.operators.batches import batch_column
from rankcast.operators.labels import non_winners
from rankcast.spec import RACE_SPEC, ColumnSpec
from rankcast.trees.ensemble import Ensemble, used_features
from rankcast.trees.model import RankModel
from rankcast.trees.routing import FeatureBatch

DOUBLE_ARRAY = ArrayType(DoubleType())


def used_feature_columns(*ensembles: Ensemble) -> dict[str, Column]:
    """Return the feature columns used by the ensembles, keyed by name."""
    features = used_features(*ensembles)
    return dict(zip(features.names, cast_features(features)))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())


def raw_score(ensemble: Ensemble) -> Column:
    """Return the sum of the trees' outputs, which is never null."""

    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(FeatureBatch(batch).scores(ensemble.trees))

    return batch_column(
        "raw_score", score_batch, DoubleType(), used_feature_columns(ensemble)
    )


def raw_score_by(ensemble_id_col: Column, ensembles: Mapping[int, Ensemble]) -> Column:
    """Return the raw score from the ensemble selected by ``ensemble_id_col`` (e.g. the fold); null if none matches."""

    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        ensemble_ids = batch["_choice"].to_numpy(zero_copy_only=False)
        scores = np.full(batch.num_rows, np.nan)
        for ensemble_id, ensemble in ensembles.items():
            mask = ensemble_ids == ensemble_id
            scores[mask] = FeatureBatch(batch.filter(mask)).scores(ensemble.trees)
        return pa.array(scores, from_pandas=True)

    input_cols = {
        "_choice": ensemble_id_col,
        **used_feature_columns(*ensembles.values()),
    }
    return batch_column("raw_score_by", score_batch, DoubleType(), input_cols)


def raw_score_map(ensembles: Mapping[str, Ensemble]) -> Column:
    """Return a map column from each ensemble's name to its raw score for the row."""

    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        feature_batch = FeatureBatch(batch)
        scores = [
            feature_batch.scores(ensemble.trees) for ensemble in ensembles.values()
        ]
        return to_list_array(np.reshape(scores, (len(ensembles), feature_batch.size)).T)

    scores = batch_column(
        "raw_scores",
        score_batch,
        DOUBLE_ARRAY,
        used_feature_columns(*ensembles.values()),
    )
    return map_from_arrays(lit(list(ensembles)), scores)


def with_predictions(df: DataFrame, model: RankModel) -> DataFrame:
    """Add ``pred_prob`` and ``pred_label`` to every row. Raises if any of the model's features is missing."""
    require_columns(df, model.features.names)
    scored_df = df.withColumn(
        "pred_prob", to_probability(raw_score(model.ensemble), model.link)
    )
    return scored_df.withColumn(
        "pred_label", apply_threshold(col("pred_prob"), model.prob_threshold)
    )


def predict(
    df: DataFrame,
    model: RankModel,
    spec: ColumnSpec = RACE_SPEC,
    keep_winners: bool = False,
) -> DataFrame:
    """Score new rows. As in training, previous winners are excluded by default if there is a position column."""
    if spec.position in df.columns and not keep_winners:
        df = non_winners(df, spec)
    return with_predictions(df, model)


def score_labelled(
    df: DataFrame, model: RankModel, spec: ColumnSpec = RACE_SPEC
) -> DataFrame:
    """Score non-winners and add their actual label as ``true_label``."""
    require_columns(df, [spec.label])
    return with_predictions(non_winners(df, spec), model).withColumn(
        "true_label", column(spec.label)
    )
