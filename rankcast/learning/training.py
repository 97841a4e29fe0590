"""Training set preparation, done once and reused across fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from rankcast.functions.columns import (
    quote_identifiers,
    column,
    number,
    require_columns,
)
from rankcast.learning.binning import FeatureBins, fit_bins
from rankcast.learning.params import TreeParams
from rankcast.operators.labels import non_winners, with_gap
from rankcast.session import run_concurrently
from rankcast.sources.storage import reliable_checkpoint
from rankcast.spec import RACE_SPEC, ColumnSpec


@dataclass(frozen=True)
class TrainingSet:
    """Data and feature bins shared by all fits on the same training split.

    Attributes:
        source: Non-winner rows for which a soft label can be computed.
        rows: ``source`` with the ``gap`` column, which requires a join.
        limits: The finest binning that a fit may request.
        unlabelled_rows: Number of non-winners dropped because their group or margin is missing.
    """

    source: DataFrame
    rows: DataFrame
    spec: ColumnSpec
    bins: FeatureBins
    limits: TreeParams
    row_count: int
    unlabelled_rows: int


def prepare_training(
    df: DataFrame, spec: ColumnSpec = RACE_SPEC, limits: TreeParams = TreeParams()
) -> TrainingSet:
    """Prepare labels and feature bins for the training split, reading the input only once.

    Fits must use at most ``limits.max_bin`` and at least ``limits.min_category_rows``.
    """
    required_cols = dict.fromkeys(
        [
            *spec.key,
            spec.group,
            spec.position,
            spec.margin,
            spec.label,
            *spec.features.names,
        ]
    )
    require_columns(df, required_cols)
    non_winners_df = reliable_checkpoint(
        non_winners(df, spec).select(*quote_identifiers(required_cols))
    )
    has_label = column(spec.group).isNotNull() & number(spec.margin).isNotNull()
    source_df = non_winners_df.filter(has_label)
    counts_df = non_winners_df.agg(count_if(has_label), count_if(~has_label))
    jobs = [
        lambda: fit_bins(
            source_df, spec.features, limits.max_bin, limits.min_category_rows
        ),
        counts_df.first,
    ]
    bins, (row_count, unlabelled_count) = run_concurrently(df.sparkSession, jobs)
    if not row_count:
        raise ValueError("No training row has a soft label")
    return TrainingSet(
        source_df,
        with_gap(source_df, spec),
        spec,
        bins,
        limits,
        row_count,
        unlabelled_count,
    )
