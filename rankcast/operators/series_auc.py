"""Exact AUCs for multiple score series over the same rows, such as a model's scores after each tree.

Tasks pre-aggregate each batch of a series into distinct scores and their counts, per score range and class.
These partial counts are merged as arrays within each range, and only per-range totals are passed downstream.
Cut points come from a small pilot sample. They affect only how the work is partitioned, not the AUCs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankcast.functions.columns import to_expr_columns
from rankcast.operators.partitioning import default_parallelism

SCORE_COUNTS_SCHEMA = (
    "series bigint, range_no bigint, label bigint, score array<double>, n array<int>"
)
# Series of up to this many rows (at most 6 MB each) are merged whole. Longer ones are split into ranges of this size.
MERGED_ROWS = 500_000
RANGES_PER_TASK = 8
PILOT_ROWS_PER_RANGE = 32
MAX_PILOT_ROWS = 1 << 18

ScoreSeries = Iterable[tuple[int, np.ndarray]]
# Ascending upper bounds of the score ranges, keyed by series ID. A series with no entry has a single range.
CutPoints = Mapping[int, np.ndarray]


def compute_cut_points(
    sample_scores: Callable[[int], ScoreSeries], max_rows: int
) -> CutPoints:
    """Split long series into ranges of about ``MERGED_ROWS`` rows. Ties share a range but aggregate to one entry.

    Args:
        sample_scores: Given ``n``, returns (series ID, scores) pairs for a 1-in-``n`` sample of the rows.
        max_rows: Upper bound on the row count of any one series.
    """
    if max_rows <= MERGED_ROWS:
        return {}
    step = PILOT_ROWS_PER_RANGE
    sampling_interval = math.ceil(max(MERGED_ROWS / step, max_rows / MAX_PILOT_ROWS))
    return {
        series_id: np.unique(np.sort(scores)[step - 1 : -1 : step])
        for series_id, scores in sample_scores(sampling_interval)
    }


def count_scores(
    series: ScoreSeries, labels: np.ndarray, cut_points: CutPoints
) -> Iterable[pa.RecordBatch]:
    """Yield each series' score counts per range and label (0 or 1), omitting empty groups."""
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for series_id, scores in series if len(labels) else ():
        distinct_scores, counts = zip(
            *(
                np.unique(scores.take(indices), return_counts=True)
                for indices in class_indices
            )
        )
        upper_bounds = cut_points.get(series_id, ())
        sizes = np.diff(
            [
                [
                    0,
                    *class_scores.searchsorted(upper_bounds, "right"),
                    len(class_scores),
                ]
                for class_scores in distinct_scores
            ]
        )
        label, range_no = np.nonzero(sizes)
        offsets = np.append(0, sizes[label, range_no].cumsum())
        yield pa.record_batch(
            {
                "series": np.full(len(label), series_id),
                "range_no": range_no,
                "label": label,
                "score": pa.ListArray.from_arrays(
                    offsets, np.concatenate(distinct_scores)
                ),
                "n": pa.ListArray.from_arrays(
                    offsets, np.concatenate(counts, dtype=np.int32)
                ),
            }
        )


def explode_score_counts(counts_df: DataFrame) -> DataFrame:
    """Explode score counts into one ``series, true_label, score`` row per counted row."""
    entries_df = counts_df.selectExpr("series", "label", "inline(arrays_zip(score, n))")
    return entries_df.selectExpr(
        "series", "label AS true_label", "explode(array_repeat(score, n)) AS score"
    )


def series_auc(counts_df: DataFrame, cut_points: CutPoints) -> DataFrame:
    """Compute the :func:`rankcast.operators.roc.roc_auc` metrics for each non-empty ``series``.

    Args:
        cut_points: The cut points used to build ``counts_df``.
    """
    if cut_points:
        num_tasks = math.ceil(
            sum(len(upper_bounds) + 1 for upper_bounds in cut_points.values())
            / RANGES_PER_TASK
        )
        counts_df = counts_df.repartition(
            max(num_tasks, default_parallelism(counts_df)), "series", "range_no"
        )
    range_schema = "series bigint, range_no bigint, positives bigint, negatives bigint, score_sum double, wins double"
    metric_aggs = to_expr_columns(
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        "sum(score_sum) / sum(positives + negatives) AS mean_score",
        "try_divide(sum(wins + double(positives) * lower), double(sum(positives)) * sum(negatives)) AS auc",
    )
    return (
        counts_df.groupBy("series", "range_no")
        .applyInArrow(_range_totals, range_schema)
        .selectExpr(
            "*",
            "sum(negatives) OVER (PARTITION BY series ORDER BY range_no) - negatives AS lower",
        )
        .groupBy("series")
        .agg(*metric_aggs)
    )


def _range_totals(parts: pa.Table) -> pa.Table:
    """Merge a range's partial counts. ``wins`` counts pairs where the positive scores higher, with ties as 0.5."""

    def get_scores_and_counts(label: int) -> list[np.ndarray]:
        class_table = parts.filter(parts["label"].to_numpy() == label)
        return [
            class_table[name].combine_chunks().flatten().to_numpy()
            for name in ("score", "n")
        ]

    (neg_scores, neg_counts), (pos_scores, pos_counts) = get_scores_and_counts(
        0
    ), get_scores_and_counts(1)
    order = neg_scores.argsort()
    sorted_neg_scores = neg_scores[order]
    cum_neg_counts = np.append(0.0, neg_counts[order].cumsum())
    wins_per_positive = (
        cum_neg_counts[sorted_neg_scores.searchsorted(pos_scores, "left")]
        + cum_neg_counts[sorted_neg_scores.searchsorted(pos_scores, "right")]
    ) / 2
    return pa.table(
        {
            "series": parts["series"][:1],
            "range_no": parts["range_no"][:1],
            "positives": [int(pos_counts.sum())],
            "negatives": [int(neg_counts.sum())],
            "score_sum": [
                (neg_scores * neg_counts).sum() + (pos_scores * pos_counts).sum()
            ],
            "wins": [(wins_per_positive * pos_counts).sum()],
        }
    )
