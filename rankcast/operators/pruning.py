"""Replay median pruning over the logs of past hyperparameter searches.

A trial is pruned once its best AUC so far is below the median, at that round, of its *peers*: the
completed trials that ran before it in the same study. To avoid joining trials to their peers, each study
is partitioned into tiles (blocks of trials by rounds), and each tile computes a running median over its trials.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rankcast.functions.columns import to_expr_columns
from rankcast.learning.params import STARTUP_TRIALS
from rankcast.operators.ordering import running_totals

TRIALS_PER_TILE = 50_000
ROUNDS_PER_TILE = 128

_TILE_KEYS = ("study_id", "trial_band", "round_band")


def replay_median_rule(
    trials: DataFrame, curves: DataFrame, startup_trials: int = STARTUP_TRIALS
) -> DataFrame:
    """Return the number of ``peers`` and the pruning round for each trial with a first-fold curve.

    ``prune_round``, and the ``best_auc`` and ``peer_median`` compared at that round, are null for unpruned
    trials. Trials with fewer than ``startup_trials`` peers are never pruned.
    """
    banded_df = trials.selectExpr(
        "trial_id",
        "study_id",
        "trial_no",
        "trial_state = 'complete' AS complete",
        "bigint(complete) AS weight",
        f"floor(trial_no / {TRIALS_PER_TILE}) AS trial_band",
    )
    chunks_df = _chunk_curves(banded_df, curves)
    if not banded_df.where("trial_band <> 0").isEmpty():
        chunks_df = chunks_df.unionByName(
            _summarise_prior_peers(banded_df, chunks_df), allowMissingColumns=True
        )
    output_schema = "trial_id bigint, study_id bigint, peers int, prune_round int, best_auc double, peer_median double"
    first_prune_expr = "min(IF(best_auc < peer_median, struct(prune_round, best_auc, peer_median), NULL))"
    return (
        chunks_df.groupBy(*_TILE_KEYS)
        .applyInPandas(_compare_with_median, output_schema)
        .groupBy("trial_id", "study_id")
        .agg(
            *to_expr_columns(
                f"IF(max(peers) >= {int(startup_trials)}, {first_prune_expr}, NULL) AS pruned",
                "max(peers) AS peers",
            )
        )
        .select("trial_id", "study_id", "peers", "pruned.*")
    )


def _chunk_curves(trials: DataFrame, curves: DataFrame) -> DataFrame:
    """Split curves into one row per trial and ``round_band``, with its ``aucs`` and the best earlier AUC."""
    first_fold_df = (
        curves.where("fold = 0 AND size(aucs) > 0")
        .select("trial_id", "aucs")
        .dropDuplicates(["trial_id"])
    )
    chunk_starts = f"sequence(1, size(aucs), {ROUNDS_PER_TILE})"
    return (
        trials.join(first_fold_df, "trial_id")
        .selectExpr(
            "* EXCEPT (aucs)",
            f"transform({chunk_starts}, start -> slice(aucs, start, {ROUNDS_PER_TILE})) AS pieces",
            "transform(pieces, piece -> array_max(piece)) AS peaks",
        )
        .selectExpr(
            "* EXCEPT (pieces)", "posexplode_outer(pieces) AS (round_band, aucs)"
        )
        .selectExpr(
            "* EXCEPT (peaks)", "array_max(slice(peaks, 1, round_band)) AS best_before"
        )
    )


def _summarise_prior_peers(trials: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Build synthetic rows that summarise the peers preceding each later tile of a long study.

    A tile's own trials can shift the median by only a bounded number of ranks, so each round keeps the middle
    values and trims equally many from both ends. One row per tile holds the total peer count in ``weight``.
    """
    band_counts_df = trials.groupBy("study_id", col("trial_band").alias("later")).agg(
        expr("sum(weight) AS own")
    )
    peer_aucs_df = (
        chunks_df.where("complete")
        .join(band_counts_df, "study_id")
        .where("trial_band < later")
        .selectExpr("*", "posexplode(aucs) AS (at, auc)")
        .selectExpr(
            "study_id",
            "later AS trial_band",
            "round_band",
            "own",
            "at",
            "(auc, trial_id) AS key",
            "1 AS n",
        )
    )
    return (
        running_totals(peer_aucs_df, [*_TILE_KEYS, "at"], "key", ["n"])
        .withColumn("left_out", expr("greatest((n_total - own - 2) DIV 2, 0)"))
        .where("n_through > left_out AND n_through <= n_total - left_out")
        .groupBy(*_TILE_KEYS, expr("n_through - left_out AS place"))
        .agg(
            *to_expr_columns(
                "map_from_entries(collect_list((at, key.auc))) AS by_round",
                "max(n_total) AS peers",
            )
        )
        .selectExpr(
            *_TILE_KEYS,
            "0L AS trial_id",
            f"trial_band * {TRIALS_PER_TILE} - 1 AS trial_no",
            "true AS complete",
            "true AS stands_in",
            "IF(place = 1, peers, 0) AS weight",
            f"transform(sequence(0, {ROUNDS_PER_TILE - 1}), at -> by_round[at]) AS aucs",
        )
    )


class _ColumnExpandingIndexer(BaseIndexer):
    def get_window_bounds(self, num_values, min_periods, center, closed, step):
        indices = np.arange(num_values)
        return indices - indices % max(self.window_size, 1), indices + 1


def _running_medians(values: np.ndarray) -> np.ndarray:
    """Compute each column's expanding median, skipping NaN. Columns are concatenated to use one rolling call."""
    windows = pd.Series(values.T.ravel()).rolling(
        _ColumnExpandingIndexer(window_size=len(values)), min_periods=1
    )
    return windows.median().to_numpy().reshape(values.T.shape).T


def _compare_with_median(tile: pd.DataFrame) -> pd.DataFrame:
    """Find each trial's first round with best AUC below the peer median, defaulting to the tile's first round."""
    tile = tile.sort_values("trial_no", ignore_index=True)
    aucs = np.full((len(tile), ROUNDS_PER_TILE), np.nan)
    aucs[np.arange(ROUNDS_PER_TILE) < tile["aucs"].map(len).to_numpy()[:, None]] = (
        np.concatenate(tile["aucs"])
    )
    best_before = tile["best_before"].to_numpy(float, na_value=-np.inf)
    best_aucs = np.maximum(np.maximum.accumulate(aucs, axis=1), best_before[:, None])

    peers = tile[tile["complete"]]
    num_prior_rows = np.searchsorted(peers["trial_no"], tile["trial_no"])
    medians = np.vstack(
        [np.full(ROUNDS_PER_TILE, np.nan), _running_medians(aucs[peers.index])]
    )[num_prior_rows]
    prune_index = (best_aucs < medians).argmax(axis=1)
    result = tile[["trial_id", "study_id"]].assign(
        peers=np.append(0, peers["weight"].cumsum())[num_prior_rows],
        prune_round=tile["round_band"] * ROUNDS_PER_TILE + prune_index + 1,
        best_auc=best_aucs[tile.index, prune_index],
        peer_median=medians[tile.index, prune_index],
    )
    return result[tile["stands_in"].isna()] if "stands_in" in tile else result
