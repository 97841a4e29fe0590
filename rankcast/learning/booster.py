"""Gradient boosting with squared error loss, training multiple models at once.

Fits on the same data, such as the folds and trials of a hyperparameter search, run in lockstep and share
every pass over it. Spark's ``GBTRegressor`` is not a substitute: it has no leaf limit or regularisation,
rejects missing values, and cannot stop early on the AUC of a label other than the training target.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rankcast.learning.binning import FeatureBins
from rankcast.learning.block import (
    BaggingSample,
    FitRequest,
    HistogramRequest,
    RecentTrees,
    quantise,
)
from rankcast.learning.growth import TreeGrower
from rankcast.learning.params import TrainingBudget, Metric, TreeParams
from rankcast.learning.passes import BlockTable, PackedRows, pack
from rankcast.learning.training import TrainingSet
from rankcast.sources.tables import create_small_dataframe
from rankcast.trees.ensemble import Ensemble, Tree, used_features
from rankcast.trees.routing import prune_to_leaves

log = logging.getLogger(__name__)

# Maximum number of rounds between pruning checks.
PRUNING_INTERVAL = 10


@dataclass
class Fit:
    """All trained trees of one model, with the sampled features and the metrics of each round."""

    params: TreeParams
    fit_rows: int
    target_mean: float
    stops_early: bool = False
    metric: Metric | None = None
    trees: list[Tree] = field(default_factory=list)
    offered: list[list[str]] = field(default_factory=list)
    train_mse: list[float] = field(default_factory=list)
    watch_auc: list[float] = field(default_factory=list)
    watch_metric: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The earliest round with the best evaluation metric (AUC by default), or the last if none was recorded."""
        curve = self.watch_metric if self.metric else self.watch_auc
        find_best = (
            np.argmin if self.metric and not self.metric.higher_is_better else np.argmax
        )
        return int(find_best(curve)) + 1 if curve else len(self.trees)

    @property
    def stale_rounds(self) -> int:
        """The number of rounds since the last known improvement. The first round always counts as an improvement."""
        return len(self.trees) - (
            self.best_round if self.train_mse or not self.stops_early else 1
        )

    @property
    def best_auc(self) -> float | None:
        return max(self.watch_auc, default=None)

    @property
    def ensemble(self) -> Ensemble:
        """The ensemble truncated at the best round."""
        return Ensemble(tuple(self.trees[: self.best_round]))

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the training history, with one row per boosting round."""
        aucs = self.watch_auc or [None] * len(self.trees)
        best_round = self.best_round
        rows = [
            (
                round_no,
                tree[0].cover,
                sampled,
                used_features(Ensemble((tree,))).names,
                mse,
                auc,
                round_no == best_round,
            )
            for round_no, (tree, sampled, mse, auc) in enumerate(
                zip(self.trees, self.offered, self.train_mse, aucs), 1
            )
        ]
        schema = (
            "round_no int, bag_rows bigint, offered_features array<string>, used_features array<string>, "
            "train_mse double, watch_auc double, is_best boolean"
        )
        return create_small_dataframe(spark, rows, schema)


def boost(
    training: TrainingSet,
    requests: Sequence[FitRequest],
    budget: TrainingBudget = TrainingBudget(),
    metric: Metric | None = None,
) -> list[Fit]:
    """Pack the training rows into blocks and run :func:`boost_packed` on them."""
    return boost_packed(pack(training, len(requests)), requests, budget, metric)


def boost_packed(
    packed: PackedRows,
    requests: Sequence[FitRequest],
    budget: TrainingBudget = TrainingBudget(),
    metric: Metric | None = None,
    give_up: Callable[[Sequence[Fit]], Collection[int]] | None = None,
) -> list[Fit]:
    """Run the requested fits until each reaches the round limit or stops early.

    Exact AUC requires a shuffle, so it is not computed every round. Rounds are evaluated in batches,
    as late as possible without training past the round at which a fit should stop.

    Args:
        metric: The early stopping metric. Defaults to AUC.
        give_up: Pruning callback, called every few rounds with all fits. Returns the indices of those to stop.
    """
    with BlockTable(packed, requests) as table:
        totals = table.target_totals()
        if not totals[:, 0].all():
            raise ValueError("A fit has no rows to learn from")
        fits = [
            Fit(
                request.params,
                int(row_count),
                float(quantise(target_sum / row_count)),
                request.stops_early,
                metric,
            )
            for request, (row_count, target_sum) in zip(requests, totals)
        ]
        active, num_stored = dict(enumerate(fits)), 0
        for round_no in range(1, budget.rounds + 1):
            _add_trees(table, packed.training.bins, active, num_stored, budget.seed)
            is_last = round_no == budget.rounds
            may_stop = any(
                fit.stale_rounds >= budget.patience for fit in active.values()
            )
            may_prune = give_up and round_no % PRUNING_INTERVAL == 0
            if not (is_last or may_stop or may_prune or table.should_catch_up):
                continue
            _update_learning_curves(table, active, num_stored, metric)
            pruned = give_up(fits) if may_prune else ()
            active = {
                i: fit
                for i, fit in active.items()
                if fit.stale_rounds < budget.patience and i not in pruned
            }
            log.info(
                "After %d trees, %d of %d fits still improve",
                round_no,
                len(active),
                len(fits),
            )
            if is_last or not active:
                break
            if table.should_catch_up:
                table.catch_up({i: fit.trees[num_stored:] for i, fit in active.items()})
                num_stored = round_no
    return fits


def _sample_features_and_rows(
    params: TreeParams, num_features: int, tree_no: int, seed: int
) -> tuple[list[int], BaggingSample | None]:
    """Return the sampled feature indices and the bagging sample, if any, for one tree."""
    sample_size = max(1, int(params.feature_fraction * num_features + 0.5))
    features = sorted(
        np.random.default_rng([seed, 1, tree_no])
        .permutation(num_features)[:sample_size]
        .tolist()
    )
    if params.bagging_freq == 0 or params.bagging_fraction == 1:
        return features, None
    multiplier = np.random.default_rng(
        [seed, 2, tree_no // params.bagging_freq]
    ).integers(2**32)
    return features, BaggingSample(int(multiplier) | 1, params.bagging_fraction)


def _add_trees(
    table: BlockTable,
    bins: FeatureBins,
    fits: dict[int, Fit],
    num_stored: int,
    seed: int,
) -> None:
    """Add one tree to each fit. The table's stored scores already include the first ``num_stored`` trees."""
    samples = {
        i: _sample_features_and_rows(fit.params, len(bins), len(fit.trees), seed)
        for i, fit in fits.items()
    }
    growers = {
        i: TreeGrower(bins, features, fits[i].params)
        for i, (features, _) in samples.items()
    }
    # The first tree includes the target mean as the base score.
    offsets = {i: 0.0 if fit.trees else fit.target_mean for i, fit in fits.items()}

    def build_request(fit_no: int, leaves: Sequence[int]) -> HistogramRequest:
        ensemble = Ensemble(
            (
                *fits[fit_no].trees[num_stored:],
                prune_to_leaves(growers[fit_no].tree(), leaves),
            )
        )
        return HistogramRequest(
            fit_no, ensemble, offsets[fit_no], leaves, *samples[fit_no]
        )

    while growing := [i for i, grower in growers.items() if grower.open_leaves]:
        if table.has_small_histograms:
            histogram_requests = [
                build_request(i, growers[i].smaller_leaves) for i in growing
            ]
            for i, histograms in zip(growing, table.histograms(histogram_requests)):
                growers[i].absorb(histograms)
        else:
            histogram_requests = [
                build_request(i, growers[i].open_leaves) for i in growing
            ]
            for i, split_results in zip(growing, table.best_splits(histogram_requests)):
                growers[i].adopt(split_results)
    for i, fit in fits.items():
        fit.trees.append(growers[i].tree(offsets[i]))
        fit.offered.append(
            sorted(bins[feature_idx].feature for feature_idx in samples[i][0])
        )


def _update_learning_curves(
    table: BlockTable, fits: dict[int, Fit], num_stored: int, metric: Metric | None
) -> None:
    """Evaluate each fit's new trees and append the results to its learning curves."""
    recent_trees = {
        i: RecentTrees(
            fit.trees[num_stored : len(fit.train_mse)], fit.trees[len(fit.train_mse) :]
        )
        for i, fit in fits.items()
    }
    for i, losses in table.losses(recent_trees).items():
        fits[i].train_mse += losses
    if eval_trees := {
        i: trees for i, trees in recent_trees.items() if fits[i].stops_early
    }:
        for i, aucs in table.watch(eval_trees).items():
            fits[i].watch_auc += aucs
        for i, values in table.watch(eval_trees, metric).items() if metric else ():
            fits[i].watch_metric += values
