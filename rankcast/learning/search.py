"""Joint tuning of soft-label and tree hyperparameters, using seeded random search with median pruning.

Every finished trial is appended to a history table. A search restarted with the same data and
configuration resumes from that table and runs only the remaining trials.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from statistics import median
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rankcast.learning.booster import Fit
from rankcast.learning.params import (
    SEARCH_SPACE,
    STARTUP_TRIALS,
    TrainingBudget,
    Hyperparameters,
    ParamRange,
)
from rankcast.learning.training import TrainingSet
from rankcast.learning.validation import CrossValidator, ValidationResult
from rankcast.sources.storage import exists, write_text
from rankcast.sources.tables import PARAMETER_SCHEMA, create_small_dataframe

log = logging.getLogger(__name__)

TRIAL_HISTORY_DIR = "trial_history"
BEST_PARAMETERS_FILE = "best_parameters.json"
# Number of trials that run as one batch and share passes over the data.
TRIALS_PER_WAVE = 5

_HISTORY_SCHEMA = (
    f"study_id bigint, trial_no bigint, trial_state string, {PARAMETER_SCHEMA}, cv_auc double, "
    "first_fold_aucs array<double>"
)

Curve = Sequence[float]


class Trial(NamedTuple):
    trial_no: int
    trial_state: str
    cv_auc: float | None
    first_fold_aucs: Curve


@dataclass(frozen=True)
class SearchResult:
    """The best hyperparameters, their AUC, and one history row per trial, with the best flagged by ``is_best``."""

    best: Hyperparameters
    cv_auc: float
    history: DataFrame


def sample_hyperparameters(
    trial_no: int, seed: int, space: Mapping[str, ParamRange] = SEARCH_SPACE
) -> Hyperparameters:
    """Sample a trial's hyperparameters from the arguments alone, so trials can run in any order or concurrently."""
    quantiles = np.random.default_rng([seed, 0, trial_no]).random(len(space)).tolist()
    return Hyperparameters.from_values(
        {
            name: param_range.at(q)
            for (name, param_range), q in zip(space.items(), quantiles)
        }
    )


def should_prune(
    curve: Curve, peers: Sequence[Curve], undecided: Sequence[Curve] = ()
) -> bool:
    """Return whether, at any round, the running best AUC is below the peers' median AUC for that round.

    Args:
        undecided: Curves of pending trials that may become peers. The trial is pruned only if the
            rule holds regardless of which of them complete.
    """
    if len(peers) < STARTUP_TRIALS:
        return False
    for step, best_auc in enumerate(accumulate(curve, max)):
        peer_aucs, pending_aucs = (
            sorted(other[step] for other in curves if step < len(other))
            for curves in (peers, undecided)
        )
        if peer_aucs and all(
            best_auc < median(peer_aucs + pending_aucs[:count])
            for count in range(len(pending_aucs) + 1)
        ):
            return True
    return False


def search_parameters(
    training: TrainingSet,
    output_dir: str,
    budget: TrainingBudget = TrainingBudget(),
    space: Mapping[str, ParamRange] = SEARCH_SPACE,
) -> SearchResult:
    """Run or resume a search of ``budget.trials`` trials, writing the history and best parameters to ``output_dir``."""
    spark = training.rows.sparkSession
    history_path = f"{output_dir}/{TRIAL_HISTORY_DIR}"
    study_id = _study_id(training, budget, space)

    def read_history() -> DataFrame:
        history_df = spark.read.schema(_HISTORY_SCHEMA).parquet(history_path)
        return history_df.filter(
            f"study_id = {study_id} AND trial_no < {budget.trials}"
        )

    trials = (
        sorted(map(Trial._make, read_history().select(*Trial._fields).collect()))
        if exists(spark, history_path)
        else []
    )
    batch_size = min(TRIALS_PER_WAVE, budget.trials - len(trials))
    validator = CrossValidator(training, budget, batch_size) if batch_size else None
    while len(trials) < budget.trials:
        new_trials = _next_trials(validator, trials, space)
        records = [
            (
                study_id,
                trial_no,
                state,
                *map(
                    sample_hyperparameters(trial_no, budget.seed, space).values().get,
                    SEARCH_SPACE,
                ),
                cv_auc,
                curve,
            )
            for trial_no, state, cv_auc, curve in new_trials
        ]
        create_small_dataframe(spark, records, _HISTORY_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(history_path)
        trials += new_trials
        log.info("Finished %d of %d trials", len(trials), budget.trials)

    scored_trials = [trial for trial in trials if trial.cv_auc is not None]
    if not scored_trials:
        raise ValueError("No trial has an AUC: the training rows need both outcomes")
    best_trial = max(scored_trials, key=lambda trial: trial.cv_auc)
    best_params = sample_hyperparameters(best_trial.trial_no, budget.seed, space)
    write_text(
        spark,
        f"{output_dir}/{BEST_PARAMETERS_FILE}",
        json.dumps(best_params.values(), indent=2),
    )
    return SearchResult(
        best_params,
        best_trial.cv_auc,
        read_history().withColumn("is_best", col("trial_no") == best_trial.trial_no),
    )


def _next_trials(
    validator: CrossValidator, done: Sequence[Trial], space: Mapping[str, ParamRange]
) -> list[Trial]:
    """Run the next batch of trials, with the same outcome as running them sequentially.

    After the startup trials, each trial is initially fitted on the first fold only, and stops early
    once it is certain to be pruned.
    """
    budget = validator.budget
    peers = [trial.first_fold_aucs for trial in done if trial.trial_state == "complete"]
    is_startup = len(peers) < STARTUP_TRIALS
    trial_numbers = range(len(done), budget.trials)[
        : STARTUP_TRIALS - len(peers) if is_startup else TRIALS_PER_WAVE
    ]
    trial_params = {
        trial_no: sample_hyperparameters(trial_no, budget.seed, space)
        for trial_no in trial_numbers
    }
    if is_startup:
        results = validator.validate(list(trial_params.values()))
        return [
            Trial(trial_no, "complete", result.cv_auc, result.fits[0].watch_auc)
            for trial_no, result in zip(trial_numbers, results)
        ]

    def find_fits_to_prune(fits: Sequence[Fit]) -> list[int]:
        pruned_indices, pending_curves = [], []
        for fit_no, fit in enumerate(fits):
            if should_prune(fit.watch_auc, peers, pending_curves):
                pruned_indices.append(fit_no)
            else:
                pending_curves.append(fit.watch_auc)
        return pruned_indices

    first_fold_fits = dict(
        zip(
            trial_numbers,
            validator.fit_folds(list(trial_params.values()), [0], find_fits_to_prune),
        )
    )
    unpruned = []
    for trial_no, (fit,) in first_fold_fits.items():
        if not should_prune(fit.watch_auc, peers):
            unpruned.append(trial_no)
            peers.append(fit.watch_auc)
    remaining_fits = validator.fit_folds(
        [trial_params[trial_no] for trial_no in unpruned], range(1, budget.folds)
    )
    aucs = {
        trial_no: ValidationResult(first_fold_fits[trial_no] + fits).cv_auc
        for trial_no, fits in zip(unpruned, remaining_fits)
    }
    return [
        Trial(
            trial_no,
            "complete" if trial_no in aucs else "pruned",
            aucs.get(trial_no),
            fit.watch_auc,
        )
        for trial_no, (fit,) in first_fold_fits.items()
    ]


def _study_id(
    training: TrainingSet, budget: TrainingBudget, space: Mapping[str, ParamRange]
) -> int:
    """Hash the data and configuration that determine a trial's result. The number of trials is excluded."""
    checksum = training.source.selectExpr("bit_xor(xxhash64(*))").first()[0]
    study_key = (
        checksum,
        training.row_count,
        training.spec,
        replace(budget, trials=1),
        dict(space),
    )
    return int.from_bytes(hashlib.sha256(repr(study_key).encode()).digest()[:7])
