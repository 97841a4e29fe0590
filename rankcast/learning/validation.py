"""Grouped cross-validation: train on the soft label and evaluate on the binary label of held-out groups."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rankcast.functions.columns import column, double_array_literal
from rankcast.functions.scores import sigmoid
from rankcast.learning.block import FitRequest
from rankcast.learning.booster import Fit, boost_packed
from rankcast.learning.params import TrainingBudget, Hyperparameters
from rankcast.learning.passes import pack
from rankcast.learning.training import TrainingSet
from rankcast.operators.folds import assign_folds
from rankcast.operators.labels import group_baselines, join_baselines
from rankcast.operators.scoring import raw_score_by
from rankcast.sources.storage import reliable_checkpoint


@dataclass(frozen=True)
class ValidationResult:
    """The fits for one hyperparameter set, one per held-out fold."""

    fits: Sequence[Fit]

    @property
    def cv_auc(self) -> float | None:
        """The unweighted mean of each fold's best AUC. Folds missing a class have no AUC and are skipped."""
        aucs = [fit.best_auc for fit in self.fits if fit.best_auc is not None]
        return fmean(aucs) if aucs else None


class CrossValidator:
    """Cross-validates any number of hyperparameter sets, assigning folds and packing the rows only once."""

    def __init__(
        self,
        training: TrainingSet,
        budget: TrainingBudget = TrainingBudget(),
        parallelism: int = 1,
    ):
        self.budget = budget
        # Assign folds on the baselines table so that a single join adds both to the rows.
        groups_df = assign_folds(
            group_baselines(training.source, training.spec),
            training.spec.group,
            budget.folds,
        )
        self.training = replace(
            training,
            rows=join_baselines(
                training.source, reliable_checkpoint(groups_df), training.spec
            ),
        )
        self._packed = pack(self.training, parallelism * budget.folds)

    def fit_folds(
        self,
        param_sets: Sequence[Hyperparameters],
        folds: Sequence[int],
        give_up: Callable[[Sequence[Fit]], Collection[int]] | None = None,
    ) -> list[list[Fit]]:
        """Fit one model per hyperparameter set and held-out fold, with early stopping on that fold.

        All fits share the same passes over the data.
        """
        requests = [
            FitRequest(params.shape, params.trees, fold, stops_early=True)
            for params in param_sets
            for fold in folds
        ]
        fits = (
            boost_packed(self._packed, requests, self.budget, give_up=give_up)
            if requests
            else []
        )
        return [
            fits[start : start + len(folds)]
            for start in range(0, len(fits), len(folds))
        ]

    def validate(self, param_sets: Sequence[Hyperparameters]) -> list[ValidationResult]:
        return [
            ValidationResult(fits)
            for fits in self.fit_folds(param_sets, range(self.budget.folds))
        ]

    def held_out_scores(self, validation: ValidationResult) -> DataFrame:
        """Return the training rows with their out-of-fold ``pred_prob``, fold AUC and cross-validation AUC."""
        fold = col("fold")
        ensembles = {
            fold_no: fit.ensemble for fold_no, fit in enumerate(validation.fits)
        }
        return self.training.rows.withColumns(
            {
                "true_label": column(self.training.spec.label),
                "pred_prob": sigmoid(raw_score_by(fold, ensembles)),
                "fold_auc": double_array_literal(
                    fit.best_auc for fit in validation.fits
                )[fold],
                "cv_auc": lit(validation.cv_auc).cast("double"),
            }
        )
