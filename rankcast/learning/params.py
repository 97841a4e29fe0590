"""Configuration for training and hyperparameter search."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from rankcast.functions.scores import SoftLabelParams

EARLY_STOPPING_ROUNDS = 200
# Median pruning is disabled until this many trials have completed.
STARTUP_TRIALS = 5


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters that control tree growth.

    Attributes:
        learning_rate: Shrinkage factor applied to each leaf value.
        num_leaves: Maximum number of leaves per tree. Splits with the largest gain are applied first.
        min_data_in_leaf: Minimum number of rows per leaf.
        feature_fraction: Fraction of features sampled for each tree.
        bagging_fraction: Fraction of rows sampled for each tree.
        bagging_freq: Number of consecutive trees that share a row sample; 0 disables bagging.
        lambda_l1: L1 regularisation, subtracted from the magnitude of a node's residual sum.
        lambda_l2: L2 regularisation, added to a node's row count.
        max_depth: Maximum tree depth; values below 1 mean no limit.
        max_bin: Maximum number of bins per numeric feature.
        min_category_rows: Categories with fewer rows in a node are treated as missing, because their mean is
            mostly noise. This is the only limit on categories, and the only parameter here that is not tuned.
    """

    learning_rate: float = 0.1
    num_leaves: int = 31
    min_data_in_leaf: int = 20
    feature_fraction: float = 1.0
    bagging_fraction: float = 1.0
    bagging_freq: int = 0
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0
    max_depth: int = -1
    max_bin: int = 255
    min_category_rows: int = 100

    def __post_init__(self) -> None:
        _validate_ranges(
            self,
            learning_rate=self.learning_rate > 0,
            num_leaves=self.num_leaves >= 2,
            min_data_in_leaf=self.min_data_in_leaf >= 1,
            feature_fraction=0 < self.feature_fraction <= 1,
            bagging_fraction=0 < self.bagging_fraction <= 1,
            bagging_freq=self.bagging_freq >= 0,
            lambda_l1=self.lambda_l1 >= 0,
            lambda_l2=self.lambda_l2 >= 0,
            max_bin=self.max_bin >= 2,
            min_category_rows=self.min_category_rows >= 1,
        )


@dataclass(frozen=True)
class TrainingBudget:
    """Limits and random seed for training and hyperparameter search.

    Attributes:
        rounds: Maximum number of boosting rounds per fit.
        patience: Stop early after this many consecutive rounds without an improvement in evaluation AUC.
        folds: Number of cross-validation folds.
        trials: Number of hyperparameter configurations to try.
    """

    rounds: int = 5000
    patience: int = EARLY_STOPPING_ROUNDS
    folds: int = 5
    trials: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        _validate_ranges(
            self,
            rounds=self.rounds >= 1,
            patience=self.patience >= 1,
            folds=self.folds >= 2,
            trials=self.trials >= 1,
            seed=self.seed >= 0,
        )


class Metric(NamedTuple):
    """A custom early stopping metric to use instead of AUC.

    Attributes:
        measure: Takes a DataFrame with ``pred_prob`` and ``true_label``, and the grouping column names. Returns one row
            per group with the value in the column ``name``, as :func:`rankcast.operators.roc.roc_auc` does for 'auc'.
    """

    name: str
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    higher_is_better: bool = True


def _validate_ranges(config: object, **checks: bool) -> None:
    invalid = [
        f"{name}={getattr(config, name)!r}"
        for name, is_valid in checks.items()
        if not is_valid
    ]
    if invalid:
        raise ValueError(f"Out of range: {', '.join(invalid)}")


@dataclass(frozen=True)
class Hyperparameters:
    """One configuration in the search space: soft label parameters and tree parameters."""

    shape: SoftLabelParams = SoftLabelParams()
    trees: TreeParams = TreeParams()

    @classmethod
    def from_values(cls, values: Mapping[str, float]) -> Hyperparameters:
        """Build from a mapping of any subset of the parameters. Unknown names raise an error."""
        label_params = {
            name: value for name, value in values.items() if name in ("alpha", "gamma")
        }
        tree_params = {
            name: value for name, value in values.items() if name not in label_params
        }
        return cls(SoftLabelParams(**label_params), TreeParams(**tree_params))

    def values(self) -> dict[str, float]:
        """Return the twelve tuned parameters, plus any other tree parameter that differs from its default."""
        current = asdict(self.trees)
        defaults = asdict(TreeParams())
        tree_params = {
            name: value
            for name, value in current.items()
            if name in SEARCH_SPACE or value != defaults[name]
        }
        return {"alpha": self.shape.alpha, "gamma": self.shape.gamma, **tree_params}


class ParamRange(NamedTuple):
    """An inclusive parameter range. It is integer-valued if its bounds are ints."""

    low: float
    high: float
    log: bool = False

    def at(self, quantile: float) -> float:
        """Map a ``quantile`` in [0, 1) to the corresponding value in the range."""
        if isinstance(self.low, int):
            return self.low + math.floor(quantile * (self.high - self.low + 1))
        if self.log:
            return self.low * (self.high / self.low) ** quantile
        return self.low + quantile * (self.high - self.low)


# The ranges of the twelve tuned parameters.
SEARCH_SPACE = {
    "alpha": ParamRange(0.5, 20.0, log=True),
    "gamma": ParamRange(0.0, 1.5),
    "learning_rate": ParamRange(0.01, 0.2, log=True),
    "num_leaves": ParamRange(31, 255),
    "min_data_in_leaf": ParamRange(20, 200),
    "feature_fraction": ParamRange(0.6, 1.0),
    "bagging_fraction": ParamRange(0.6, 1.0),
    "bagging_freq": ParamRange(0, 5),
    "lambda_l1": ParamRange(1e-4, 10.0, log=True),
    "lambda_l2": ParamRange(1e-4, 10.0, log=True),
    "max_depth": ParamRange(-1, 16),
    "max_bin": ParamRange(63, 255),
}
