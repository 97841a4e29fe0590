"""A fitted model: the tree ensemble and the metadata required for scoring."""

from __future__ import annotations

from dataclasses import dataclass, field

from rankcast.spec import DEFAULT_THRESHOLD, Features
from rankcast.trees.ensemble import Ensemble


@dataclass(frozen=True)
class RankModel:
    """The contents of a model package.

    Attributes:
        features: Required input columns, including any that no tree uses.
        prob_threshold: Probabilities at or above this threshold are predicted positive.
        link: Maps raw scores to probabilities; see :func:`rankcast.functions.scores.to_probability`.
        best_params: Hyperparameters used to fit the model, stored for reference.
    """

    ensemble: Ensemble
    features: Features
    prob_threshold: float = DEFAULT_THRESHOLD
    link: str = "sigmoid"
    best_params: dict[str, float] = field(default_factory=dict)
