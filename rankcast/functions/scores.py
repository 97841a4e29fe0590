"""Expressions that derive training labels from results and predictions from model output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, greatest, least, lit, log, when

EPSILON = 1e-6
LINKS = ("sigmoid", "identity")


@dataclass(frozen=True)
class SoftLabelParams:
    """Soft label decay rates: ``alpha`` per unit of gap, ``gamma`` per position behind second place."""

    alpha: float = 3.0
    gamma: float = 0.3
    eps: float = EPSILON


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest`` alone, this preserves nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def soft_label(
    gap: Column, position: Column, params: SoftLabelParams = SoftLabelParams()
) -> Column:
    """Return a label near 1 for the runner-up, decaying exponentially with the gap and positions behind it."""
    decay = exp(gap * -float(params.alpha) - (position - 2) * float(params.gamma))
    return clip(decay, params.eps, 1 - params.eps)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def logit(probability: Column) -> Column:
    """Return the log-odds of a probability, clipping it first to keep the result finite."""
    clipped = clip(probability, EPSILON, 1 - EPSILON)
    return log(clipped / (1 - clipped))


def to_probability(raw_score: Column, link: str = "sigmoid") -> Column:
    """Map an ensemble's output to [0, 1].

    Trees fitted to a soft label already produce values near that range, so 'sigmoid' compresses them to
    about 0.50 to 0.73. 'identity' only clips them.
    """
    if link not in LINKS:
        raise ValueError(f"Unknown link {link!r}; use one of {LINKS}")
    return sigmoid(raw_score) if link == "sigmoid" else clip(raw_score, 0.0, 1.0)


def apply_threshold(score: Column, threshold: float) -> Column:
    """Return 1 if the score is at or above the threshold and 0 if it is below."""
    return (score >= threshold).cast("int")


def confusion_outcome(threshold: float) -> Column:
    """Classify a scored row as 'tp', 'fp', 'fn' or 'tn', or return null if its label is not 0 or 1."""
    predicted_positive = f"pred_prob >= {float(threshold)!r}D"
    return expr(
        f"CASE true_label WHEN 1 THEN IF({predicted_positive}, 'tp', 'fn') WHEN 0 THEN IF({predicted_positive}, 'fp', 'tn') END"
    )
