"""Executor-side operations on a block of binned training rows.

A block is a single Spark row of arrays. Its data is independent of hyperparameters, so any number of fits can share
it: each derives its target from the gap and position, and selects its rows by fold. A fit's stored scores exclude
its *recent* trees, which tasks apply on the fly, so a pass reads blocks without rewriting them.

Arrays are stored in binary columns, which Spark copies in bulk. Array columns would be converted element by element
on every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rankcast.functions.scores import SoftLabelParams
from rankcast.learning.binning import FeatureBins, histogram_offsets
from rankcast.learning.params import TreeParams
from rankcast.trees.ensemble import Ensemble, Split, Tree
from rankcast.trees.routing import (
    ColumnCache,
    find_leaf_indices,
    raw_scores,
    staged_scores,
)

_ROW_TYPES = {"gap": "f8", "position": "f8", "label": "i1", "fold": "i2", "draw": "i4"}
_ROUNDING_OFFSET = 1.5 * 2.0**16


def quantise(values):
    """Round to a multiple of 2**-36.

    Sums of the rounded values are exact up to 2**17, so the trees do not depend on the order in which
    rows and task results are aggregated.
    """
    return values + _ROUNDING_OFFSET - _ROUNDING_OFFSET


class FitRequest(NamedTuple):
    """Configuration for fitting one model.

    Attributes:
        shape: Soft label parameters, or None to train on the binary label.
        held_out: The fold to exclude from training.
        stops_early: Stop early based on the labelled rows of that fold, or on all labelled rows if none is held out.
        labelled_only: Train only on rows that have a binary label.
    """

    shape: SoftLabelParams | None = SoftLabelParams()
    params: TreeParams = TreeParams()
    held_out: int | None = None
    stops_early: bool = False
    labelled_only: bool = False


class BaggingSample(NamedTuple):
    """A random row sample. Multiplying the ``draw`` values by an odd number permutes them, giving a new sample."""

    multiplier: int
    fraction: float


class HistogramRequest(NamedTuple):
    """A request for the residual histograms of the given ``leaves`` of the tree that a fit is growing.

    ``ensemble`` contains the fit's recent trees, followed by that tree.
    """

    fit_no: int
    ensemble: Ensemble
    offset: float
    leaves: Sequence[int]
    features: Sequence[int]
    bag: BaggingSample | None


class RecentTrees(NamedTuple):
    """Trees not yet included in a fit's stored scores, split into already evaluated (``measured``) and ``new``."""

    measured: Sequence[Tree]
    new: Sequence[Tree]


def block_schema(bins: FeatureBins, scored_fits: Iterable[int] = ()) -> str:
    """Return the DDL schema of a block. ``label`` is -1 if unknown, and ``gap`` is NaN for evaluation-only rows."""
    return ", ".join(
        f"{name} binary"
        for name in [*_fixed_dtypes(bins), *(f"scores{i}" for i in scored_fits)]
    )


def pack_block(batch: pa.RecordBatch, bins: FeatureBins) -> pa.RecordBatch:
    """Bin a batch into a block. Requires the features, ``_gap``, ``_position``, ``_label``, ``_fold`` and ``_draw``."""
    arrays = {
        f"codes{i}": feature_bins.encode(batch[feature_bins.feature])
        for i, feature_bins in enumerate(bins)
    }
    arrays |= {
        name: batch[f"_{name}"].to_numpy(zero_copy_only=False) for name in _ROW_TYPES
    }
    return _serialise_block(
        {
            name: arrays[name].astype(dtype)
            for name, dtype in _fixed_dtypes(bins).items()
        }
    )


class Block:
    """The deserialised arrays of one block, with per-fit row masks, targets and scores."""

    def __init__(
        self,
        bins: FeatureBins,
        requests: Sequence[FitRequest],
        arrays: dict[str, np.ndarray],
    ):
        self.bins = bins
        self.requests = requests
        self.parts = arrays
        self.size = len(arrays["label"])
        self._features = {feature_bins.feature: feature_bins for feature_bins in bins}
        self._codes = ColumnCache(
            {name: arrays[f"codes{i}"] for i, name in enumerate(self._features)}
        )

    @classmethod
    def read(
        cls,
        batches: Iterable[pa.RecordBatch],
        bins: FeatureBins,
        requests: Sequence[FitRequest],
    ) -> Iterator[Block]:
        dtypes = _fixed_dtypes(bins)
        for batch in batches:
            for row in zip(*batch.columns):
                fields = zip(batch.column_names, row)
                arrays = {
                    name: np.frombuffer(value.as_buffer(), dtypes.get(name, float))
                    for name, value in fields
                }
                yield cls(bins, requests, arrays)

    def thinned(self, start: int, step: int) -> pa.RecordBatch:
        """Downsample the block to every ``step``-th row, beginning at ``start``."""
        return _serialise_block(
            {name: values[start::step] for name, values in self.parts.items()}
        )

    def subset(self, row_indices: np.ndarray, fit_no: int) -> Block:
        """Select the given rows, dropping the scores of all other fits."""
        columns = [
            name
            for name in self.parts
            if not name.startswith("scores") or name == f"scores{fit_no}"
        ]
        return Block(
            self.bins,
            self.requests,
            {name: self.parts[name].take(row_indices) for name in columns},
        )

    def goes_left(
        self, split: Split, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        return self._features[split.feature].goes_left(
            self._codes.of(split.feature, row_indices), split
        )

    def is_fitted(self, fit_no: int) -> np.ndarray:
        request = self.requests[fit_no]
        train_mask = ~np.isnan(self.parts["gap"])
        if request.held_out is not None:
            train_mask &= self.parts["fold"] != request.held_out
        return (
            train_mask & (self.parts["label"] >= 0)
            if request.labelled_only or not request.shape
            else train_mask
        )

    def is_watched(self, fit_no: int) -> np.ndarray:
        held_out_fold = self.requests[fit_no].held_out
        is_labelled = self.parts["label"] >= 0
        return (
            is_labelled
            if held_out_fold is None
            else is_labelled & (self.parts["fold"] == held_out_fold)
        )

    def target(self, fit_no: int) -> np.ndarray:
        """Return the binary label, or the soft label as defined by :func:`rankcast.functions.scores.soft_label`."""
        label_params = self.requests[fit_no].shape
        if label_params is None:
            return self.parts["label"].astype(float)
        decay = np.exp(
            self.parts["gap"] * -label_params.alpha
            - (self.parts["position"] - 2) * label_params.gamma
        )
        return decay.clip(label_params.eps, 1 - label_params.eps)

    def scores(self, fit_no: int, recent_trees: Sequence[Tree]) -> np.ndarray:
        """Return a fit's current scores. Stored scores default to zero until they are first materialised."""
        return raw_scores(
            recent_trees,
            self.goes_left,
            self.parts.get(f"scores{fit_no}", np.zeros(self.size)),
        )

    def stages(self, fit_no: int, recent_trees: RecentTrees) -> Iterator[np.ndarray]:
        """Iterate over a fit's scores after each of its new trees."""
        return staged_scores(
            recent_trees.new, self.goes_left, self.scores(fit_no, recent_trees.measured)
        )

    def caught_up(self, trees_by_fit: Mapping[int, Sequence[Tree]]) -> pa.RecordBatch:
        """Return the block with these fits' recent trees materialised into their scores, dropping all other scores."""
        fixed = {
            name: values
            for name, values in self.parts.items()
            if not name.startswith("scores")
        }
        return _serialise_block(
            fixed
            | {f"scores{i}": self.scores(i, trees) for i, trees in trees_by_fit.items()}
        )

    def add_histograms(
        self, request: HistogramRequest, counts: np.ndarray, sums: np.ndarray
    ) -> None:
        """Accumulate this block's rows into ``counts`` and residual ``sums``, both indexed by leaf and bin."""
        offsets, (slots, residuals, codes) = histogram_offsets(
            self.bins
        ), self._ordered_rows(request)
        for i in request.features:
            shape = (len(request.leaves), self.bins[i].size)
            flat_indices = slots * shape[1] + codes[self.bins[i].feature]
            bin_slice = slice(*offsets[i : i + 2])
            counts[:, bin_slice] += np.bincount(
                flat_indices, None, shape[0] * shape[1]
            ).reshape(shape)
            sums[:, bin_slice] += np.bincount(
                flat_indices, residuals, shape[0] * shape[1]
            ).reshape(shape)

    def sparse_histograms(
        self, request: HistogramRequest, first_slot: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``slot, cell, n, total`` for non-empty bins. Leaves get consecutive slots from ``first_slot``."""
        offsets, (slots, residuals, codes) = histogram_offsets(
            self.bins
        ), self._ordered_rows(request)
        for i in request.features if len(slots) else ():
            feature_bins = self.bins[i]
            non_empty, inverse = np.unique(
                slots * feature_bins.size + codes[feature_bins.feature],
                return_inverse=True,
            )
            slot, code = np.divmod(non_empty, feature_bins.size)
            aggregates = {
                "n": np.bincount(inverse),
                "total": np.bincount(inverse, residuals),
            }
            yield pa.record_batch(
                {"slot": slot + first_slot, "cell": code + offsets[i]} | aggregates
            )

    def _ordered_rows(
        self, request: HistogramRequest
    ) -> tuple[np.ndarray, np.ndarray, ColumnCache]:
        """Return the leaf slot, residual and bin codes of each training row in the requested leaves."""
        *recent_trees, tree = request.ensemble.trees
        leaf_to_slot = np.full(len(tree), -1)
        leaf_to_slot[request.leaves] = range(len(request.leaves))
        slots = leaf_to_slot.take(find_leaf_indices(tree, self.goes_left, self.size))
        mask = (slots >= 0) & self.is_fitted(request.fit_no)
        if request.bag:
            mask &= self.parts["draw"].view(np.uint32) * request.bag.multiplier < int(
                request.bag.fraction * 2**32
            )
        row_indices = np.flatnonzero(mask)
        # Nodes below the root cover only some rows, so filter before computing targets and scores.
        subset = self.subset(row_indices, request.fit_no)
        residuals = subset.target(request.fit_no) - subset.scores(
            request.fit_no, recent_trees
        )
        return (
            slots.take(row_indices),
            quantise(residuals - request.offset),
            subset._codes,
        )


def _fixed_dtypes(bins: FeatureBins) -> dict[str, np.dtype | str]:
    """Return the dtypes of a block's arrays, excluding the scores, which are always doubles."""
    return {
        f"codes{i}": np.min_scalar_type(feature_bins.size - 1)
        for i, feature_bins in enumerate(bins)
    } | _ROW_TYPES


def _serialise_block(arrays: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in arrays.items()}
    )


def to_single_row_batch(arrays: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    """Build a single-row batch with one list column per array."""
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
