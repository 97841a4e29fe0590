"""Set similarity join of two bounded collections, using an R-tree of their count vectors.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The overlap of two sets is
at most the sum of their element-wise minima, and a bounding box's upper corner bounds a probe's overlap with every set
in the box (Zhang, Wu, Wang and Xing 2020). This bound prunes boxes and then individual points, and the remaining
candidate pairs are verified against their tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 32
# The bound prunes dissimilar sets only if each group holds few of a set's tokens.
TOKENS_PER_GROUP = 3
MIN_GROUPS, MAX_GROUPS = 16, 2048


class BoundingBox(NamedTuple):
    """An R-tree node. Only the minimum set size is needed in place of the lower corner."""

    upper: np.ndarray
    smallest: int
    members: np.ndarray
    children: tuple[BoundingBox, ...]


def is_similar(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


class CountIndex:
    """Count-vector index over one task's sets. Only those at ``indexed_positions`` are loaded into the R-tree."""

    def __init__(self, sets: Sequence[np.ndarray], indexed_positions: np.ndarray):
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        num_groups = int(
            np.clip(self.sizes.mean() // TOKENS_PER_GROUP, MIN_GROUPS, MAX_GROUPS)
        )
        counts = np.bincount(
            set_ids * num_groups + (tokens % np.uint64(num_groups)).astype(int),
            minlength=len(sets) * num_groups,
        )
        self.points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            len(sets), num_groups
        )
        self.root = self._pack(indexed_positions)
        vocabulary, token_ids = np.unique(tokens, return_inverse=True)
        self.numbered = np.split(token_ids, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(vocabulary), np.int32)

    def candidates(self, probes: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix over all sets, true where a probe (row) may be similar to an indexed set (column)."""
        is_candidate = np.zeros((len(self.sizes), len(self.sizes)), bool)
        stack = [(self.root, probes)]
        while stack:
            box, probes = stack.pop()
            max_overlap = np.minimum(self.points[probes], box.upper).sum(
                axis=1, dtype=np.int64
            )
            probes = probes[
                is_similar(
                    max_overlap,
                    self.sizes[probes] + np.maximum(max_overlap, box.smallest),
                    threshold,
                )
            ]
            if len(probes) and box.children:
                stack += [(child, probes) for child in box.children]
            elif len(probes):
                max_overlap = np.minimum(
                    self.points[probes, None], self.points[box.members]
                ).sum(axis=2, dtype=np.int64)
                summed_sizes = self.sizes[probes, None] + self.sizes[box.members]
                is_candidate[np.ix_(probes, box.members)] = is_similar(
                    max_overlap, summed_sizes, threshold
                )
        return is_candidate

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the probe set with each candidate set."""
        self.marks[self.numbered[probe]] = 1
        in_probe = self.marks[
            np.concatenate([self.numbered[candidate] for candidate in candidates])
        ]
        self.marks[self.numbered[probe]] = 0
        return np.add.reduceat(
            in_probe,
            np.cumsum(self.sizes[candidates]) - self.sizes[candidates],
            dtype=np.int64,
        )

    def _pack(self, members: np.ndarray, depth: int = 0) -> BoundingBox:
        """Bulk-load the tree with median splits, alternating between set size and the dimension with the widest range."""
        points, children = self.points[members], ()
        if len(members) > LEAF_SIZE:
            sort_key = (
                points[:, np.ptp(points, axis=0).argmax()]
                if depth % 2
                else self.sizes[members]
            )
            halves = np.array_split(members[np.argsort(sort_key, kind="stable")], 2)
            children = tuple(self._pack(half, depth + 1) for half in halves)
        return BoundingBox(
            points.max(axis=0), int(self.sizes[members].min()), members, children
        )
