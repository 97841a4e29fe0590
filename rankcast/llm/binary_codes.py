"""Binary quantisation of randomly rotated unit vectors (RaBitQ, Gao and Long 2024).

Each code stores the sign bits of the rotated vector and has a correction factor: the inner product of the vector
and its quantised unit vector. Dividing by this factor makes inner product estimates unbiased, and the factor also
determines their error bound.
"""

from __future__ import annotations

import math

import numpy as np


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation whose output dimension is rounded up to a multiple of 64."""
    num_bits = 64 * math.ceil(dimensions / 64)
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).standard_normal(
            (num_bits, dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor for each row."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_inner_products(
    codes: np.ndarray, factors: np.ndarray, rotated_queries: np.ndarray
) -> np.ndarray:
    """Return unbiased inner product estimates between every encoded vector and every rotated query vector."""
    signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
    scaled_signs = signs / (factors[:, None] * math.sqrt(signs.shape[1])).astype(
        np.float32
    )
    return scaled_signs @ rotated_queries.T.astype(np.float32)


def error_bound(
    factors: np.ndarray, num_bits: int, min_cosine: float, risk: float
) -> np.ndarray:
    """Bound the underestimation of a true similarity of at least ``min_cosine``, with failure probability ``risk``.

    The error is a known multiple of one coordinate of a random unit vector, which has a sub-Gaussian tail.
    """
    error_scale = np.sqrt(np.maximum(1 - factors**2, 0) * (1 - min_cosine**2)) / factors
    return error_scale * math.sqrt(-2 * math.log(risk) / (num_bits - 1)) + 1e-5
