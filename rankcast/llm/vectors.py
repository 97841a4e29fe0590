"""Utilities for vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, when

from rankcast.functions.columns import column

PRODUCTS_PER_STEP = 1 << 20


def valid_vector_or_null(name: str) -> Column:
    """Cast a vector to doubles; return null if it is null, empty or zero, or has a null or non-finite component."""
    vector = column(name).cast("array<double>")
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(all_finite & exists(vector, lambda value: value != 0), vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, summing components in order so rounding is identical across tasks."""
    products = np.zeros(len(left_rows))
    batch_size = max(PRODUCTS_PER_STEP // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).cumsum(
            axis=1
        )[:, -1]
    return products
