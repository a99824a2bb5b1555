"""Shared helpers for embedding operators: vector validation and double-precision L2 norms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import ArrowColumn, unpack_list_array


def valid_vector_or_null(df: DataFrame, column: str) -> Column:
    """Return the vector, or null if it is null, empty or all zeros, or has a null or non-finite component."""
    is_float32 = df.select(column).dtypes[0][1] == "array<float>"
    vector = F.col(column) if is_float32 else F.col(column).cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def vector_matrix(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Convert valid vectors of equal dimension to a float64 matrix, and return it with its row norms.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    matrix = unpack_list_array(column)[0].astype(np.float64).reshape(len(column), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def unit_vectors(column: ArrowColumn) -> np.ndarray:
    """L2-normalise valid vectors of equal dimension."""
    matrix, norms = vector_matrix(column)
    return matrix / norms[:, None]
