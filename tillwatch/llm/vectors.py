"""Validation of embedding columns, and NumPy helpers for processing them in tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import exists, forall, when

from tillwatch.functions.columns import ColumnOrName, as_column, is_finite


def valid_vector_or_null(vector: ColumnOrName) -> Column:
    """Cast a vector to doubles; return null if it is zero or has a null or non-finite component."""
    values = as_column(vector).cast("array<double>")
    return when(
        forall(values, is_finite) & exists(values, lambda value: value != 0), values
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=-1, keepdims=True))


def nearest_orthonormal_matrix(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows or columns, whichever are fewer."""
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
