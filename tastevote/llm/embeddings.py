"""Helpers for validating embedding columns and converting them to NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_col: str = "embedding") -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.expr(
        f"coalesce(forall({vector_col}, value -> abs(value) < double('inf')), false)"
    )


def is_nonzero(vector_col: str = "embedding") -> Column:
    """Check that a finite vector has at least one nonzero component."""
    return F.expr(f"exists({vector_col}, value -> value != 0)")


def max_vector_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across `columns`."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 0 for vectors in columns
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix with `dim` columns, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
