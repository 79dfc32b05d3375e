"""Helpers for validating vector columns and converting them to NumPy matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName
from wickline.functions.numbers import is_finite


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Check that the vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda value: is_finite(value.cast("double"))), F.lit(False)
    )


def quantise_vector(vector: ColumnOrName, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down to an integer."""
    return F.transform(vector, lambda value: F.floor(value.cast("double") * scale))


def pad_vector(vector: ColumnOrName, width: int) -> Column:
    """Right-pad the vector with zeros to length ``width``."""
    return F.concat(vector, F.array_repeat(F.lit(0), width - F.size(vector)))


def get_max_dimension(df: DataFrame, vector: ColumnOrName) -> int:
    """Return the largest vector dimension in the column, or 0 if there are no vectors."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors of length ``width`` to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), width)
