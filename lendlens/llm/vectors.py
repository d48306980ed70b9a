"""Embedding vectors as columns and as matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.functions.numeric import is_true
from lendlens.llm.arrays import whole

# Below this squared length, all inner products and squared distances fit a long.
MAX_SQUARED_NORM = 2**60


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, and none of its components is null, NaN or infinite."""
    return is_true(F.forall(vector, lambda component: F.abs(component) < math.inf))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more finite vectors of equal length as rows of doubles."""
    values = whole(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), len(values) // len(vectors))


def quantise(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """``matrix_of`` with each component x as the integer floor(scale * x)."""
    steps = np.floor(scale * to_matrix(vectors))
    if not np.einsum("ij,ij->i", steps, steps).max() < MAX_SQUARED_NORM:
        raise OverflowError(
            f"At a scale of {scale}, a vector is too large for exact integer arithmetic."
        )
    return steps.astype(np.int64)
