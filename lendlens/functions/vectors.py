"""The bridge between numeric columns and NumPy, for per-row algebra that is too wide for expressions."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def expit(log_odds: np.ndarray) -> np.ndarray:
    """The sigmoid, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def require_no_missing(rows: np.ndarray) -> np.ndarray:
    """The rows themselves, or an error if any value is missing."""
    if np.isnan(rows).any():
        raise ValueError("Fill or drop the missing numbers first.")
    return rows


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance from every row to every point."""
    distances = rows @ (-2 * points.T)
    distances += (points**2).sum(axis=1)
    distances += (rows**2).sum(axis=1, keepdims=True)
    return np.maximum(distances, 0.0, out=distances)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def apply_batched(
    function: Callable[[np.ndarray], np.ndarray],
    inputs: Sequence[str | Column],
    returns: str,
) -> Column:
    """Apply ``function`` to batches of rows given as a matrix. It returns one value, or one row, per row."""
    width = len(inputs)

    @F.arrow_udf(returns)
    def apply(rows: pa.Array) -> pa.Array:
        result = function(
            rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        )
        return pa.array(result) if result.ndim == 1 else to_list_array(result)

    return apply(F.array(*inputs).cast("array<double>"))
