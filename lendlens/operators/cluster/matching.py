"""Align the arbitrary cluster labels of two clusterings of the same rows."""

import numpy as np
from pyspark.sql import Column, DataFrame


def build_contingency_table(
    df: DataFrame, first: Column, second: Column, k: int
) -> np.ndarray:
    """Count rows for each pair of cluster labels in ``range(k)``. Rows with a null label are excluded."""
    counts = np.zeros((k, k), np.int64)
    for left, right, n in (
        df.groupBy(first.alias("first"), second.alias("second"))
        .count()
        .dropna()
        .collect()
    ):
        counts[left, right] = n
    return counts


def solve_assignment(counts: np.ndarray) -> np.ndarray:
    """Return the column assigned to each row in a maximum-weight matching of a square matrix.

    Uses the Hungarian method with shortest augmenting paths (Jonker and Volgenant, 1987), in cubic time. Rows are
    added one at a time. Row and column potentials keep reduced costs non-negative, and zero for matched cells.
    """
    size = len(counts)
    costs = (counts.max(initial=0) - counts).astype(np.float64)
    row_to_col = np.full(size, -1)
    col_to_row = np.full(size, -1)
    for start in range(size):
        distance = costs[start].copy()
        predecessor = np.full(size, start)
        visited = np.zeros(size, bool)
        while col_to_row[column := np.where(visited, np.inf, distance).argmin()] >= 0:
            visited[column] = True
            candidate_distance = distance[column] + costs[col_to_row[column]]
            predecessor[candidate_distance < distance] = col_to_row[column]
            distance = np.minimum(distance, candidate_distance)

        potential_delta = distance[column] - distance[visited]
        costs[start] -= distance[column]
        costs[col_to_row[visited]] -= potential_delta[:, None]
        costs[:, visited] += potential_delta
        while column >= 0:
            row = predecessor[column]
            col_to_row[column], row_to_col[row], column = row, column, row_to_col[row]
    return row_to_col


def agreement(counts: np.ndarray) -> float | None:
    """Return the fraction of rows that agree under optimal label matching, given ``build_contingency_table`` output."""
    return (
        float(np.trace(counts[:, solve_assignment(counts)]) / counts.sum())
        if counts.any()
        else None
    )
