"""Branch and bound on decomposed vectors (BOND; de Vries, Mamoulis, Nes and Kersten, 2002).

Vectors are stored in a columnar layout, and a query scans dimensions in descending order of its absolute weights.
Per-column min/max statistics bound the contribution of the remaining dimensions, so candidates that can no longer
reach the top k are pruned before the next dimensions are scanned.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np

DIMS_PER_STEP = 8
# Above this fraction of candidate rows, a full column scan is cheaper than gathering individual rows.
DENSE_SCAN_FRACTION = 0.2
# Score dtypes, fastest first, each mapped to a magnitude up to which it represents integers exactly.
EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}


class Hits(NamedTuple):
    """Top rows per score window as parallel arrays. ``read`` is the number of candidate values scanned."""

    window: np.ndarray
    row: np.ndarray
    score: np.ndarray
    read: int


def _suffix_sums(contributions: np.ndarray) -> list[int]:
    """Return suffix sums: entry ``i`` is the total contribution remaining after scanning ``i`` dimensions."""
    return list(accumulate(contributions[::-1].tolist(), initial=0))[::-1]


def _in_any_span(scores: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a boolean mask of scores within any span. Most spans overlap, so they are merged first."""
    merged = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(high, merged[-1][1])
        else:
            merged.append([low, high])
    return reduce(
        np.logical_or, ((scores >= low) & (scores <= high) for low, high in merged)
    )


@dataclass(frozen=True)
class ColumnBlock:
    """Integer vectors in columnar layout, stored in a dtype that keeps inner products with the queries exact."""

    columns: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, queries: np.ndarray) -> Self:
        # By Cauchy-Schwarz, no partial inner product exceeds the product of the two norms.
        score_bound = np.prod(
            [
                np.linalg.norm(vectors, axis=-1).max(initial=1)
                for vectors in (rows, queries)
            ]
        )
        dtype = next(
            dtype
            for dtype, limit in EXACT_INTEGER_LIMITS.items()
            if score_bound < limit
        )
        return cls(
            np.ascontiguousarray(rows.T, dtype), rows.min(axis=0), rows.max(axis=0)
        )

    def best_within(
        self, query: np.ndarray, eligible: np.ndarray, windows: np.ndarray, k: int
    ) -> Hits:
        """Return the top ``k`` eligible rows by inner product within each score window ``(floor, ceiling)``.

        Ties are broken by row order. Once ``k`` rows are guaranteed to score within a window, its floor is raised
        to the lower bound on the k-th best score.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        weights = query[order].astype(self.columns.dtype)
        extremes = (query * self.least)[order], (query * self.greatest)[order]
        min_remaining = _suffix_sums(np.minimum(*extremes))
        max_remaining = _suffix_sums(np.maximum(*extremes))
        floors, ceilings = windows.T.tolist()

        rows = np.flatnonzero(eligible)
        scores, values_read = np.zeros(len(rows), self.columns.dtype), 0
        for start in range(0, len(order), DIMS_PER_STEP):
            end = min(start + DIMS_PER_STEP, len(order))
            if len(rows) > DENSE_SCAN_FRACTION * len(eligible):
                scores += (weights[start:end] @ self.columns[order[start:end]])[rows]
            else:
                scores += (
                    weights[start:end] @ self.columns[np.ix_(order[start:end], rows)]
                )
            values_read += len(rows) * (end - start)

            for window, ceiling in enumerate(ceilings):
                low = floors[window] - min_remaining[end]
                high = ceiling - max_remaining[end]
                if (
                    low <= high
                    and len(guaranteed := scores[(scores >= low) & (scores <= high)])
                    >= k
                ):
                    floors[window] = (
                        int(np.partition(guaranteed, -k)[-k]) + min_remaining[end]
                    )
            feasible_spans = [
                (floor - max_remaining[end], ceiling - min_remaining[end])
                for floor, ceiling in zip(floors, ceilings)
            ]
            if not (mask := _in_any_span(scores, feasible_spans)).all():
                rows, scores = rows[mask], scores[mask]

        ranking = np.argsort(-scores, kind="stable")
        rows, scores = rows[ranking], scores[ranking].astype(np.int64)
        in_window = np.array(
            [
                (scores >= floor) & (scores <= ceiling)
                for floor, ceiling in zip(floors, ceilings)
            ]
        )
        window, positions = np.nonzero(in_window & (in_window.cumsum(axis=1) <= k))
        return Hits(window, rows[positions], scores[positions], values_read)
