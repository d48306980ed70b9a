"""Pigeonhole filtering and range joins for finding similar unit vectors.

A cosine similarity of at least c implies a squared distance of at most 2 - 2c. The dimensions are split into blocks,
each with a proportional share of that distance budget, so a similar pair must be within budget in at least one block.
A random rotation first spreads each vector evenly across the blocks. The rotated components are quantised to int8,
with the budgets widened to match, which keeps the shuffle small and makes all tasks agree exactly on the candidates.

Each block's space is partitioned into grid cells. A point is replicated to every cell within half the radius, and a
pair is assigned to the cell containing its midpoint, in the first block where it is within budget. Each candidate is
therefore emitted only once. Every split increases replication, so cells are as large as a task can hold and are
subdivided with a k-d tree inside the task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from lendlens.functions.vectors import squared_distances
from lendlens.llm.arrays import concat_ranges
from lendlens.llm.cliques import NO_CLIQUE

# Standard deviation of a rotated component, in quantisation steps. Clipping outliers to int8 only reduces distances.
CODE_STDDEV = 32
LEAF_ROWS = 128
DISTANCE_BATCH_SIZE = 4_096

Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode_unit_vectors(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Quantise unit vectors to int8 after distance-preserving random sign flips and Hartley transforms."""
    dims = unit_vectors.shape[1]
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, dims)):
        spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
        unit_vectors = spectrum.real - spectrum.imag
    return (
        np.rint(unit_vectors * CODE_STDDEV * math.sqrt(dims))
        .clip(-127, 127)
        .astype(np.int8)
    )


def _split_by_clique(
    cliques: np.ndarray, left: np.ndarray, right: np.ndarray | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each clique in ``left`` larger than a leaf with the non-members to compare it to, then the remainder."""
    clique_ids, sizes = np.unique_counts(cliques[left])
    for clique_id in clique_ids[(clique_ids != NO_CLIQUE) & (sizes > LEAF_ROWS)]:
        members = left[cliques[left] == clique_id]
        left = left[cliques[left] != clique_id]
        yield members, left if right is None else right[cliques[right] != clique_id]
    if len(left):
        yield left, left[:0] if right is None else right


def find_candidate_leaves(
    points: np.ndarray,
    cliques: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    budget: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``left`` into k-d tree leaves and yield each with the ``right`` rows within range of its bounding box.

    In a self-join (``right`` is None), each half is paired with the rows of later halves, unless both belong to the
    same clique.
    """
    coords = np.ascontiguousarray(points.T, np.float32)
    unbounded = ((-np.inf, np.inf),) * points.shape[1]
    stack = [
        (rows, neighbours, np.zeros(len(neighbours), np.float32), unbounded, 0)
        for rows, neighbours in _split_by_clique(cliques, left, right)
    ]
    while stack:
        rows, neighbours, parent_sq_dists, bounds, axis = stack.pop()
        is_clique = (
            cliques[rows[0]] != NO_CLIQUE and (cliques[rows] == cliques[rows[0]]).all()
        )
        if is_clique and not len(neighbours):
            continue
        if len(rows) <= LEAF_ROWS:
            yield rows, neighbours
            continue
        lower, upper = np.split(
            rows[np.argpartition(coords[axis, rows], len(rows) // 2)], [len(rows) // 2]
        )
        for half, sibling_rows in (
            (lower, upper if right is None and not is_clique else upper[:0]),
            (upper, upper[:0]),
        ):
            candidates = np.append(neighbours, sibling_rows)
            extent = (coords[axis, half].min(), coords[axis, half].max())
            values = coords[axis, candidates]
            sq_dists = (values - values.clip(*extent)) ** 2 - (
                values - values.clip(*bounds[axis])
            ) ** 2
            sq_dists[: len(parent_sq_dists)] += parent_sq_dists
            child_bounds = (*bounds[:axis], extent, *bounds[axis + 1 :])
            stack.append(
                (
                    half,
                    candidates[sq_dists <= budget],
                    sq_dists[sq_dists <= budget],
                    child_bounds,
                    (axis + 1) % len(coords),
                )
            )


@dataclass(frozen=True)
class Subspaces:
    """Partitions ``dims``-dimensional codes into blocks. Each block's space is bisected up to ``cuts`` times."""

    dims: int
    min_cosine: float
    block_dims: int
    cuts: int

    @property
    def blocks(self) -> int:
        return math.ceil(self.dims / self.block_dims)

    def _points(self, codes: np.ndarray, block: int) -> np.ndarray:
        return codes[
            :, block * self.dims // self.blocks : (block + 1) * self.dims // self.blocks
        ].astype(np.float64)

    def _budget(self, width: int) -> float:
        """Return the maximum squared distance over ``width`` dimensions, allowing one step of rounding error in each."""
        return width * (CODE_STDDEV * math.sqrt(2 - 2 * self.min_cosine) + 1.001) ** 2

    def _bounds(self, width: int) -> list[np.ndarray]:
        """Return the edges of roughly equal-frequency bins per axis, never much narrower than the replication radius."""
        max_splits = min(
            max(int(math.log2(5 * CODE_STDDEV / math.sqrt(self._budget(width)))), 0),
            62 // width,
        )
        bins_per_axis = (
            2 ** min((self.cuts + width - 1 - axis) // width, max_splits)
            for axis in range(width)
        )
        quantile = NormalDist(0, CODE_STDDEV).inv_cdf
        return [
            np.array(
                [-np.inf, *(round(quantile(step / n)) for step in range(1, n)), np.inf]
            )
            for n in bins_per_axis
        ]

    def cells(self, codes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with every cell that may contain the midpoint between the row and a candidate."""
        points = self._points(codes, block)
        radius = math.sqrt(self._budget(points.shape[1])) / 2
        rows, cells, sq_dists = (
            np.arange(len(points)),
            np.zeros(len(points), np.int64),
            np.zeros(len(points)),
        )
        for axis, bounds in enumerate(self._bounds(points.shape[1])):
            first_bin, last_bin = (
                np.searchsorted(bounds, points[rows, axis] + offset, "right") - 1
                for offset in (-radius, radius)
            )
            bins = concat_ranges(first_bin, last_bin - first_bin + 1)
            rows, cells, sq_dists = (
                np.repeat(values, last_bin - first_bin + 1)
                for values in (rows, cells, sq_dists)
            )
            sq_dists = (
                sq_dists
                + (
                    points[rows, axis]
                    - points[rows, axis].clip(bounds[bins], bounds[bins + 1])
                )
                ** 2
            )
            cells = cells * (len(bounds) - 1) + bins
            rows, cells, sq_dists = (
                values[sq_dists <= radius**2] for values in (rows, cells, sq_dists)
            )
        return rows, cells

    def _range_join(
        self,
        points: np.ndarray,
        cliques: np.ndarray,
        left: np.ndarray,
        right: np.ndarray | None,
    ) -> Iterator[Candidates]:
        """Yield the pairs within the block's budget, comparing each leaf with the rows in range of its bounding box."""
        budget = math.floor(self._budget(points.shape[1]))
        # Two extra columns let one matrix product compute the squared distances. These are small integers, so float32 is exact.
        sq_norms = (points**2).sum(axis=1)
        ones = np.ones(len(points))
        probes = np.column_stack([-2 * points, sq_norms, ones]).astype(np.float32)
        targets = np.column_stack([points, ones, sq_norms]).astype(np.float32)
        for leaf_rows, neighbours in find_candidate_leaves(
            points, cliques, left, right, budget
        ):
            neighbours = (
                np.append(leaf_rows, neighbours) if right is None else neighbours
            )
            for start in range(0, len(neighbours), DISTANCE_BATCH_SIZE):
                batch = neighbours[start : start + DISTANCE_BATCH_SIZE]
                in_range = probes[leaf_rows] @ targets[batch].T <= budget
                if right is None and not start:
                    in_range[:, : len(leaf_rows)] &= ~np.tri(len(leaf_rows), dtype=bool)
                if (has_match := in_range.any(axis=0)).any():
                    yield leaf_rows, batch[has_match], in_range[:, has_match]

    def candidates(
        self,
        codes: np.ndarray,
        cliques: np.ndarray,
        left: np.ndarray,
        right: np.ndarray | None,
        block: int,
        cell: int,
    ) -> Iterator[Candidates]:
        """Yield this cell's candidate pairs between ``left`` and ``right``, or within ``left`` if ``right`` is None.

        Each result holds two arrays of row indices and a boolean matrix marking the pairs between them. Pairs in the
        same clique and pairs whose full codes exceed the total distance budget are excluded.
        """
        points = self._points(codes, block)
        bounds = self._bounds(points.shape[1])
        bins = np.unravel_index(cell, [len(axis_bounds) - 1 for axis_bounds in bounds])
        for rows, columns, mask in self._range_join(points, cliques, left, right):
            mask &= np.not_equal.outer(cliques[rows], cliques[columns]) | (
                cliques[columns] == NO_CLIQUE
            )
            mask &= squared_distances(
                codes[rows] * 1.0, codes[columns] * 1.0
            ) <= self._budget(self.dims)
            has_match = mask.any(axis=1), mask.any(axis=0)
            rows = rows[has_match[0]]
            columns = columns[has_match[1]]
            mask = mask[np.ix_(*has_match)]
            for values, axis_bounds, bin_idx in zip(points.T, bounds, bins):
                if len(axis_bounds) > 2 and mask.any():
                    midpoints = np.add.outer(values[rows], values[columns]) / 2
                    mask &= (axis_bounds[bin_idx] <= midpoints) & (
                        midpoints < axis_bounds[bin_idx + 1]
                    )
            for earlier_block in range(block):
                if mask.any():
                    block_points = self._points(
                        codes[rows], earlier_block
                    ), self._points(codes[columns], earlier_block)
                    mask &= squared_distances(*block_points) > self._budget(
                        block_points[0].shape[1]
                    )
            if mask.any():
                yield rows, columns, mask
