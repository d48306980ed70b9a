"""A count-min sketch (Cormode and Muthukrishnan, 2005), partitioned into slices so that no task holds all of it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendlens.functions.randomness import mix64
from lendlens.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
)
from lendlens.llm.packing import (
    pack_bits,
    encode_delta_varint,
    unpack_bits,
    decode_delta_varint,
)

MAX_SLICE_SIZE = 2**24


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a sketch over pairs of 64-bit hashes. Counters saturate at 2, meaning "more than once"."""

    width: int
    depth: int
    slice_size: int

    def _cells(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the row-major counter index for each sketch row and item."""
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return (mix64(high + rows * low) % self.width + rows * self.width).view(
            np.int64
        )

    def _listed(self, indices: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
        indices = np.sort(indices, axis=None)
        slices, cells = np.divmod(
            np.delete(indices, np.flatnonzero(indices[2:] == indices[:-2])),
            self.slice_size,
        )
        offsets = run_offsets(slices)
        return slices[offsets[:-1]], encode_delta_varint(cells, offsets)

    def _have_reached_two(
        self, indices: np.ndarray, totals: pa.ChunkedArray
    ) -> np.ndarray:
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        return unpack_bits(
            totals, np.diff(run_offsets(unique_indices // self.slice_size))
        )[inverse]

    def parts(
        self, high: np.ndarray, low: np.ndarray
    ) -> tuple[np.ndarray, pa.BinaryArray]:
        """Build partial sketches: the slices the items hash to and their counter indices, each listed at most twice."""
        return self._listed(self._cells(high, low))

    def relayed(self, parts: pa.ChunkedArray) -> tuple[np.ndarray, pa.BinaryArray]:
        """Pre-aggregate partial sketches of one wider slice and split the sum into ``parts`` at this slice size."""
        return self._listed(decode_delta_varint(parts)[0])

    def merged(
        self, parts: pa.ChunkedArray, totals: pa.ChunkedArray | None = None
    ) -> pa.BinaryArray:
        """Merge one slice's partial sketches and return, for each, a bitmask of its counters that have reached 2.

        Either ``parts`` covers the whole slice, or it was ``relayed`` and ``totals`` holds the results in slice order.
        """
        cells, offsets = decode_delta_varint(parts)
        is_run_start = run_start_mask(cells, offsets_to_row_indices(offsets))
        if totals is not None:
            return pack_bits(
                self._have_reached_two(cells[is_run_start], totals),
                sizes_to_offsets(is_run_start)[offsets],
            )
        counters = np.zeros(self.slice_size, np.uint32)
        np.add.at(counters, cells, np.uint32(1))
        return pack_bits(
            counters[cells[is_run_start]] > 1, sizes_to_offsets(is_run_start)[offsets]
        )

    def estimates(
        self, high: np.ndarray, low: np.ndarray, totals: pa.ChunkedArray
    ) -> np.ndarray:
        """Return each item's minimum counter, given the ``merged`` totals of these items' parts in slice order."""
        return 1 + self._have_reached_two(self._cells(high, low), totals).min(axis=0)
