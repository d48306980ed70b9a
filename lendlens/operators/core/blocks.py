"""Distributed aggregation of NumPy results over all rows of a table.

MLlib scans the data once per model and iteration. When many small models train on the same rows
(k-means restarts, candidate features), this module computes all their sums in a single scan. Rows stay
on the executors as one block per Arrow batch; only model-sized state and sums cross the network. Blocks
are stored in an RDD, which supports tree aggregation and avoids query planning on every scan.
Blocks, state and sums are plain data (arrays, lists and dictionaries), never objects from this package.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame

# Approximate number of partial results merged per node at each level of a tree aggregation.
FAN_IN = 10
# Fan-in for results of a few kilobytes, where an extra tree level costs more than it saves.
SMALL_FAN_IN = 64
# Importing NumPy, Arrow and Spark creates many more objects than this; a bare interpreter has far fewer.
GC_FREEZE_THRESHOLD = 10_000


def as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric Arrow columns to a float64 matrix."""
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    return np.column_stack(columns).astype(np.float64, copy=False)


def map_batches(
    df: DataFrame,
    convert: Callable[[pa.RecordBatch], Any],
    num_partitions: int | None = None,
) -> RDD:
    """Map each non-empty Arrow batch of ``df`` to a Python object, repartitioning if ``num_partitions`` is given."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch({"packed": [pickle.dumps(convert(batch))]})

    packed_df = df.mapInArrow(serialize_batches, "packed binary")
    return (
        packed_df.repartition(num_partitions) if num_partitions else packed_df
    ).rdd.map(lambda row: pickle.loads(row.packed))


def _add(left: Any, right: Any) -> Any:
    if isinstance(left, list | tuple):
        return [_add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def _merge_non_null(merge: Callable[[Any, Any], Any], left: Any, right: Any) -> Any:
    if left is None or right is None:
        return right if left is None else left
    return merge(left, right)


def _freeze_imported_objects() -> None:
    """Exclude imported modules from garbage collection, once per worker.

    Workers run the garbage collector after every task, and traversing those modules takes longer than a short scan.
    """
    if gc.get_freeze_count() < GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def tree_merge(
    partials: RDD, merge: Callable[[Any, Any], Any] = _add, fan_in: int = FAN_IN
) -> Any:
    """Merge partial results on the executors, summing by default. Return ``None`` if the RDD is empty."""
    combine = partial(_merge_non_null, merge)
    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), fan_in))
    return partials.treeAggregate(None, combine, combine, depth)


class _LocalBlocks:
    """The blocks of a single partition, scanned locally within its task."""

    in_task = True

    def __init__(self, blocks: Iterator[Any]):
        self._blocks = list(blocks)

    def update(self, transform: Callable[[Any], Any]) -> None:
        self._blocks = list(map(transform, self._blocks))

    def total(self, kernel: Callable[[Any, Any], Any], state: Any = None) -> Any:
        return reduce(_add, (kernel(block, state) for block in self._blocks))


class Blocks:
    """Rows stored as NumPy blocks and cached on the executors for the duration of a ``with`` statement."""

    in_task = False

    def __init__(self, blocks: RDD, fan_in: int = FAN_IN):
        self._blocks, self._fan_in = blocks, fan_in

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str | Column]) -> Self:
        """Build dense matrix blocks from numeric columns."""
        return cls(
            map_batches(
                df.select(*columns).toDF(*map(str, range(len(columns)))), as_matrix
            )
        )

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def map(self, transform: Callable[[Any], Any]) -> "Blocks":
        """Return new blocks with ``transform`` applied to each one."""
        return Blocks(self._blocks.map(transform))

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Apply ``transform`` to each block and replace the cached blocks with the result."""
        previous, self._blocks = self._blocks, self._blocks.map(transform).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._blocks.count()
        previous.unpersist()

    def iterate(self, fit: Callable[["Blocks"], Any]) -> Any:
        """Run an iterative ``fit`` that calls ``total`` and ``update`` on the cached blocks, and return its result.

        With a single partition, the whole fit runs inside one task to avoid launching a job per scan.
        """
        if self._blocks.getNumPartitions() == 1:
            return self._blocks.mapPartitions(
                lambda partition: [fit(_LocalBlocks(partition))]
            ).collect()[0]
        with self:
            return fit(self)

    def merged(self, merge: Callable[[Any, Any], Any]) -> Any:
        """Reduce all blocks to one. Intended for blocks that have been mapped to summaries."""
        return tree_merge(self._blocks, merge)

    def total(self, kernel: Callable[[Any, Any], Any], state: Any = None) -> Any:
        """Sum ``kernel(block, state)`` over all blocks. Results may be arrays, numbers or nested lists of them."""

        def scan_partition(blocks: Iterator[Any]) -> Iterator[Any]:
            _freeze_imported_objects()
            return (kernel(block, broadcast_state.value) for block in blocks)

        broadcast_state = self._blocks.context.broadcast(state)
        try:
            return tree_merge(
                self._blocks.mapPartitions(scan_partition), fan_in=self._fan_in
            )
        finally:
            broadcast_state.destroy()
