"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Each document gets a sort key of 32 hex digits: a hash of its text followed by a hash of its id. A probe is a key
prefix, and a single aggregation computes the exact byte and row counts below all current probes. If no probe is
close enough to a splitter's target, the interval containing the target is refined. Only keys and sizes are
scanned until all splitters converge; the documents are then shuffled once.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.llm.columns import get_shuffle_partitions, unpack_struct
from lendlens.runtime import materialize

TEXT_DIGITS = 16
DIGITS_PER_REFINEMENT = 2


@dataclass(frozen=True, order=True)
class Splitter:
    """A range boundary in key order, with the exact row and byte counts below it."""

    rows: int
    size: int
    key: str


@dataclass(frozen=True, order=True)
class _KeyInterval:
    """The key range between two adjacent probes. All of its keys start with ``prefix``."""

    start: Splitter
    end: Splitter
    prefix: str
    largest_row: int


def _array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single string, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _search_sorted(key: Column, bounds: Sequence[str]) -> Column:
    """Binary search the ascending ``bounds`` for the index of the last one <= ``key``, or 0 if there is none."""
    bounds_array = _array_literal(bounds, "string")
    steps = _array_literal(
        [2**power for power in range(len(bounds).bit_length(), -1, -1)], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds_array, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _refine_intervals(
    keys_df: DataFrame, parents: Sequence[_KeyInterval], digits: int
) -> list[_KeyInterval]:
    """Split each interval at up to ``16 ** digits`` evenly spaced probes and count the rows and bytes below each."""
    parent = _search_sorted(F.col("key"), [interval.start.key for interval in parents])
    prefix = _array_literal([interval.prefix for interval in parents], "string")[
        F.col("parent")
    ]
    in_range_df = keys_df.withColumn("parent", parent).where(
        F.startswith("key", prefix)
    )
    histogram_df = in_range_df.groupBy(
        "parent", F.left("key", F.length(prefix) + digits)
    ).agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size"))
    cursors = [interval.start for interval in parents]
    intervals = []
    for parent_idx, _, min_key, max_key, row_count, size, max_row_size in sorted(
        histogram_df.collect()
    ):
        start = Splitter(cursors[parent_idx].rows, cursors[parent_idx].size, min_key)
        cursors[parent_idx] = Splitter(
            start.rows + row_count, start.size + size, max_key + "0"
        )
        intervals.append(
            _KeyInterval(
                start,
                cursors[parent_idx],
                commonprefix([min_key, max_key]),
                max_row_size,
            )
        )
    return intervals


def find_splitters(keys_df: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Return the start boundaries of ``len(tolerances)`` key ranges of equal total ``size``.

    Each boundary is within its tolerance (a fraction of the total bytes) or one document of its target. A group of
    duplicate texts is split only if neither of its ends meets that bound. Each iteration collects at most a few
    hundred counts per unresolved splitter.
    """
    origin = Splitter(0, 0, "")
    intervals = _refine_intervals(
        keys_df,
        [_KeyInterval(origin, origin, "", 0)],
        math.ceil(math.log(4 * len(tolerances), 16)),
    )
    splitters = [origin] * len(tolerances)
    total_size = intervals[-1].end.size if intervals else 0
    unresolved = list(range(1, len(tolerances))) if intervals else []
    while unresolved:
        to_refine = {}
        for idx in unresolved:
            target = total_size * idx // len(tolerances)
            enclosing = intervals[
                bisect_right(
                    intervals, target, key=lambda interval: interval.start.size
                )
                - 1
            ]
            error, splitters[idx] = min(
                (abs(bound.size - target), bound)
                for bound in (enclosing.start, enclosing.end)
            )
            is_single_text = len(enclosing.prefix) >= TEXT_DIGITS
            is_single_key = len(enclosing.prefix) == 2 * TEXT_DIGITS
            if (
                error > tolerances[idx] * total_size
                and not is_single_key
                and not (is_single_text and error <= enclosing.largest_row)
            ):
                to_refine[idx] = enclosing
        unresolved = list(to_refine)
        if unresolved:
            intervals = _refine_intervals(
                keys_df, sorted(set(to_refine.values())), DIGITS_PER_REFINEMENT
            )
    return splitters


def shard_by_bytes(
    docs_df: DataFrame,
    num_shards: int,
    tolerance: float = 0.002,
    seed: int = 0,
    carry: Sequence[str | Column] = ("*",),
) -> DataFrame:
    """Assign documents to ``num_shards`` shards of nearly equal byte size, in a random order determined by ``seed``.

    Returns the ``carry`` columns plus ``size`` (UTF-8 bytes of the text plus 1), a zero-based ``shard`` and
    ``slot``, the contiguous zero-based position within the shard. These overwrite columns of the same name. Each
    boundary is within ``tolerance`` (a fraction of a shard's bytes) or one document of its ideal position. Duplicate
    texts get adjacent slots and are split by id only if a boundary could not otherwise meet that bound.

    Each shard is divided into enough key ranges to use all shuffle partitions. Each range is sorted by its own task
    and takes its slot offset from the histogram, which avoids sending a whole shard through a single task.

    Every row is assigned, and a null text has size 1. Null and duplicate ids are allowed; rows with the same id and
    text stay together. Small inputs can leave some shards empty, and an empty input returns no rows. Texts are never
    split, so a very long one can make its shard exceed the target by up to its own size.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = F.col("text").cast("string")
    doc_id = F.col("doc_id").cast("long")
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), column)), TEXT_DIGITS, "0")
        for column in (text, doc_id)
    )
    key = F.concat(*hashes).alias("key")
    size = (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size")

    ranges_per_shard = math.ceil(get_shuffle_partitions(docs_df) / num_shards)
    # Splitters within a shard only balance the tasks, so they may be off by a quarter of a range.
    range_tolerance = 0.25 / (num_shards * ranges_per_shard)
    tolerances = [
        min(tolerance / num_shards, range_tolerance),
        *[range_tolerance] * (ranges_per_shard - 1),
    ] * num_shards
    starts = sorted(find_splitters(materialize(docs_df.select(key, size)), tolerances))
    slot_offsets = [
        start.rows - starts[idx - idx % ranges_per_shard].rows
        for idx, start in enumerate(starts)
    ]

    keyed_df = docs_df.select(F.struct(*carry).alias("row"), key, size)
    keyed_df = keyed_df.withColumn(
        "range", _search_sorted(F.col("key"), [start.key for start in starts])
    )
    position = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return unpack_struct(
        keyed_df.repartitionById(len(starts), "range"),
        "row",
        size=F.col("size"),
        shard=F.floor(F.col("range") / ranges_per_shard).cast("int"),
        slot=_array_literal(slot_offsets, "long")[F.col("range")] + position,
    )
