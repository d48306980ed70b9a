"""Deduplication of repeated word windows, using a count-min sketch as a pre-filter for exact grouping.

Documents are partitioned into blocks of a few megabytes. The text is shuffled once and read in three passes:

1. Each block builds a sketch of its windows. The global sketch grows with the corpus, so it stays distributed:
   its counters are partitioned into slices, a task sums the partial counts of all blocks for one slice, and each
   block receives the totals of the counters that it updated.
2. A window whose minimum counter is 1 is guaranteed to be unique. The remaining candidates are grouped by a 128-bit
   fingerprint: first within each block, so that a frequent passage is shuffled once per block, then across blocks.
3. Each block removes the words covered by windows that are not the first occurrence in their group.

The numbers of blocks, slices and buckets all grow with the corpus, so an all-to-all exchange does not scale. Both
aggregations use a butterfly network: at each hop, a relay combines messages from a few senders and splits the result
into finer partitions for a few receivers.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lendlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
)
from lendlens.llm.columns import select_id_and_text
from lendlens.llm.count_min import MAX_SLICE_SIZE, CountMinSketch
from lendlens.llm.packing import encode_delta_varint, decode_delta_varint
from lendlens.llm.words import WordSequences

SKETCH_PARTS_SCHEMA = "receiver int, sender int, counters binary"
CANDIDATES_SCHEMA = "receiver int, sender int, windows binary, starts binary"
REPEATS_SCHEMA = "sender int, starts binary"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, text string"
WINDOW_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
TIEBREAKER_BITS = 31
BLOCKS_PER_TASK = 16
# Maximum fan-out per hop. With more receivers, per-row overhead would outweigh the payload of a block's messages.
MOST_PARTNERS = 8_192

Key = tuple[pa.Scalar, ...]


@dataclass(frozen=True)
class ButterflyNetwork:
    """A butterfly topology whose node ids have one digit per hop. Each hop replaces its digit with the routing key."""

    partners: int
    hops: int

    @classmethod
    def spanning(cls, min_nodes: int, max_fan_out: int) -> Self:
        hops = max(math.ceil(math.log(min_nodes, max_fan_out)), 1)
        return cls(math.ceil(min_nodes ** (1 / hops)), hops)

    @property
    def members(self) -> int:
        return self.partners**self.hops

    def addresses(
        self, sender: pa.Scalar, hop: int, digits: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        sender_id = sender.as_py()
        stride = self.partners**hop
        receivers = sender_id + (digits - sender_id // stride % self.partners) * stride
        return {
            "receiver": receivers.astype(np.int32),
            "sender": pa.repeat(sender, len(digits)),
        }


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [("doc_id", "ascending"), ("tie", "ascending"), ("text", "ascending")]
    )


def _flag_repeated_windows(
    candidates: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate windows, their row offsets and a mask of repeats. Row order breaks ``doc_id`` ties."""
    windows, offsets = from_binary_array(candidates["windows"], WINDOW_DTYPE)
    order = np.lexsort((windows["doc_id"], windows["low"], windows["high"]))
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = ~run_start_mask(windows["high"][order], windows["low"][order])
    return windows, offsets, is_repeat


@dataclass(frozen=True)
class _ButterflyExchange:
    """Runs the shuffles of a butterfly network, each with ``tasks`` partitions."""

    hops: int
    tasks: int

    def dealt(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group by ``id_col``, assigning groups to partitions round-robin, which balances better than hashing."""
        return df.repartitionById(self.tasks, F.col(id_col)).groupBy(id_col)

    def answers(
        self,
        messages: DataFrame,
        relay: Callable,
        reply: Callable,
        schema: str,
        hop: int = 1,
    ) -> GroupedData:
        """Forward messages over the remaining hops with ``relay``, and return the ``reply`` rows grouped by sender."""
        received = self.dealt(messages, "receiver")
        if hop == self.hops:
            return self.dealt(
                received.applyInArrow(
                    lambda key, rows: reply(hop, key, rows, None), schema
                ),
                "sender",
            )
        relayed = received.applyInArrow(
            lambda key, rows: relay(hop, key, rows), messages.schema
        )
        cogrouped = received.cogroup(
            self.answers(relayed, relay, reply, schema, hop + 1)
        )
        return self.dealt(
            cogrouped.applyInArrow(
                lambda key, rows, replies: reply(hop, key, rows, replies), schema
            ),
            "sender",
        )


@dataclass(frozen=True)
class _DedupPasses:
    """Per-group functions that process a document block, a sketch slice or a fingerprint bucket."""

    width: int
    net: ButterflyNetwork
    sketch: CountMinSketch

    def _sketch_at(self, hop: int) -> CountMinSketch:
        return replace(
            self.sketch,
            slice_size=self.sketch.slice_size
            * self.net.partners ** (self.net.hops - 1 - hop),
        )

    def _windows(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's windows in order, and the word offset of each within the block."""
        block = _sort_block(block)
        words = WordSequences.of(block["text"])
        starts, offsets = words.windows(self.width)
        windows = np.empty(len(starts), WINDOW_DTYPE)
        windows["high"], windows["low"] = words.window_hashes(
            starts, self.width, lanes=2
        )
        windows["doc_id"] = np.repeat(
            block["doc_id"].fill_null(2**63 - 1).to_numpy(), np.diff(offsets)
        )
        return windows, starts

    def sketch_block(self, key: Key, block: pa.Table) -> pa.Table:
        windows, _ = self._windows(block)
        slices, counters = self._sketch_at(0).parts(windows["high"], windows["low"])
        return pa.table({**self.net.addresses(key[0], 0, slices), "counters": counters})

    def relay_parts(self, hop: int, key: Key, parts: pa.Table) -> pa.Table:
        slices, counters = self._sketch_at(hop).relayed(parts["counters"])
        return pa.table(
            {**self.net.addresses(key[0], hop, slices), "counters": counters}
        )

    def merge_slice(
        self, hop: int, _: Key, parts: pa.Table, replies: pa.Table | None
    ) -> pa.Table:
        if replies is None:
            counters = self.sketch.merged(parts["counters"])
        else:
            counters = self._sketch_at(hop).merged(
                parts["counters"], replies.sort_by("receiver")["counters"]
            )
        return parts.drop_columns("counters").append_column("counters", counters)

    def _by_bucket(
        self, hop: int, key: Key, windows: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        buckets = (
            windows["low"] // self.net.partners**hop % self.net.partners
        ).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        payload = {
            "windows": to_binary_array(windows[order], offsets),
            "starts": encode_delta_varint(starts[order], offsets),
        }
        return pa.table(
            self.net.addresses(key[0], hop, buckets[order][offsets[:-1]]) | payload
        )

    def find_suspects(self, key: Key, block: pa.Table, totals: pa.Table) -> pa.Table:
        """Return the block's candidate duplicate windows, partitioned by bucket.

        Repeats within the block need no fingerprint and are routed to a negative bucket id reserved for this block.
        """
        (windows, starts), counters = (
            self._windows(block),
            totals.sort_by("receiver")["counters"],
        )
        estimates = self._sketch_at(0).estimates(
            windows["high"], windows["low"], counters
        )
        windows = windows[estimates > 1]
        starts = starts[estimates > 1]

        order = np.lexsort((windows["low"], windows["high"]))
        is_first = np.empty(len(order), bool)
        is_first[order] = run_start_mask(windows["high"][order], windows["low"][order])
        candidates = self._by_bucket(0, key, windows[is_first], starts[is_first])
        repeats = starts[~is_first]
        local_row = [
            [-1 - key[0].as_py()],
            [key[0].as_py()],
            [b""],
            encode_delta_varint(repeats, np.array([0, len(repeats)])),
        ]
        return pa.concat_tables(
            [candidates, pa.table(local_row, schema=candidates.schema)]
        )

    def relay_suspects(self, hop: int, key: Key, candidates: pa.Table) -> pa.Table:
        """Forward the first occurrence of each fingerprint, using its index in this relay's windows as its start."""
        windows, _, is_repeat = _flag_repeated_windows(candidates.sort_by("sender"))
        return self._by_bucket(
            hop, key, windows[~is_repeat], np.flatnonzero(~is_repeat)
        )

    def find_repeats(
        self, _: int, key: Key, candidates: pa.Table, replies: pa.Table | None
    ) -> pa.Table:
        if key[0].as_py() < 0:
            return candidates.select(["sender", "starts"])
        candidates = candidates.sort_by("sender")
        (_, offsets, is_repeat), (starts, _) = _flag_repeated_windows(
            candidates
        ), decode_delta_varint(candidates["starts"])
        if replies is not None:
            is_repeat[decode_delta_varint(replies["starts"])[0]] = True
        offsets = sizes_to_offsets(is_repeat)[offsets]
        repeats = pa.table(
            {
                "sender": candidates["sender"],
                "starts": encode_delta_varint(starts[is_repeat], offsets),
            }
        )
        return repeats.filter(np.diff(offsets) > 0)

    def remove(self, block: pa.Table, repeats: pa.Table) -> pa.Table:
        block = _sort_block(block)
        words = WordSequences.of(block["text"])
        starts, _ = decode_delta_varint(repeats["starts"])
        coverage_deltas = np.zeros(len(words.ids) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.width] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        doc_indices = offsets_to_row_indices(words.offsets)
        runs = np.append(
            np.flatnonzero(run_start_mask(is_removed, doc_indices)), len(is_removed)
        )
        span_starts = runs[:-1][is_removed[runs[:-1]]]
        span_ends = runs[1:][is_removed[runs[:-1]]]
        doc_starts = words.offsets[doc_indices[span_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        kept_offsets = sizes_to_offsets(~is_removed)[words.offsets]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_offsets),
                "spans": to_list_array(
                    spans, np.searchsorted(span_starts, words.offsets)
                ),
                "text": pc.binary_join(
                    to_list_array(
                        words.vocabulary.take(words.ids[~is_removed]), kept_offsets
                    ),
                    " ",
                ),
            }
        )


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 20,
    depth: int = 2,
    counters_per_byte: float = 1.5,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same text. Windows are matched
    against the input, before any removal. Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based word offsets, end exclusive) and ``text`` (the remaining words joined by spaces) for each row.

    The sketch has ``depth`` rows, each with ``counters_per_byte`` counters per byte of the corpus. It can only
    overestimate, so its size affects performance but never the result. Fingerprints have no false negatives, and
    the probability of any collision among 10^13 windows is about 10^-13.

    Null and empty texts produce an empty text, and texts shorter than a window keep all their words. Each row is a
    separate document, so duplicate rows have their words removed. Null ids sort last, and ties on ``doc_id`` are
    broken by a hash of the text. A block holds about ``block_bytes``, or a single longer text. Empty input returns
    no rows. Other columns are ignored.
    """
    docs = select_id_and_text(docs)
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 1
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_counters = math.ceil(total_bytes * counters_per_byte)
    min_blocks = math.ceil(
        max(total_bytes / block_bytes, depth * num_counters / MAX_SLICE_SIZE, cores)
    )
    network = ButterflyNetwork.spanning(min_blocks, MOST_PARTNERS)
    passes = _DedupPasses(
        width,
        network,
        CountMinSketch(
            num_counters, depth, math.ceil(depth * num_counters / network.members)
        ),
    )
    exchange = _ButterflyExchange(
        network.hops,
        max(min(network.members, 8 * cores), network.members // BLOCKS_PER_TASK),
    )

    # Blocks are range partitions of the tiebreaker hash, so block ids break doc_id ties in the same order as the hash.
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text"), 64 - TIEBREAKER_BITS
    )
    block_id = F.shiftright(F.col("tie") * network.members, TIEBREAKER_BITS).cast("int")
    blocks = exchange.dealt(
        docs.withColumn("tie", tiebreaker).withColumn("block", block_id), "block"
    )

    parts = blocks.applyInArrow(
        lambda key, rows: passes.sketch_block(key, rows), SKETCH_PARTS_SCHEMA
    )
    with_totals = blocks.cogroup(
        exchange.answers(
            parts, passes.relay_parts, passes.merge_slice, SKETCH_PARTS_SCHEMA
        )
    )
    candidates = with_totals.applyInArrow(
        lambda key, rows, totals: passes.find_suspects(key, rows, totals),
        CANDIDATES_SCHEMA,
    )
    with_repeats = blocks.cogroup(
        exchange.answers(
            candidates, passes.relay_suspects, passes.find_repeats, REPEATS_SCHEMA
        )
    )
    return with_repeats.applyInArrow(
        lambda rows, repeats: passes.remove(rows, repeats), RESULT_SCHEMA
    )
