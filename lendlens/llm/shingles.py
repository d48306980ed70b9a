"""Executor-side steps of near-duplicate detection: sketching texts and comparing the texts within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlens.llm import hyperminhash
from lendlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    slice_text_batches,
)
from lendlens.llm.words import WordSequences

Batches = Iterator[pa.RecordBatch]

# A pair is verified unless its estimated similarity is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.5
VERIFY_BATCH_SIZE = 128
# With fewer probes than this, indexing the tile costs more than a brute-force comparison.
MIN_INDEXED_PROBES = 8


def _read_registers(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return from_binary_array(batch["registers"], hyperminhash.REGISTER_DTYPE)[
        0
    ].reshape(-1, hyperminhash.NUM_BUCKETS)


class PrefixIndex:
    """Prefix and positional filter (Xiao, Wang, Lin and Yu, 2008) over shingle sets, with no false negatives.

    With each set sorted rarest shingle first, the overlap of two sets is at most the shorter of their suffixes from
    the first shared shingle. This bounds the size of a matching set at each position. Near misses have their unique
    shingles ahead of the first shared one, so they exceed each other's size bound and are pruned.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, percent: int):
        self._sizes = np.diff(offsets)
        doc_freqs = np.bincount(shingles)
        text_indices = offsets_to_row_indices(offsets)
        shingles = shingles[np.lexsort((shingles, doc_freqs[shingles], text_indices))]
        sizes = self._sizes[text_indices]
        suffix_sizes = offsets[text_indices + 1] - np.arange(len(text_indices))
        is_indexed = (doc_freqs[shingles] > 1) & (100 * suffix_sizes >= percent * sizes)
        self._shingles = shingles[is_indexed] << 32
        self._offsets = sizes_to_offsets(is_indexed)[offsets]
        self._largest_partner = ((100 + percent) * suffix_sizes // percent - sizes)[
            is_indexed
        ].clip(max=2**32 - 1)
        self._order = np.argsort(self._shingles | sizes[is_indexed])
        self._keys = (self._shingles | sizes[is_indexed])[self._order]
        self._texts = text_indices[is_indexed]

    def partners(self, text_idx: int) -> np.ndarray:
        """Return a boolean mask of the candidate matches for the set at ``text_idx``."""
        prefix = slice(self._offsets[text_idx], self._offsets[text_idx + 1])
        starts = np.searchsorted(self._keys, self._shingles[prefix])
        ends = np.searchsorted(
            self._keys, self._shingles[prefix] | self._largest_partner[prefix], "right"
        )
        entries = self._order[concat_ranges(starts, ends - starts)]
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[
            self._texts[
                entries[self._largest_partner[entries] >= self._sizes[text_idx]]
            ]
        ] = True
        return is_candidate


@dataclass(frozen=True)
class ShingleMatcher:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int
    percent: int

    def _words(self, texts: pa.Array | pa.ChunkedArray) -> WordSequences:
        return WordSequences.of(pc.ascii_lower(texts)).padded(self.width)

    def _sets(self, words: WordSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids and their offsets. Ids come from the exact words, not a hash."""
        starts, offsets = words.windows(self.width)
        keys = np.sort(
            offsets_to_row_indices(offsets) << 32
            | words.window_numbers(starts, self.width)
        )
        keys = keys[run_start_mask(keys)]
        return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(offsets)) << 32)

    def sketch(self, batches: Batches) -> Batches:
        """Replace ``text`` with ``n_shingles`` and the HyperMinHash ``registers``."""
        for batch in slice_text_batches(batches):
            words = self._words(batch["text"])
            starts, offsets = words.windows(self.width)
            registers = hyperminhash.sketch(
                words.window_hashes(starts, self.width)[0], offsets
            )
            packed = to_binary_array(
                registers.ravel(), np.arange(len(offsets)) * hyperminhash.NUM_BUCKETS
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(np.diff(self._sets(words)[1]))
            )
            yield with_counts.append_column("registers", packed)

    def band(self, batches: Batches, max_miss: float) -> Batches:
        """Replace ``registers`` with a list of LSH ``buckets``, one per band."""
        rows_per_band = hyperminhash.rows_per_band(self.percent / 100, max_miss)
        for batch in batches:
            keys = hyperminhash.band_keys(_read_registers(batch), rows_per_band)
            buckets = to_list_array(
                keys.ravel(), np.arange(len(batch) + 1) * keys.shape[1]
            )
            yield batch.drop_columns("registers").append_column("buckets", buckets)

    def hashes(self, batches: Batches) -> Batches:
        """Replace ``text`` with ``shingles``, a list of shingle hashes that includes duplicates."""
        for batch in slice_text_batches(batches):
            words = self._words(batch["text"])
            starts, offsets = words.windows(self.width)
            hashes = words.window_hashes(starts, self.width)[0].view(np.int64)
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(hashes, offsets)
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probes with its targets and return a minimal set of edges connecting all matches.

        A pair is skipped if it is already in the same ``component`` or is pruned by the size, prefix or sketch filter.
        """
        shingles, offsets = self._sets(self._words(tile["text"]))
        sizes = np.diff(offsets)
        registers = _read_registers(tile)
        nodes, is_probe, is_target = (
            tile[name].to_numpy() for name in ("node", "is_probe", "is_target")
        )
        components = tile["component"].to_numpy().copy()
        in_probe = np.zeros(shingles.max(initial=0) + 1, bool)
        index = (
            PrefixIndex(shingles, offsets, self.percent)
            if is_probe.sum() >= MIN_INDEXED_PROBES
            else None
        )
        edges = []
        for probe in np.flatnonzero(is_probe):
            # A probe that is also a target has already been compared with the earlier probes.
            eligible = is_target & ~(
                is_target[probe] & is_probe & (np.arange(len(nodes)) < probe)
            )
            passes_size_filter = 100 * np.minimum(
                sizes, sizes[probe]
            ) >= self.percent * np.maximum(sizes, sizes[probe])
            candidates = np.flatnonzero(
                eligible & passes_size_filter & (components != components[probe])
            )
            if index and len(candidates):
                candidates = candidates[index.partners(probe)[candidates]]
            candidates = self._plausible(probe, candidates, registers, sizes)

            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            while len(candidates):
                batch = candidates[:VERIFY_BATCH_SIZE]
                candidates = candidates[VERIFY_BATCH_SIZE:]
                overlap = row_sums(
                    in_probe[shingles[concat_ranges(offsets[batch], sizes[batch])]],
                    sizes_to_offsets(sizes[batch]),
                )
                matches = batch[
                    100 * overlap
                    >= self.percent * (sizes[batch] + sizes[probe] - overlap)
                ]
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                edges += [
                    (nodes[probe], node) for node in nodes[matches[first_indices]]
                ]
                if len(matched_components):
                    components[np.isin(components, matched_components)] = components[
                        probe
                    ]
                    candidates = candidates[components[candidates] != components[probe]]
            in_probe[probe_shingles] = False
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"src": src, "dst": dst})

    def _plausible(
        self,
        probe: int,
        candidates: np.ndarray,
        registers: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Drop candidates estimated below the threshold by more than the margin; return the rest, most similar first."""
        if not len(candidates):
            return candidates
        estimates, num_buckets = hyperminhash.estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        threshold = self.percent / 100
        margin = (
            ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / num_buckets)
            + 1 / num_buckets
        )
        is_plausible = estimates >= threshold - margin
        return candidates[is_plausible][np.argsort(-estimates[is_plausible])]
