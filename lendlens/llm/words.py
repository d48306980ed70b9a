"""Dictionary-encode the words in a batch of texts so that expensive work runs once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendlens.llm.arrays import (
    list_offsets,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    whole,
)

# Odd multipliers for the polynomial hashes, one per 64-bit lane.
LANE_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class WordSequences:
    """Dictionary-encoded texts: text ``t`` consists of the words ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts on ASCII whitespace and encode the words. Null texts produce no words."""
        trimmed = pc.ascii_trim_whitespace(whole(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls.numbered(word_lists.flatten(), list_offsets(word_lists))

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        """Dictionary-encode words that are already split."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def expanded(self, parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its list in ``parts``. Return indices into ``parts.flatten()`` and per-text offsets."""
        part_offsets = list_offsets(parts)
        sizes = np.diff(part_offsets)[self.ids]
        return (
            concat_ranges(part_offsets[self.ids], sizes),
            sizes_to_offsets(sizes)[self.offsets],
        )

    def padded(self, width: int) -> Self:
        """Right-pad texts to at least ``width`` words with empty strings. Texts with no words are not padded."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        ids = np.insert(
            self.ids, np.repeat(self.offsets[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return type(self)(vocabulary, ids, sizes_to_offsets(self.counts + pad_counts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words within a text, and per-text offsets."""
        sizes = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], sizes), sizes_to_offsets(sizes)

    def window_numbers(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Assign batch-local window ids. Two windows share an id if and only if their word sequences match."""
        rows = np.stack([self.ids[starts + step] for step in range(width)], axis=1)
        packed = pa.Array.from_buffers(
            pa.binary(width * rows.itemsize),
            len(rows),
            [None, pa.py_buffer(rows.ravel())],
        )
        return packed.dictionary_encode().indices.to_numpy()

    def window_hashes(
        self, starts: np.ndarray, width: int, lanes: int = 1
    ) -> list[np.ndarray]:
        """Compute one or two independent 64-bit Karp-Rabin hashes per window. Hashes are stable across batches."""
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                self.vocabulary.cast(pa.binary()).to_numpy(False),
            )
        )
        word_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)
        hashes = []
        for lane, base in enumerate(LANE_BASES[:lanes]):
            powers = np.cumprod(np.full(len(self.ids), base, np.uint64))
            inverses = np.cumprod(
                np.full(len(self.ids), pow(base, -1, 2**64), np.uint64)
            )
            prefix_sums = np.insert(
                np.cumsum(word_hashes[self.ids, lane] * powers), 0, 0
            )
            hashes.append(
                mix64(
                    (prefix_sums[starts + width] - prefix_sums[starts])
                    * inverses[starts]
                )
            )
        return hashes


class WordEncoder:
    """Encode texts as token ids, caching up to ``capacity`` words. The tokenizer must encode words independently."""

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], capacity: int = 500_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: WordSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        vocabulary = words.vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        all_tokens = pa.concat_arrays(
            [self._tokens, self._encode_words(uncached_words.to_numpy(False).tolist())]
        )
        if len(all_tokens) <= self._capacity:
            self._words, self._tokens = (
                pa.concat_arrays([self._words, uncached_words]),
                all_tokens,
            )
        tokens = all_tokens.take(cache_indices)
        positions, offsets = words.expanded(tokens)
        return tokens.flatten().to_numpy()[positions], offsets
