"""Canonical, length-limited Huffman codes over token ids."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from lendlens.llm.arrays import sizes_to_offsets, run_start_mask

# A code plus its bit offset within the first byte (up to 7 bits) must fit in a single 32-bit read.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. If only one id is used, it gets length 1. On ties, the smaller id never gets a longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} ids."
        )
    used_ids = used_ids[np.lexsort((-used_ids, counts[used_ids]))]
    leaves = counts[used_ids].astype(np.int64)

    is_leaf_by_level, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        is_leaf_by_level.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(is_leaf_by_level):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True)
class CanonicalCode:
    """Canonical Huffman code. Codewords are assigned in (length, id) order, so the lengths fully determine them.

    ``table`` is the decoding lookup table: it maps each ``width``-bit pattern to the id whose codeword is its prefix.
    """

    lengths: np.ndarray
    left_aligned: np.ndarray
    table: np.ndarray
    width: int

    @classmethod
    def from_lengths(cls, lengths: np.ndarray) -> Self:
        width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = 1 << (width - lengths[ids].astype(np.int64))
        left_aligned = np.zeros(len(lengths), np.uint64)
        left_aligned[ids] = sizes_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - width
        )
        return cls(lengths, left_aligned, np.repeat(ids, spans).astype(np.int32), width)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` MSB first, returning the payload and the bit offset of every ``block_tokens``-th token."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("An id that was not counted has no code.")
        bit_offsets = sizes_to_offsets(lengths)
        starts = bit_offsets[:-1]
        total_bits = int(bit_offsets[-1])
        # Shift each code into a 64-bit window starting at its 32-bit word; the low half carries into the next word.
        shifted_codes = self.left_aligned[ids] >> (starts & 31).astype(np.uint64)
        word_starts = np.flatnonzero(run_start_mask(starts >> 5))
        merged = np.bitwise_or.reduceat(shifted_codes, word_starts)
        stream = np.append(merged >> 32, np.uint64(0)) | np.insert(
            merged & 0xFFFFFFFF, 0, 0
        )
        return (
            stream.astype(">u4").tobytes()[: (total_bits + 7) // 8],
            starts[::block_tokens],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode ``block_tokens`` ids from each checkpoint, returning one row per block.

        Blocks are independent, so decoding is vectorised across them with one table lookup per step.
        Positions past the end of the payload are filled with arbitrary ids.
        """
        padded = payload + bytes(block_tokens * self.width // 8 + 8)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((block_tokens, len(bit_offsets)), np.int32)
        for step in range(block_tokens):
            lookahead = word_at_byte[bit_offsets >> 3] << (bit_offsets & 7).astype(
                np.uint32
            )
            ids[step] = self.table[lookahead >> (32 - self.width)]
            bit_offsets += self.lengths[ids[step]]
        return ids.T
