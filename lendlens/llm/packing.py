"""Compact binary encodings for shuffling the rows of ragged arrays."""

import numpy as np
import pyarrow as pa

from lendlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    concat_ranges,
)


def encode_delta_varint(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode ascending rows as varints, with seven data bits per byte. The high bit marks a value's last byte."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[row_starts] = values[row_starts]
    sizes = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        sizes += deltas >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = deltas & 0x7F | 0x80
    for byte_from_end in range(1, sizes.max(initial=1)):
        indices = np.flatnonzero(sizes > byte_from_end)
        data[byte_offsets[indices + 1] - 1 - byte_from_end] = (
            deltas[indices] >> 7 * byte_from_end & 0x7F
        )
    return to_binary_array(data, byte_offsets[offsets])


def decode_delta_varint(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_delta_varint`` into the original values and offsets."""
    data, byte_offsets = from_binary_array(column, np.uint8)
    ends = np.flatnonzero(data >= 0x80)
    sizes = np.diff(ends, prepend=-1)
    deltas = (data[ends] & 0x7F).astype(np.int64)
    for byte_from_end in range(1, sizes.max(initial=1)):
        indices = np.flatnonzero(sizes > byte_from_end)
        deltas[indices] |= (
            data[ends[indices] - byte_from_end].astype(np.int64) << 7 * byte_from_end
        )
    prefix_sums = sizes_to_offsets(deltas)
    offsets = np.searchsorted(ends, byte_offsets)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def pack_bits(flags: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row of boolean flags into a bitmap, one bit per flag."""
    byte_offsets = sizes_to_offsets((np.diff(offsets) + 7) // 8)
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = flags
    return to_binary_array(np.packbits(padded), byte_offsets)


def unpack_bits(column: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Unpack the output of ``pack_bits`` into 0/1 flags, given the size of each row."""
    data, byte_offsets = from_binary_array(column, np.uint8)
    return np.unpackbits(data)[concat_ranges(8 * byte_offsets[:-1], sizes)]
