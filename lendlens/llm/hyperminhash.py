"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in 16 bits per bucket.

The first byte of a hash selects one of 256 buckets. Each bucket's register stores the minimum of the remaining bits
as a truncated floating-point value: the position of the first set bit (the leading zero count plus 1), followed by
the next ten bits as the mantissa. An empty bucket holds 0.
"""

import numpy as np

from lendlens.llm.arrays import offsets_to_row_indices, mix64

NUM_BUCKETS = 256
MANTISSA_BITS = 10
# Values must be exactly representable as a double, so that the exponent gives the leading zero count.
VALUE_BITS = 52
REGISTER_DTYPE = np.dtype("<u2")


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each row of 64-bit hashes."""
    min_values = np.full((len(offsets) - 1) * NUM_BUCKETS, 2**VALUE_BITS, np.uint64)
    register_indices = offsets_to_row_indices(offsets) * NUM_BUCKETS + (
        hashes >> 56
    ).astype(np.int64)
    np.minimum.at(min_values, register_indices, hashes & (2**VALUE_BITS - 1) | 1)
    fraction, bit_length = np.frexp(min_values.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa)
        .astype(REGISTER_DTYPE)
        .reshape(-1, NUM_BUCKETS)
    )


def rows_per_band(similarity: float, max_miss: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``max_miss``."""
    valid_sizes = (
        rows
        for rows in range(1, NUM_BUCKETS + 1)
        if (1 - similarity**rows) ** (NUM_BUCKETS // rows) <= max_miss
    )
    return max(valid_sizes, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed random probe order (Shrivastava, 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    probe_order = np.argsort(
        mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        )
    )
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for attempt in range(NUM_BUCKETS):
        densified[rows, buckets] = fill_values = registers[
            rows, probe_order[buckets, attempt]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """Hash each band of ``rows`` registers in each sketch to a 64-bit key. Different bands get different keys."""
    num_bands = NUM_BUCKETS // rows
    banded = _densify(registers)[:, : num_bands * rows].reshape(-1, num_bands, rows)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows):
        keys = mix64(keys + banded[:, :, row])
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate how many registers collide between disjoint sets of these sizes because the values are truncated.

    A bucket's minimum is approximately exponential with rate size / buckets. The two densities are multiplied and
    integrated over each range with the same leading zero count, which the mantissa divides into equal intervals.
    """
    unique_sizes, inverse_indices = np.unique(other_sizes, return_inverse=True)
    rate = size / NUM_BUCKETS
    other_rates = unique_sizes[:, None] / NUM_BUCKETS
    total_rates = rate + other_rates
    lower_bounds = 0.5 ** np.arange(1, VALUE_BITS)
    per_range = (
        rate
        * other_rates
        / total_rates
        * (
            np.exp(-total_rates * lower_bounds)
            - np.exp(-2 * total_rates * lower_bounds)
        )
        * lower_bounds
    )
    return NUM_BUCKETS * per_range.sum(axis=1)[inverse_indices] / 2**MANTISSA_BITS


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's collision-corrected Jaccard similarity to each other set, and the bucket counts used."""
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    num_matches = num_occupied - np.count_nonzero(other_registers != registers, axis=1)
    return (
        num_matches - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied
