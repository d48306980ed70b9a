"""Deterministic pseudo-random values hashed from a row's key, stable across retries, reruns and repartitioning."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def uniform(key: str | Column, salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in ``[0, 1)``. Different salts and seeds give independent draws."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}/{seed}"), key), 11) / float(
        2**53
    )


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values, so each output bit depends on every input bit."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
