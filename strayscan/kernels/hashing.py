"""Hashes used in place of random numbers, so sampling is independent of partitioning and row order."""

from __future__ import annotations

import numpy as np

# An odd multiplier derived from the golden ratio, and the two SplitMix64 finalizer constants.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_CONSTANTS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_CONSTANTS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_points(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each point by its coordinates, treating 0.0 and -0.0 as equal."""
    hashes = mix64(np.array([seed % 2**64], np.uint64) + MULTIPLIER)
    for values in points + 0.0:
        hashes = mix64(hashes ^ np.ascontiguousarray(values).view(np.uint64))
    return hashes
