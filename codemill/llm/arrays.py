"""Hashing and index arithmetic on NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + np.uint64(_STEP * (seed + 1) % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST_FACTOR)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND_FACTOR)
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes. The result is indexed by start position."""
    n_windows = max(len(hashes) - length + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        windows += hashes[offset : offset + n_windows]
        windows *= np.uint64(_STEP)
    return windows


def gather_windows(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return one row of ``length`` consecutive values per start index."""
    return values[starts[:, None] + np.arange(length)]


def find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated values, including their first occurrences."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return np.flatnonzero(
        pc.is_in(pa.array(values), pa.array(duplicates)).to_numpy(zero_copy_only=False)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
