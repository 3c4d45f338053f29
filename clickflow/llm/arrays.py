"""NumPy helpers for ragged arrays: many short lists flattened into a single array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_to_slots(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map each hash uniformly to one of ``count`` slots using its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(count) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def aggregate_over_runs(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result for every row in that run."""
    return ufunc.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def find_in_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the first index of each target in the sorted ``keys``, or -1 if not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices that each total under ``target_size``, excluding their last item."""
    boundaries = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    )


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash for each window of ``hashes``, at a cost independent of its width.

    Uses a polynomial hash modulo 2**64: the difference of two prefix sums, normalized to offset 0.
    """
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def build_records(
    dtype: np.dtype, count: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records
