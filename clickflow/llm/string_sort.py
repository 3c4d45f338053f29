"""Multikey quicksort of byte strings (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np

from clickflow.llm.arrays import lengths_to_offsets, ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and a mask of where runs of equal rows start.

    Each partition is split three ways around a pivot on its current character. Only the equal
    partition advances to the next character, so common prefixes are never read twice. A character
    is eight bytes here, and all active partitions are split in one vectorized step.
    """
    num_rows = len(strings)
    width = -(-strings.shape[1] // 8)
    padded = np.zeros((num_rows, 8 * width), np.uint8)
    padded[:, : strings.shape[1]] = strings
    characters = padded.view(">u8").ravel()
    order = np.empty(num_rows, np.int64)
    is_run_start = np.zeros(num_rows, bool)
    rng = np.random.default_rng(0)

    # Active partitions are stored contiguously. ``start`` is each one's offset in the sort order.
    rows, values = np.arange(num_rows), characters[::width].astype(np.uint64)
    start = np.array([0])
    size = np.array([num_rows])
    depth = np.array([0])
    while len(rows):
        offsets = lengths_to_offsets(size)[:-1]
        a, b, c = values[offsets + (rng.random((3, 1)) * size).astype(np.int64)]
        pivots = np.repeat(np.clip(a, np.minimum(b, c), np.maximum(b, c)), size)
        is_less, is_equal = values < pivots, values == pivots
        num_less, num_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in (is_less, is_equal)
        )
        indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (is_less, values > pivots, is_equal)]
        )

        start = np.concatenate([start, start + num_less + num_equal, start + num_less])
        size = np.concatenate([num_less, size - num_less - num_equal, num_equal])
        depth = np.concatenate([depth, depth, depth + 1])
        is_active = (size > 1) & (depth < width)
        finished = np.flatnonzero(~is_active & (size > 0))
        is_active_row = np.repeat(is_active, size)
        order[ranges(start[finished], size[finished])] = rows[indices[~is_active_row]]
        is_run_start[start[finished]] = True

        indices = indices[is_active_row]
        active = np.flatnonzero(is_active)
        equal_parts = slice(np.searchsorted(active, 2 * len(offsets)), None)
        rows, values = rows[indices], values[indices]
        start = start[active]
        size = size[active]
        depth = depth[active]
        tied = slice(len(rows) - size[equal_parts].sum(), None)
        values[tied] = characters[
            rows[tied] * width + np.repeat(depth[equal_parts], size[equal_parts])
        ]
    return order, is_run_start
