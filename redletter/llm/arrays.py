"""Helpers for ragged arrays: many short segments concatenated into one NumPy array.

Segment ``i`` is the slice from ``offsets[i]`` to ``offsets[i + 1]``.
"""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any interval ``[start, stop)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from the previous element in any of the ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicate keys: all occurrences, and all but the first."""
    order = np.argsort(keys, kind="stable")
    equals_previous = ~run_start_mask(keys[order])
    seen_before = np.zeros(len(keys), bool)
    seen_before[order[equals_previous]] = True
    is_duplicate = seen_before.copy()
    is_duplicate[order[:-1][equals_previous[1:]]] = True
    return is_duplicate, seen_before
