"""NumPy helpers shared by the operators: hashing, sorting, run-length encoding and span merging."""

from __future__ import annotations

import numpy as np

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(_ODD_MULTIPLIER)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram in log(ngram_size) passes."""
    hashes, current_size = values.astype(np.uint64), 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        prefix = hashes[:-step] * np.uint64(_ODD_MULTIPLIER + 2 * current_size)
        hashes = (prefix ^ prefix >> np.uint64(29)) + hashes[step:]
        current_size += step
    return splitmix64(hashes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each position, including one past the end."""
    padded = values.tobytes() + bytes(8)
    return np.ndarray(len(values) + 1, "<u8", padded, strides=(values.itemsize,))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers, returning the sorted keys and their stable argsort indices.

    When key and index fit in 64 bits they are packed and sorted together, three times as fast.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> np.uint64(index_bits), packed.view(np.int64) & (
        (1 << index_bits) - 1
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts``, starting at zero and ending with the total."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array with the given offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map flat positions in a ragged array to row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array."""
    return np.diff(counts_to_offsets(values)[offsets])


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row of a ragged array.

    Spans must be sorted by start. Returns the merged starts and ends, and the row offsets into them.
    """
    running_max_end = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > running_max_end[:-1]
    is_boundary[np.searchsorted(starts, offsets)] = True
    starts = starts[is_boundary[:-1]]
    return starts, running_max_end[is_boundary[1:]], np.searchsorted(starts, offsets)


def group_indices_by_key(keys: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each distinct non-negative key with its indices in ascending order."""
    keys, order = sort_with_indices(keys)
    starts, _ = find_runs(keys)
    return list(zip(keys[starts].tolist(), np.split(order, starts[1:])))
