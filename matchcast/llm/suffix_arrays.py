"""Suffix arrays and longest common prefixes (LCP) for an in-memory sequence of bytes or word ids.

See Larsson and Sadakane, "Faster suffix sorting" (2007), and Kasai et al., "Linear-time
longest-common-prefix computation in suffix arrays and its applications" (2001).
"""

from __future__ import annotations

import numpy as np

from matchcast.llm.arrays import sliding_uint64, run_start_mask, sort_with_indices

_MAX_LOADS_PER_BATCH = 2**17


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using Larsson-Sadakane doubling.

    Suffixes with the same first ``h`` symbols form a group. Each pass sorts the groups that still
    contain ties by the rank of the suffix ``h`` positions ahead, which doubles ``h``.
    If ``depth`` is set, suffixes with the same first ``depth`` symbols stay in text order.
    """
    size = len(symbols)
    depth = size if depth is None else depth
    keys, sorted_depth = _pack_initial_sort_keys(symbols, depth)
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint32)
    slots = active_suffixes = np.arange(size)
    while len(slots):
        keys, order = sort_with_indices(keys)
        suffixes[slots] = active_suffixes = active_suffixes[order]
        if sorted_depth >= depth:
            break
        is_group_start = run_start_mask(keys)
        ranks[active_suffixes] = active_ranks = (
            np.maximum.accumulate(slots * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[tied]
        active_suffixes = active_suffixes[tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = active_ranks[tied] << size.bit_length() | ranks.take(
            active_suffixes + step, mode="clip"
        )
        sorted_depth += step
    return suffixes


def _pack_initial_sort_keys(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Pack as many symbols as fit into each sort key; return the keys and the symbols per key."""
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    symbols_per_key = max(
        1, min(depth, (64 - len(symbols).bit_length()) // bits_per_symbol)
    )
    codes = np.append(
        symbols.astype(np.uint64) + 1, np.zeros(symbols_per_key, np.uint64)
    )
    keys = np.zeros(len(symbols), np.uint64)
    for offset in range(symbols_per_key):
        keys <<= bits_per_symbol
        keys |= codes[offset : offset + len(symbols)]
    return keys, symbols_per_key


class PrefixMatcher:
    """Vectorised LCP computation for pairs of suffixes, comparing eight bytes at a time."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self._symbol_bits = 8 * symbols.itemsize
        self._loads = sliding_uint64(symbols).copy()

    def lengths(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lengths: np.ndarray | int = 0,
        most: int | None = None,
    ) -> np.ndarray:
        """Return each pair's LCP length, capped at ``most``, resuming from ``known_lengths``."""
        limits = np.minimum(self._size - np.maximum(left, right), most or self._size)
        lengths = np.minimum(known_lengths, limits)
        symbols_per_load = 64 // self._symbol_bits
        n_loads = 1
        pending = np.flatnonzero(lengths < limits)
        while len(pending):
            offsets = lengths[pending] + symbols_per_load * np.arange(n_loads)[:, None]
            diff_bits = self._loads.take(left[pending] + offsets, mode="clip")
            diff_bits ^= self._loads.take(right[pending] + offsets, mode="clip")
            n_equal = (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) // self._symbol_bits
            )
            n_compared = offsets[-1] + symbols_per_load
            lengths[pending] = n_matched = np.where(
                diff_bits, offsets + n_equal, n_compared
            ).min(axis=0)
            pending = pending[(n_matched == n_compared) & (n_matched < limits[pending])]
            n_loads = max(
                1, min(2 * n_loads, _MAX_LOADS_PER_BATCH // max(len(pending), 1))
            )
        return np.minimum(lengths, limits)


def build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return the length of the prefix each suffix shares with its predecessor in sorted order.

    Kasai's algorithm visits suffixes in text order: the LCP of a suffix ``s`` positions later is at
    most ``s`` smaller, so the symbols known to match can be skipped. To vectorise this, positions
    are visited at halving strides, each resuming from the result one stride earlier.
    ``depth`` must match the depth of the suffix array and caps the values.
    """
    size = len(symbols)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    matcher = PrefixMatcher(symbols)
    permuted_lcp = np.zeros(size, np.int64)
    permuted_lcp[:1] = matcher.lengths(
        np.zeros_like(predecessors[:1]), predecessors[:1], most=depth
    )
    for stride in (1 << level for level in reversed(range(size.bit_length()))):
        current = slice(stride, size, 2 * stride)
        previous = slice(0, size - stride, 2 * stride)
        known_lengths = np.maximum(permuted_lcp[previous] - stride, 0)
        if depth is not None:
            # Ties are in text order, so their bound holds only if the predecessor also shifts by stride.
            known_lengths *= (permuted_lcp[previous] < depth) | (
                predecessors[current] == predecessors[previous] + stride
            )
        positions = np.arange(stride, size, 2 * stride)
        permuted_lcp[current] = matcher.lengths(
            positions, predecessors[current], known_lengths, depth
        )
    return permuted_lcp[suffixes]
