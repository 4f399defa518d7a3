"""SimHash fingerprints of sliding windows, with multi-index Hamming distance search.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

from itertools import pairwise
from math import acos, comb, pi

import numpy as np

from matchcast.llm import arrays

# Bit offsets that split a 64-bit fingerprint into five blocks.
_BLOCK_BOUNDARIES = (0, 13, 26, 39, 52, 64)


def match_probability(radius: int, shared: float) -> float:
    """Return the probability that two fingerprints are within Hamming distance ``radius``.

    ``shared`` is the fraction of features that they have in common.
    """
    flip_prob = acos(shared) / pi
    return sum(
        comb(64, n) * flip_prob**n * (1 - flip_prob) ** (64 - n)
        for n in range(radius + 1)
    )


def count_window_bits(hash_bytes: np.ndarray, size: int) -> np.ndarray:
    """Count how many rows have each bit set, for every sliding window of ``size`` rows."""
    # Several counters are packed into each uint64. Overflows cancel when subtracting prefix sums.
    counter_dtype = np.min_scalar_type(size)
    bits = (
        np.unpackbits(hash_bytes)
        .astype(counter_dtype, copy=False)
        .reshape(len(hash_bytes), -1)
        .view(np.uint64)
    )
    prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    return (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)


def compute_fingerprints(
    features: np.ndarray, starts: np.ndarray, size: int, hashes: int
) -> np.ndarray:
    """Compute ``hashes`` independent SimHashes for the window at each of the ascending ``starts``.

    Only features covered by a window are hashed, and each is hashed once.
    """
    new_feature_counts = np.minimum(np.diff(starts, append=starts[-1] + size), size)
    covered_features = features[arrays.expand_ranges(starts, new_feature_counts)].view(
        np.uint64
    )
    hash_bytes = arrays.splitmix64(
        covered_features[:, None] ^ arrays.splitmix64(np.arange(hashes))
    ).view(np.uint8)
    bit_counts = count_window_bits(hash_bytes, size)[
        arrays.counts_to_offsets(new_feature_counts)[:-1]
    ]
    return np.packbits(bit_counts > size // 2, axis=1).view(np.uint64)


class HammingIndex:
    """Index for finding fingerprint rows within a Hamming radius of a query in any one column.

    Two fingerprints within the radius differ by at most ``radius // 5`` bits in at least one of
    their five blocks. Each block has a lookup table, probed for all keys within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._stored = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(_BLOCK_BOUNDARIES):
            block_values = np.arange(2 ** (high - low))
            flip_masks = block_values[
                np.bitwise_count(block_values) <= radius // (len(_BLOCK_BOUNDARIES) - 1)
            ]
            keys = _build_block_keys(fingerprints, low, high)
            counts = np.bincount(
                keys, minlength=fingerprints.shape[1] * len(block_values)
            )
            self._tables.append(
                (
                    flip_masks,
                    counts > 0,
                    arrays.counts_to_offsets(counts),
                    keys.argsort(),
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row indices and stored row indices of all distinct matching pairs."""
        pairs, (n_rows, n_columns) = [], self._stored.shape
        for bit_range, (flip_masks, occupied, offsets, entries) in zip(
            pairwise(_BLOCK_BOUNDARIES), self._tables
        ):
            keys = (
                _build_block_keys(queries, *bit_range)[:, None] ^ flip_masks
            ).ravel()
            probes = np.flatnonzero(occupied.take(keys))
            starts = offsets.take(keys[probes])
            ends = offsets.take(keys[probes] + 1)
            query_indices = np.repeat(probes // len(flip_masks), ends - starts)
            candidate_indices = entries.take(
                arrays.expand_ranges(starts, ends - starts)
            )
            distances = np.bitwise_count(
                queries.take(query_indices) ^ self._stored.take(candidate_indices)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append(
                query_indices[matches] // n_columns * n_rows
                + candidate_indices[matches] // n_columns
            )
        pairs = np.sort(np.concatenate(pairs))
        return np.divmod(pairs[arrays.run_start_mask(pairs)], n_rows)


def _build_block_keys(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
    """Build lookup keys from bits ``[low, high)`` of each fingerprint, prefixed by column index."""
    blocks = (fingerprints >> np.uint64(low)).view(np.int64) & 2 ** (high - low) - 1
    return (blocks + (np.arange(fingerprints.shape[1]) << high - low)).ravel()
