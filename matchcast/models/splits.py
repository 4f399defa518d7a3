"""Split finding, run in the task that merges the histograms so they need no further transfer."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from matchcast.models.histograms import PackedSums, HistogramRequest, merge_partial_sums
from matchcast.models.patterns import TableLayout
from matchcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum hessian sum on each side of a split. For regression this equals one row.
MIN_CHILD_WEIGHT = 1.0


class LevelSplits(NamedTuple):
    """The split, gain and child gradient/hessian sums of each frontier node, indexed by lane."""

    splits: np.ndarray
    gains: np.ndarray
    sums: np.ndarray


class PassResult(NamedTuple):
    """One request's result from a data pass: error sums per fit and splits per frontier."""

    errors: np.ndarray
    levels: list[LevelSplits]

    @classmethod
    def unpacked(cls, payload: bytes) -> PassResult:
        errors, levels = pickle.loads(payload)
        return cls(errors, [LevelSplits(*level) for level in levels])


def answer_requests(
    layouts: Sequence[TableLayout],
    requests: Sequence[HistogramRequest],
    parts: Iterable[PackedSums],
) -> Iterator[tuple[int, bytes]]:
    """Yield each request's index and pickled result. ``parts`` must hold all its partial sums."""
    for request_index, sums in merge_partial_sums(parts).items():
        request = requests[request_index]
        bin_starts = layouts[request.table].bin_starts
        errors, histograms = request.parts(sums, bin_starts[-1])
        levels = [
            _find_best_splits(hist, bin_starts, request.penalty) for hist in histograms
        ]
        yield request_index, pickle.dumps((errors, levels))


def optimal_leaf_value(sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    return sums.real / np.maximum(sums.imag + l2_penalty, MIN_CHILD_WEIGHT)


def _find_best_splits(
    histograms: np.ndarray, bin_starts: np.ndarray, l2_penalty: float
) -> tuple:
    """Find each node's highest-gain split. Ties go to the first feature's lowest threshold.

    A node with no gain is split at the last bin, which sends every row to the left child.
    """
    bin_features = np.repeat(np.arange(len(bin_starts) - 1), np.diff(bin_starts))
    no_split = bin_starts[-1] - 1
    total = histograms[..., : bin_starts[1]].sum(axis=2, keepdims=True)
    left = histograms.cumsum(axis=2) - total * bin_features
    right = total - left
    gains = _loss_reduction(left, l2_penalty) + _loss_reduction(right, l2_penalty)
    gains[np.minimum(left.imag, right.imag) < MIN_CHILD_WEIGHT] = 0
    best_bin = gains.argmax(axis=2, keepdims=True)
    parent_gain = _loss_reduction(total, l2_penalty)
    gain = np.take_along_axis(gains, best_bin, axis=2) - parent_gain
    has_gain = gain > 1e-12 * parent_gain
    best_bin = np.where(has_gain, best_bin, no_split)
    left_sums = np.take_along_axis(left, best_bin, axis=2)
    return (
        best_bin[..., 0].astype(np.min_scalar_type(no_split)),
        np.where(has_gain, gain, 0)[..., 0],
        np.concatenate([left_sums, total - left_sums], axis=2).reshape(
            len(best_bin), -1
        ),
    )


def _loss_reduction(sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the loss reduction of the optimal leaf value for the given gradient/hessian sums."""
    return sums.real * optimal_leaf_value(sums, l2_penalty)
