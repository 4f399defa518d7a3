"""Executor-side gradient boosting: update each block's margins and build gradient histograms.

A *lane* is one sequence of trees: a regressor has one, and a classifier has one per class. All
lanes of a table share the same patterns, so a task processes them together as (lanes, patterns)
arrays. Trees are complete binary trees stored in heap order. Each split is a bin threshold, and
rows above it go to the right child.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchcast.models.patterns import BlockRow, TableLayout
from matchcast.session import register_pickle_by_value
from matchcast.workers import freeze_imports

register_pickle_by_value(__name__)

# (request index, (uncompressed size in bytes, compressed sums))
PackedSums = tuple[int, tuple[int, bytes]]

# Number of cells (lanes x patterns) processed per batch, sized to fit in the CPU cache.
CELLS_PER_BATCH = 2**15
# Number of trees applied to one lane's margins while those margins are in the CPU cache.
TREES_PER_BATCH = 16
# Several trees share one joint histogram if they have at most this many node combinations.
MAX_JOINT_NODES = 32
# Sums over a fit's held-out rows: weight, absolute error, squared error and exact matches.
NUM_ERROR_SUMS = 4


class Tree(NamedTuple):
    """One fully grown tree per lane."""

    splits: np.ndarray
    leaves: np.ndarray


class Frontier(NamedTuple):
    """The upper levels of one partially grown tree per lane."""

    splits: np.ndarray

    @property
    def nodes(self) -> int:
        return self.splits.shape[1] + 1


class HistogramRequest(NamedTuple):
    """The aggregates to compute in one pass for a group of fits on one table.

    ``targets`` and ``held_out`` have one entry per fit, and ``penalty`` regularises the leaf
    values. ``recent`` holds the trees not yet applied to the stored margins.
    """

    table: int
    lanes: slice
    targets: np.ndarray
    held_out: np.ndarray
    penalty: float
    recent: Sequence[Tree]
    frontiers: Sequence[Frontier]
    is_scored: bool

    def shape(self, num_bins: int) -> tuple[int, int, int]:
        """Return the histogram shape as (lanes, nodes, bins)."""
        return (
            self.lanes.stop - self.lanes.start,
            sum(frontier.nodes for frontier in self.frontiers),
            num_bins,
        )

    def empty_sums(self, num_bins: int) -> np.ndarray:
        return np.zeros(
            NUM_ERROR_SUMS * len(self.targets) + 2 * np.prod(self.shape(num_bins))
        )

    def parts(
        self, sums: np.ndarray, num_bins: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Split ``sums`` into views of the per-fit error sums and the per-frontier histograms.

        Each cell is a complex number, ``gradient + hessian * 1j``, so one addition sums both.
        """
        errors, cells = np.split(sums, [NUM_ERROR_SUMS * len(self.targets)])
        end_offsets = np.cumsum(
            [frontier.nodes for frontier in self.frontiers], dtype=int
        )
        histograms = np.split(
            cells.view(complex).reshape(self.shape(num_bins)), end_offsets, axis=1
        )
        return errors.reshape(-1, NUM_ERROR_SUMS), histograms[:-1]


class _Block:
    """A deserialised block of one table. The last axis of each array is patterns or variants."""

    def __init__(self, row: BlockRow, layout: TableLayout):
        self.row, self.layout = row, layout
        _, patterns, self._examples, margins = row
        self.above, bundles, pattern_ids, self.rests, self.weights, self.totals = (
            pickle.loads(patterns)
        )
        self.bundles = [
            (codes, *_build_bin_membership(combinations))
            for codes, combinations in bundles
        ]
        self.owners = pattern_ids.astype(np.intp)
        self.size = int(pattern_ids.max()) + 1
        self._first_cells = {}
        margins = np.frombuffer(margins)
        shape = (layout.lanes, self.size)
        self.margins = (
            margins.reshape(shape).copy() if margins.size else np.zeros(shape)
        )

    def catch_up(self, request: HistogramRequest) -> None:
        """Apply the request's recent trees to the margins of its lanes."""
        for trees in batched(request.recent, TREES_PER_BATCH):
            leaf_ids_by_tree = [
                route_to_nodes(self.above, self.size, tree.splits) for tree in trees
            ]
            for lane, margins in enumerate(self.margins[request.lanes]):
                for tree, leaf_ids in zip(trees, leaf_ids_by_tree):
                    margins += tree.leaves[lane].take(leaf_ids[lane], mode="clip")

    def add_sums(self, request: HistogramRequest, sums: np.ndarray) -> None:
        errors, histograms = request.parts(sums, len(self.above))
        margins = self.margins[request.lanes].reshape(len(errors), -1, self.size)
        if request.is_scored:
            examples = pickle.loads(self._examples)
            for fit_idx, target_and_fold in enumerate(
                zip(request.targets, request.held_out)
            ):
                errors[fit_idx] += _compute_error_sums(
                    margins[fit_idx], *examples[target_and_fold]
                )
        if request.frontiers:
            self._count(request, margins, histograms)

    def _count(
        self,
        request: HistogramRequest,
        margins: np.ndarray,
        histograms: list[np.ndarray],
    ) -> None:
        groups = _group_frontiers(request.frontiers)
        num_outputs = self.layout.outputs
        splits_by_group = (
            [request.frontiers[i].splits for i in group] for group in groups
        )
        node_ids_by_group = [
            route_to_nodes(self.above, self.size, *splits) for splits in splits_by_group
        ]
        batch_size = max(CELLS_PER_BATCH // (num_outputs * len(self.owners)), 1)
        for start in range(0, len(margins), batch_size):
            fits = slice(start, start + batch_size)
            lanes = slice(fits.start * num_outputs, fits.stop * num_outputs)
            grad_hess = self._slopes(
                margins[fits], request.targets[fits], request.held_out[fits]
            )
            for group, node_ids in zip(groups, node_ids_by_group):
                node_counts = [request.frontiers[i].nodes for i in group]
                joint_hist = self._by_bin(
                    grad_hess, node_ids[lanes], math.prod(node_counts)
                )
                for i, num_nodes in zip(group, node_counts):
                    joint_hist = joint_hist.reshape(
                        len(joint_hist), num_nodes, -1, len(self.above)
                    )
                    histograms[i][lanes] += joint_hist.sum(axis=2)
                    joint_hist = joint_hist.sum(axis=1)

    def _by_bin(
        self, grad_hess: np.ndarray, node_ids: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Sum gradients and Hessians by lane, node and bin, adding each pattern once per bundle."""
        width = len(node_ids) * num_nodes
        node_offsets = node_ids.astype(np.intp)
        node_offsets[1:] += np.arange(num_nodes, width, num_nodes)[:, None]
        histogram = np.zeros((len(self.above), 2 * width))
        cell_indices = np.empty_like(node_offsets)
        if width not in self._first_cells:
            self._first_cells[width] = [
                bundle[0].astype(np.intp) * width for bundle in self.bundles
            ]
        for base_offsets, (_, bins, membership) in zip(
            self._first_cells[width], self.bundles
        ):
            cells = np.zeros((membership.shape[1], 2 * width))
            np.add(base_offsets, node_offsets, out=cell_indices)
            np.add.at(
                cells.reshape(-1).view(complex),
                cell_indices.reshape(-1),
                grad_hess.reshape(-1),
            )
            histogram[bins] = membership @ cells
        return histogram.view(complex).T.copy().reshape(len(node_ids), num_nodes, -1)

    def _slopes(
        self, margins: np.ndarray, targets: np.ndarray, held_out: np.ndarray
    ) -> np.ndarray:
        """Return each pattern's negative gradient and Hessian, summed over its variants."""
        if len(self.owners) == self.size:
            return self._variant_slopes(margins, targets, held_out)
        grad_hess = np.zeros(margins.shape, complex)
        variant_grad_hess = self._variant_slopes(
            margins.take(self.owners, axis=2), targets, held_out
        )
        for lane in np.ndindex(margins.shape[:2]):
            np.add.at(grad_hess[lane], self.owners, variant_grad_hess[lane])
        return grad_hess

    def _variant_slopes(
        self, margins: np.ndarray, targets: np.ndarray, held_out: np.ndarray
    ) -> np.ndarray:
        """Return each variant's negative gradient and Hessian.

        The loss is squared error for one output and softmax cross-entropy for several. Per-example
        values are rounded to the target's quantisation step, a power of two. This makes the sums
        exact, so the trees do not depend on partitioning or on task completion order.
        """
        quant_steps = self.layout.grains[targets, None, None]
        fit_index = targets, self.layout.folds.searchsorted(held_out)
        weights = self.weights[fit_index]
        grad_hess = np.empty(margins.shape, complex)
        if self.layout.outputs == 1:
            partial_residuals, grad_hess.imag = (
                self.rests[targets, None] - margins,
                weights,
            )
        else:
            probs = np.exp(margins - margins.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            partial_residuals, grad_hess.imag = -probs, _quantize_and_weight(
                2 * probs * (1 - probs), quant_steps, weights
            )
        np.add(
            self.totals[fit_index],
            _quantize_and_weight(partial_residuals, quant_steps, weights),
            out=grad_hess.real,
        )
        return grad_hess


def route_to_nodes(
    split_bitmaps: np.ndarray, num_patterns: int, *tree_splits: np.ndarray
) -> np.ndarray:
    """Return the index of the node each pattern reaches below the given splits, per lane.

    For several trees, the node indices are packed into one integer with the first tree in the
    high bits. Sets of patterns are stored as bitmaps, so one AND splits eight patterns at a time.
    ``split_bitmaps`` marks the patterns that go right at each split.
    """
    num_lanes = len(tree_splits[0])
    num_combinations = math.prod(splits.shape[1] + 1 for splits in tree_splits)
    node_ids = np.zeros(
        (num_lanes, num_patterns), np.min_scalar_type(num_combinations - 1)
    )
    for splits in tree_splits:
        branch_masks = []
        while (level_width := 2 ** len(branch_masks)) <= splits.shape[1]:
            goes_right = split_bitmaps.take(
                splits.T[level_width - 1 : 2 * level_width - 1], axis=0
            )
            # Each earlier branch selects the half of this level's nodes that contains the pattern.
            for branch_mask in branch_masks:
                goes_right, upper_half = (
                    goes_right[: len(goes_right) // 2],
                    goes_right[len(goes_right) // 2 :],
                )
                upper_half ^= goes_right
                upper_half &= branch_mask
                goes_right ^= upper_half
            branch_masks.append(goes_right[0])
            node_ids += node_ids
            node_ids |= np.unpackbits(goes_right[0], axis=1, count=num_patterns)
    return node_ids


def _quantize_and_weight(
    values: np.ndarray, quant_steps: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Round values to their quantisation steps and multiply them by their weights, in place."""
    values /= quant_steps
    np.rint(values, out=values)
    values *= quant_steps
    values *= weights
    return values


def _build_bin_membership(combinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bundle's distinct bins and a (bins, combinations) indicator matrix."""
    bins, bin_indices = np.unique(combinations.ravel(), return_inverse=True)
    membership = np.zeros((len(bins), combinations.shape[1]))
    membership[
        bin_indices.reshape(combinations.shape), np.arange(combinations.shape[1])
    ] = 1
    return bins, membership


def _group_frontiers(frontiers: Sequence[Frontier]) -> list[list[int]]:
    """Group frontier indices so each group has at most ``MAX_JOINT_NODES`` node combinations."""
    groups = []
    for frontier_idx, frontier in enumerate(frontiers):
        for group in groups:
            if (
                frontier.nodes * math.prod(frontiers[i].nodes for i in group)
                <= MAX_JOINT_NODES
            ):
                group.append(frontier_idx)
                break
        else:
            groups.append([frontier_idx])
    return groups


def _compute_error_sums(
    margins: np.ndarray,
    pattern_ids: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> list[float]:
    predictions = (
        margins[0] if len(margins) == 1 else margins.argmax(axis=0).astype(float)
    )
    errors, weights = np.abs(labels - predictions.take(pattern_ids)), weights.astype(
        float
    )
    return [(weights * term).sum() for term in (1, errors, errors**2, errors == 0)]


def apply_recent_trees(
    layouts: Sequence[TableLayout],
    requests: Sequence[HistogramRequest],
    rows: Iterable[BlockRow],
) -> Iterator[BlockRow]:
    """Yield each block with the requests' recent trees applied to its margins."""
    for block, _ in _iter_updated_blocks(layouts, requests, rows):
        yield *block.row[:-1], block.margins.tobytes()


def sum_partition(
    layouts: Sequence[TableLayout],
    requests: Sequence[HistogramRequest],
    rows: Iterable[BlockRow],
) -> Iterator[PackedSums]:
    """Aggregate a partition into one partial sum for each request that has blocks in it."""
    freeze_imports()
    totals = {}
    for block, request_ids in _iter_updated_blocks(layouts, requests, rows):
        for request_id in request_ids:
            if request_id not in totals:
                totals[request_id] = requests[request_id].empty_sums(len(block.above))
            block.add_sums(requests[request_id], totals[request_id])
    return _compress_sums(totals)


def merge_sums(parts: Iterable[PackedSums]) -> Iterator[PackedSums]:
    """Merge partial sums by request and compress the totals."""
    return _compress_sums(merge_partial_sums(parts))


def merge_partial_sums(parts: Iterable[PackedSums]) -> dict[int, np.ndarray]:
    """Decompress partial sums and return their totals by request index."""
    totals = {}
    for request_id, (size, compressed) in parts:
        sums = np.frombuffer(pa.decompress(compressed, size))
        totals[request_id] = totals[request_id] + sums if request_id in totals else sums
    return totals


def _compress_sums(totals: dict[int, np.ndarray]) -> Iterator[PackedSums]:
    """Compress each request's sums, which are sparse because most bins of a deep node are empty."""
    for request_id, sums in totals.items():
        yield request_id, (sums.nbytes, pa.compress(sums, asbytes=True))


def _iter_updated_blocks(
    layouts: Sequence[TableLayout],
    requests: Sequence[HistogramRequest],
    rows: Iterable[BlockRow],
) -> Iterator[tuple[_Block, list[int]]]:
    """Yield each block with updated margins, along with the indices of its table's requests."""
    for row in rows:
        table_id = row[0]
        block = _Block(row, layouts[table_id])
        request_ids = [
            i for i, request in enumerate(requests) if request.table == table_id
        ]
        for request_id in request_ids:
            block.catch_up(requests[request_id])
        yield block, request_ids
