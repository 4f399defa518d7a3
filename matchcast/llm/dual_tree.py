"""Dual-tree nearest-neighbour search that assigns points to codebook entries.

Distance bounds between bounding boxes prune whole pairs of nodes (Curtin, 2017). A point node with
only one remaining candidate entry is assigned in bulk, using its cached sum. Per-point distances
are only computed for unresolved leaves. All arithmetic uses integers, so the result is identical
to a brute-force search.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from matchcast.llm.arrays import (
    expand_ranges,
    run_start_mask,
    find_runs,
    sort_with_indices,
    group_indices_by_key,
)

POINTS_PER_LEAF = 32


class KDTree(NamedTuple):
    """A balanced k-d tree with nodes numbered in breadth-first order.

    Each node covers ``points[start : start + size]`` and stores their sum and the ``low`` and
    ``high`` corners of their bounding box. Its children are ``first_child`` and
    ``first_child + 1``; ``first_child`` is 0 for a leaf. ``order`` holds each point's input index.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first_child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int = POINTS_PER_LEAF) -> KDTree:
        """Median-split nodes on their widest axis until they fit a leaf or all points are equal."""
        order = np.arange(len(points))
        levels = []
        num_nodes = 1
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            positions = expand_ranges(starts, sizes)
            offsets = np.cumsum(sizes) - sizes
            members = points.take(order[positions], axis=0)
            low = np.minimum.reduceat(members, offsets)
            high = np.maximum.reduceat(members, offsets)
            split_mask = (sizes > leaf_size) & (low < high).any(axis=1)
            first_child = np.where(
                split_mask, num_nodes + 2 * np.cumsum(split_mask) - 2, 0
            )
            levels.append(
                (
                    starts,
                    sizes,
                    first_child,
                    low,
                    high,
                    np.add.reduceat(members, offsets),
                )
            )

            node_ids = np.repeat(np.arange(len(sizes)), sizes)
            coords = members[
                np.arange(len(members)), (high - low).argmax(axis=1)[node_ids]
            ]
            _, sort_order = sort_with_indices(
                node_ids * (np.ptp(coords) + 1) + coords - coords.min()
            )
            order[positions] = order[positions[sort_order]]

            starts = starts[split_mask]
            sizes = sizes[split_mask]
            num_nodes = num_nodes + 2 * split_mask.sum()
            starts = np.column_stack([starts, starts + sizes // 2]).ravel()
            sizes = np.column_stack([sizes // 2, sizes - sizes // 2]).ravel()
        return cls(points[order], order, *map(np.concatenate, zip(*levels)))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for values in self:
            np.save(
                stream, values.astype(np.min_scalar_type(-np.abs(values).max() - 1))
            )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> KDTree:
        stream = io.BytesIO(content)
        return cls(*(np.load(stream).astype(np.int64) for _ in cls._fields))

    def descend(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's children (or the node itself for a leaf) and the count per node."""
        left_child = self.first_child[nodes]
        counts = 1 + (left_child > 0)
        return (
            expand_ranges(np.where(left_child > 0, left_child, nodes), counts),
            counts,
        )


class Assignment(NamedTuple):
    """Codebook entries assigned to whole ``nodes`` and to the individual points at ``places``."""

    tree: KDTree
    nodes: np.ndarray
    node_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray

    def totals(self, num_entries: int) -> np.ndarray:
        """Return one row per entry: the sum of its assigned points, followed by their count."""
        tree = self.tree
        totals = np.zeros((num_entries, tree.points.shape[1] + 1), np.int64)
        np.add.at(totals[:, :-1], self.node_entries, tree.sums[self.nodes])
        np.add.at(totals[:, -1], self.node_entries, tree.sizes[self.nodes])
        for total, values in zip(totals.T, (*tree.points[self.places].T, 1)):
            np.add.at(total, self.place_entries, values)
        return totals

    def entries(self) -> np.ndarray:
        """Return the entry assigned to each point, in input order."""
        tree = self.tree
        labels = np.empty(len(self.tree.points), np.int64)
        sizes = tree.sizes[self.nodes]
        labels[tree.order[expand_ranges(tree.starts[self.nodes], sizes)]] = (
            self.node_entries.repeat(sizes)
        )
        labels[tree.order[self.places]] = self.place_entries
        return labels


def codebook_tree(codebook: np.ndarray) -> KDTree:
    """Build a tree with one leaf per distinct entry. Duplicates resolve to the first occurrence."""
    unique_entries, first_indices = np.unique(codebook, axis=0, return_index=True)
    tree = KDTree.build(unique_entries, leaf_size=1)
    return tree._replace(order=first_indices[tree.order])


def assign(point_tree: KDTree, entry_tree: KDTree) -> Assignment:
    """Assign each point to its nearest entry in a ``codebook_tree``; ties go to the lowest index.

    Active node pairs are kept sorted by point node and expanded one level at a time.
    """
    nodes = np.array([0])
    candidates = np.array([0])
    resolved = []
    unresolved = []
    while len(nodes):
        keep_mask = _may_contain_nearest(point_tree, nodes, entry_tree, candidates)
        nodes = nodes[keep_mask]
        candidates = candidates[keep_mask]
        run_starts, counts = find_runs(nodes)
        all_leaves = np.logical_and.reduceat(
            entry_tree.first_child[candidates] == 0, run_starts
        )
        is_resolved = np.repeat(all_leaves & (counts == 1), counts)
        needs_scan = np.repeat(all_leaves & (counts > 1), counts) & (
            point_tree.first_child[nodes] == 0
        )
        pairs = np.stack([nodes, entry_tree.starts[candidates]])
        resolved.append(pairs[:, is_resolved])
        unresolved.append(pairs[:, needs_scan])

        is_active = ~(is_resolved | needs_scan)
        candidates, fanout = entry_tree.descend(candidates[is_active])
        nodes, fanout = point_tree.descend(nodes[is_active].repeat(fanout))
        sort_order = np.argsort(nodes, kind="stable")
        nodes = nodes[sort_order]
        candidates = candidates.repeat(fanout)[sort_order]

    resolved_nodes, nearest = np.hstack(resolved)
    point_assignments = _brute_force_nearest(
        point_tree, entry_tree, *np.hstack(unresolved)
    )
    return Assignment(
        point_tree, resolved_nodes, entry_tree.order[nearest], *point_assignments
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _may_contain_nearest(
    point_tree: KDTree, nodes: np.ndarray, entry_tree: KDTree, candidates: np.ndarray
) -> np.ndarray:
    """Check whether any point in a node could be as close to a candidate node as to its best entry.

    The best entry is chosen from the first entry of each candidate, minimizing the distance to the
    node's farthest corner. Along each axis, a candidate's squared-distance margin over that entry
    is largest at one of the two bounds of the node's box.
    """
    low = point_tree.low[nodes]
    high = point_tree.high[nodes]
    first_entries = entry_tree.points[entry_tree.starts[candidates]]
    max_dists = squared_norms(np.maximum(first_entries - low, high - first_entries))
    run_starts, counts = find_runs(nodes)
    min_indices = np.flatnonzero(
        max_dists == np.minimum.reduceat(max_dists, run_starts).repeat(counts)
    )
    best = first_entries[min_indices[run_start_mask(nodes[min_indices])].repeat(counts)]

    candidate_box = entry_tree.low[candidates], entry_tree.high[candidates]
    margins = (
        (bound - best) ** 2 - (bound - bound.clip(*candidate_box)) ** 2
        for bound in (low, high)
    )
    return np.maximum(*margins).sum(axis=1) >= 0


def _brute_force_nearest(
    point_tree: KDTree, entry_tree: KDTree, leaves: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the points in ``leaves`` and each one's nearest candidate entry."""
    nearest = np.full(len(point_tree.points), -1)
    min_distances = np.full(len(point_tree.points), np.iinfo(np.int64).max)
    for entry_idx, pairs in group_indices_by_key(entry_tree.order[candidates]):
        entry = entry_tree.points[candidates[pairs[0]]]
        positions = expand_ranges(
            point_tree.starts[leaves[pairs]], point_tree.sizes[leaves[pairs]]
        )
        # Squared distance minus the point's squared norm, which is the same for every entry.
        distances = entry @ entry - point_tree.points.take(positions, axis=0) @ (
            2 * entry
        )
        closer = np.flatnonzero(distances < min_distances[positions])
        nearest[positions[closer]], min_distances[positions[closer]] = (
            entry_idx,
            distances[closer],
        )
    positions = np.flatnonzero(nearest >= 0)
    return positions, nearest[positions]
