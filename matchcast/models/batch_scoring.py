"""Vectorized tree ensemble scoring for large tables, evaluating all trees on a batch at once.

Spark ML traverses each tree one row at a time. This module evaluates each distinct split once per
batch and routes rows through the trees as bitsets, as in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchcast.models.histograms import route_to_nodes
from matchcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Rows scored per chunk. Bounds task memory (a few bytes per row per tree) for any Spark batch size.
ROWS_AT_ONCE = 2**14


class PlainTree(NamedTuple):
    """A complete binary tree in heap order. A row goes right if its feature exceeds the threshold."""

    features: Sequence[int]
    thresholds: Sequence[float]
    leaves: Sequence[float]


class Chain(NamedTuple):
    """An additive tree ensemble. ``splits`` indexes into the concatenated ``cuts`` of all features."""

    cuts: list[np.ndarray]
    splits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[PlainTree], features: int) -> Chain:
        """Build an ensemble from trees that all have the same depth, which must be at least 1."""
        splits_by_tree = [list(zip(tree.features, tree.thresholds)) for tree in trees]
        split_indices = {
            split: index
            for index, split in enumerate(sorted(set().union(*splits_by_tree)))
        }
        return cls(
            [
                np.array(
                    [
                        cut
                        for split_feature, cut in split_indices
                        if split_feature == feature
                    ]
                )
                for feature in range(features)
            ],
            np.array(
                [
                    [split_indices[split] for split in tree_splits]
                    for tree_splits in splits_by_tree
                ]
            ),
            np.array([tree.leaves for tree in trees]),
        )

    def add_leaves(self, columns: np.ndarray, margins: np.ndarray) -> None:
        """Add each tree's predictions to ``margins`` in place. ``columns`` has shape (features, rows)."""
        left_masks = [
            np.packbits(values <= cuts[:, None], axis=1)
            for values, cuts in zip(columns, self.cuts)
        ]
        leaf_indices = route_to_nodes(
            ~np.concatenate(left_masks), len(margins), self.splits
        )
        for leaves, indices in zip(self.leaves, leaf_indices):
            margins += leaves.take(indices, mode="clip")


def predict_chains(chains: Sequence[Chain], rows: pa.Array) -> pa.Array:
    """Return an array of raw margins, one per ensemble, for each feature vector."""
    values = (
        rows.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), len(chains[0].cuts))
    )
    margins = np.zeros((len(chains), len(rows)))
    for start in range(0, len(rows), ROWS_AT_ONCE):
        chunk = slice(start, start + ROWS_AT_ONCE)
        columns = values[chunk].T.copy()
        for chain, chain_margins in zip(chains, margins):
            chain.add_leaves(columns, chain_margins[chunk])
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(chains)
    return pa.ListArray.from_arrays(offsets, margins.T.ravel())
