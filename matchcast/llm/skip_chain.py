"""A skip-chain conditional random field with loopy belief propagation.

See Sutton and McCallum, "Collective segmentation and labeling of distant entities in information
extraction" (2004). In addition to the linear chain between adjacent tokens, *skip* edges connect
similar tokens anywhere in a document, so evidence at one mention propagates to all the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TokenGraph:
    """The token graph of a batch of documents; document ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``features`` has one row of feature ids in ``[0, n_features)`` per template. ``skips`` has two
    rows, the earlier and later token index of each skip edge. Indices are unique within each row.
    """

    features: np.ndarray
    n_features: int
    offsets: np.ndarray
    skips: np.ndarray

    def __len__(self) -> int:
        return self.features.shape[1]


class _EdgeGroup:
    """Edges that share one pairwise potential, along with their messages in both directions."""

    def __init__(
        self, weights: np.ndarray, left, right, masked_edges: Sequence[int] = ()
    ):
        self._potential = np.exp(weights - weights.max())
        self._left = left
        self._right = right
        self._absent = np.array(masked_edges, np.int64)
        self._to_left = self._to_right = np.float32(1)

    def _cavities(self, beliefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cavity distributions: each endpoint's belief without this edge's message."""
        return (
            beliefs[:, self._left] / self._to_left,
            beliefs[:, self._right] / self._to_right,
        )

    def pass_messages(self, beliefs: np.ndarray, updated_beliefs: np.ndarray) -> None:
        from_left, from_right = self._cavities(beliefs)
        self._to_right = _normalise_columns(self._potential.T @ from_left)
        self._to_left = _normalise_columns(self._potential @ from_right)
        self._to_right[:, self._absent] = self._to_left[:, self._absent] = 1
        updated_beliefs[:, self._right] *= self._to_right
        updated_beliefs[:, self._left] *= self._to_left

    def gradient(self, beliefs: np.ndarray, one_hot_labels: np.ndarray) -> np.ndarray:
        """Return the observed minus expected counts of each label pair on these edges."""
        from_left, from_right = map(_normalise_columns, self._cavities(beliefs))
        edge_mask = np.ones(from_left.shape[1], np.float32)
        edge_mask[self._absent] = 0
        from_left *= edge_mask / (from_left * (self._potential @ from_right)).sum(
            axis=0
        )
        observed = (one_hot_labels[:, self._left] * edge_mask) @ one_hot_labels[
            :, self._right
        ].T
        return observed - self._potential * (from_left @ from_right.T)


def _normalise_columns(columns: np.ndarray) -> np.ndarray:
    columns *= 1 / columns.sum(axis=0)
    return columns


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with log-potentials for feature-label pairs and label pairs on chain and skip edges."""

    feature_weights: np.ndarray
    chain_weights: np.ndarray
    skip_weights: np.ndarray
    sweeps: int = 8

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal label probabilities, with shape ``(n_labels, n_tokens)``."""
        return _normalise_columns(self._propagate(graph)[0])

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, list[_EdgeGroup]]:
        """Run sum-product message passing, updating all edges synchronously in each iteration."""
        scores = sum(
            self.feature_weights.take(row, axis=0) for row in graph.features
        ).T.copy()
        unary_potentials = np.exp(np.maximum(scores - scores.max(axis=0), -25))
        cross_document_edges = (
            graph.offsets[(graph.offsets > 0) & (graph.offsets < len(graph))] - 1
        )
        edge_groups = [
            _EdgeGroup(
                self.chain_weights,
                slice(None, -1),
                slice(1, None),
                cross_document_edges,
            ),
            _EdgeGroup(self.skip_weights, *graph.skips),
        ]
        beliefs = unary_potentials
        for _ in range(self.sweeps):
            updated_beliefs = unary_potentials.copy()
            for edges in edge_groups:
                edges.pass_messages(beliefs, updated_beliefs)
            beliefs = updated_beliefs
        return beliefs, edge_groups

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        n_labels: int,
        epochs: int = 8,
        learning_rate: float = 0.5,
    ) -> SkipChainCRF:
        """Maximise the label likelihood with AdaGrad, using beliefs as approximate marginals.

        Skip edges learn only the penalty for mismatched labels. If they could reward agreement on a
        particular label, any sufficiently frequent word would be assigned that label.
        """
        shapes = (
            (batches[0][0].n_features, n_labels),
            (n_labels, n_labels),
            (n_labels, n_labels),
        )
        weights = [np.zeros(shape, np.float32) for shape in shapes]
        accumulators = [np.full(shape, 0.1, np.float32) for shape in shapes]
        model = cls(*weights)
        for graph, labels in epochs * list(batches):
            one_hot_labels = np.eye(n_labels, dtype=np.float32)[:, labels]
            beliefs, edge_groups = model._propagate(graph)
            chain_gradient, skip_gradient = (
                edges.gradient(beliefs, one_hot_labels) for edges in edge_groups
            )
            skip_gradient = (skip_gradient + skip_gradient.T) * (1 - np.eye(n_labels))
            residuals = np.tile(
                one_hot_labels - _normalise_columns(beliefs), len(graph.features)
            )
            active_features, inverse_indices = np.unique(
                graph.features.ravel(), return_inverse=True
            )
            feature_gradient = np.column_stack(
                [np.bincount(inverse_indices, row) for row in residuals]
            )
            updates = zip(
                (active_features, ..., ...),
                (feature_gradient, chain_gradient, skip_gradient),
            )
            for weight, accumulator, (rows, gradient) in zip(
                weights, accumulators, updates
            ):
                accumulator[rows] += gradient**2
                weight[rows] += learning_rate * gradient / np.sqrt(accumulator[rows])
        return model
