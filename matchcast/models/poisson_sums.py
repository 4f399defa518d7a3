"""Executor-side Poisson regression: sum the loss and its derivatives for several fits at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matchcast.session import register_pickle_by_value
from matchcast.workers import freeze_imports

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "examples long, size long, cells binary"
SUMS_SCHEMA = "held_out long, place long, total double"


class CoefficientEstimate(NamedTuple):
    """The ``coefficients`` of the selected ``features`` after centring, with the intercept last."""

    features: list[int]
    centres: np.ndarray
    coefficients: np.ndarray


def pack_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of [fold, weight, label, *features] arrays into one ``BLOCK_SCHEMA`` row.

    Transferring individual rows to Python costs more than summing them, so it is done only once.
    """
    for batch in filter(len, batches):
        column_bytes = batch[0].flatten().to_numpy().reshape(len(batch), -1).T.tobytes()
        compressed = pa.compress(column_bytes, asbytes=True)
        yield pa.record_batch(
            {
                "examples": [len(batch)],
                "size": [len(column_bytes)],
                "cells": [compressed],
            }
        )


def sum_derivatives(
    guesses: Mapping[int, CoefficientEstimate], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the loss and its derivatives for each estimate, excluding its held-out fold.

    The ``place`` column of ``SUMS_SCHEMA`` indexes the concatenated loss, gradient and Hessian.
    """
    freeze_imports()
    totals = {}
    for folds, weights, labels, *feature_columns in _unpack_blocks(batches):
        for held_out, estimate in guesses.items():
            train_idx = np.flatnonzero(folds != held_out)
            design_matrix = np.ones((len(estimate.coefficients), len(train_idx)))
            for row, feature_idx, centre in zip(
                design_matrix, estimate.features, estimate.centres
            ):
                np.subtract(
                    feature_columns[feature_idx].take(train_idx), centre, out=row
                )
            sums = _compute_loss_derivatives(
                design_matrix,
                estimate.coefficients,
                labels.take(train_idx),
                weights.take(train_idx),
            )
            totals[held_out] = totals.get(held_out, 0) + sums
    for held_out, sums in totals.items():
        indices = np.arange(len(sums))
        yield pa.record_batch(
            {"held_out": [held_out] * len(sums), "place": indices, "total": sums}
        )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for num_examples, size, compressed in zip(*batch.columns):
            column_bytes = pa.decompress(compressed.as_buffer(), size.as_py())
            yield np.frombuffer(column_bytes).reshape(-1, num_examples.as_py())


def _compute_loss_derivatives(
    design_matrix: np.ndarray,
    coefficients: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the concatenated loss, gradient and Hessian. On overflow, the loss is not finite."""
    with np.errstate(over="ignore", invalid="ignore"):
        margins = coefficients @ design_matrix
        weighted_means = weights * np.exp(margins)
        weighted_labels = weights * labels
        loss = (weighted_means - weighted_labels * margins).sum()
        hessian = design_matrix * weighted_means @ design_matrix.T
        return np.concatenate(
            [
                [loss],
                design_matrix @ (weighted_means - weighted_labels),
                hessian.ravel(),
            ]
        )
