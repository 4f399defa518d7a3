"""Aggregate binned examples into patterns and pack the patterns into blocks for boosting.

Trees cannot distinguish examples that fall into the same bins, so such examples have the same
margin in every fit, regardless of fold or label. Their total gradient depends only on that margin
and on their summed weights and labels. One *pattern* (a distinct combination of bins) therefore
represents all its examples, and the cost of a pass scales with the number of patterns rather than
rows. Only scoring needs individual labels.

Fractional labels, such as thirds and fifths, leave different remainders, which changes how their
gradients are rounded. A pattern has one *variant* per distinct remainder. Each variant has its own
gradient but shares the pattern's margins and histogram updates.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

BINNED_SCHEMA = "table int, pattern binary, fold int, weight long, labels binary"
BLOCK_SCHEMA = "table int, patterns binary, examples binary, margins binary"
BlockRow = tuple[int, bytes, bytes, bytes]

# Flush a block once it reaches this many cells (lanes x patterns) or this many examples.
CELLS_PER_BLOCK, EXAMPLES_PER_BLOCK = 2**20, 2**19
# Each extra bin combination in a bundle costs about as much as aggregating this many patterns.
PATTERNS_PER_COMBINATION = 64


class TableLayout(NamedTuple):
    """The table metadata that executor tasks need.

    Holds each feature's first bin index, the number of lanes and outputs, each target's
    quantisation step (``grains``) and minimum label, and the held-out folds in ascending order.
    """

    bin_starts: np.ndarray
    lanes: int
    outputs: int
    grains: np.ndarray
    lowest_labels: np.ndarray
    folds: np.ndarray

    @property
    def pattern_type(self) -> np.dtype:
        """Structured dtype of the bins and the label remainders, which determine rounding."""
        bin_type = np.min_scalar_type(self.bin_starts[-1])
        num_features = len(self.bin_starts) - 1
        return np.dtype(
            [("bins", bin_type, (num_features,)), ("rests", float, self.grains.shape)]
        )

    @property
    def bin_bytes(self) -> int:
        """Size in bytes of the bins, the prefix shared by all variants of a pattern."""
        return self.pattern_type["bins"].itemsize


def bin_examples(
    table: int,
    cuts: Sequence[np.ndarray],
    layout: TableLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin rows of (fold, weight, array of features and labels) into ``BINNED_SCHEMA`` rows."""
    for batch in batches:
        fold, weight, features_and_labels = batch.columns
        shape = len(batch), len(cuts) + len(layout.grains)
        values = (
            features_and_labels.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(shape)
            .T
        )
        labels = values[len(cuts) :].T
        patterns = np.zeros(len(batch), layout.pattern_type)
        for i, feature_cuts in enumerate(cuts):
            patterns["bins"][:, i] = layout.bin_starts[i] + feature_cuts.searchsorted(
                values[i]
            )
        if layout.outputs == 1:
            patterns["rests"] = np.fmod(np.nan_to_num(labels), 2 * layout.grains)
        yield pa.record_batch(
            {
                "table": np.full(len(batch), table, np.int32),
                "pattern": _pack_rows(patterns),
                "fold": fold.cast(pa.int32()),
                "weight": weight,
                "labels": _pack_rows(labels),
            }
        )


def pack_blocks(
    layouts: Sequence[TableLayout], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack binned examples, sorted by table and pattern, into ``BLOCK_SCHEMA`` rows without margins."""
    for table, rows in _iter_block_examples(layouts, batches):
        patterns, examples = map(
            pickle.dumps, _aggregate_examples(rows, layouts[table])
        )
        binary_columns = {
            "patterns": [patterns],
            "examples": [examples],
            "margins": [b""],
        }
        yield pa.record_batch(
            {"table": pa.array([table], pa.int32()), **binary_columns}
        )


def _iter_block_examples(
    layouts: Sequence[TableLayout], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, pa.Table]]:
    """Yield the table index and the examples of each block."""
    buffer, table, num_cells = [], None, 0
    for batch in batches:
        table_ids = batch["table"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(table_ids, prepend=-1, append=-1))
        ):
            is_full = (
                num_cells >= CELLS_PER_BLOCK
                or sum(map(len, buffer)) >= EXAMPLES_PER_BLOCK
            )
            if buffer and (is_full or table_ids[start] != table):
                yield table, pa.Table.from_batches(buffer)
                buffer, num_cells = [], 0
            table = int(table_ids[start])
            buffer.append(batch[start:end])
            num_cells += _count_cells(buffer[-1]["pattern"].unique(), layouts[table])
    if buffer:
        yield table, pa.Table.from_batches(buffer)


def _count_cells(variants: pa.Array, layout: TableLayout) -> int:
    """Return the number of per-pattern margins or per-variant label totals, whichever is larger."""
    patterns = pc.binary_slice(variants, 0, layout.bin_bytes).unique()
    return max(
        len(patterns) * layout.lanes,
        len(variants) * len(layout.grains) * len(layout.folds),
    )


def _aggregate_examples(rows: pa.Table, layout: TableLayout) -> tuple[tuple, dict]:
    """Return the aggregates needed in every pass and the held-out examples needed only for scoring.

    Weights and label totals are summed by target, fold and variant over the examples outside the
    fold. Examples inside the fold are stored by (target, fold) as pattern IDs, labels and weights.
    """
    encoded_variants = rows["pattern"].combine_chunks().dictionary_encode()
    variants = _unpack_rows(encoded_variants.dictionary, layout.pattern_type)
    variant_ids = encoded_variants.indices.to_numpy()
    labels_by_target = (
        _unpack_rows(rows["labels"].combine_chunks(), float).reshape(len(rows), -1).T
    )
    folds = rows["fold"].to_numpy()
    row_weights = rows["weight"].to_numpy()
    encoded_patterns = _pack_rows(variants["bins"]).dictionary_encode()
    bins = _unpack_rows(
        encoded_patterns.dictionary, layout.pattern_type["bins"]
    ).T.copy()
    pattern_ids = encoded_patterns.indices.to_numpy()
    remainders = variants["rests"].T.copy()
    row_pattern_ids = pattern_ids[variant_ids]

    weights = np.zeros((len(labels_by_target), len(layout.folds), 1, len(variants)))
    totals = np.repeat(weights, layout.outputs, axis=2)
    examples = {}
    for target, labels in enumerate(labels_by_target):
        has_label = ~np.isnan(labels)
        if layout.outputs == 1:
            # Totals are exact only within the label range, so move its offset into the remainders.
            min_label = layout.lowest_labels[target]
            offset = min_label - np.fmod(min_label, 2 * layout.grains[target])
            output_labels = [
                np.nan_to_num(labels) - remainders[target, variant_ids] - offset
            ]
            remainders[target] += offset
        else:
            output_labels = labels == np.arange(layout.outputs)[:, None]
        for fold_idx, fold in enumerate(layout.folds.tolist()):
            train_weights, is_held_out = row_weights * (
                has_label & (folds != fold)
            ), has_label & (folds == fold)
            weights[target, fold_idx] = np.bincount(variant_ids, train_weights)
            totals[target, fold_idx] = [
                np.bincount(variant_ids, train_weights * y) for y in output_labels
            ]
            examples[target, fold] = [
                _downcast_unsigned(column[is_held_out])
                for column in (row_pattern_ids, labels, row_weights)
            ]

    bin_ranges = (
        np.arange(*bounds, dtype=bins.dtype) for bounds in pairwise(layout.bin_starts)
    )
    split_bitmaps = [
        np.packbits(feature_bins > thresholds[:, None], axis=1)
        for feature_bins, thresholds in zip(bins, bin_ranges)
    ]
    variant_arrays = map(_downcast_unsigned, (pattern_ids, remainders, weights, totals))
    return (
        np.concatenate(split_bitmaps),
        _bundle_features(bins),
        *variant_arrays,
    ), examples


def _bundle_features(bins: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bundle features with few enough distinct bin combinations to be aggregated as one feature.

    Each bundle holds the combination code of every pattern and the bins of every combination.
    """
    groups = []
    combination_budget = bins.shape[1] // PATTERNS_PER_COMBINATION
    for feature_bins in bins:
        distinct_bins, codes = np.unique(feature_bins, return_inverse=True)
        for i, (members, cardinality, group_codes) in enumerate(groups):
            pairs, joint_codes = np.unique(
                group_codes * len(distinct_bins) + codes, return_inverse=True
            )
            if len(pairs) <= max(combination_budget, cardinality + len(distinct_bins)):
                groups[i] = ([*members, feature_bins], len(pairs), joint_codes)
                break
        else:
            groups.append(([feature_bins], len(distinct_bins), codes))

    bundles = []
    for members, cardinality, codes in groups:
        combinations = np.empty((len(members), cardinality), bins.dtype)
        combinations[:, codes] = members
        bundles.append((_downcast_unsigned(codes), combinations))
    return bundles


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned dtype that holds the values losslessly, if there is one."""
    if values.size and 0 <= values.min() and values.max() < 2**32:
        downcast = values.astype(np.min_scalar_type(int(values.max())))
        if np.array_equal(downcast, values):
            return downcast
    return values


def _pack_rows(rows: np.ndarray) -> pa.Array:
    """Serialise each row of an array as one binary value."""
    row_bytes = rows.itemsize * int(np.prod(rows.shape[1:]))
    buffer = pa.py_buffer(rows.tobytes())
    return pa.Array.from_buffers(pa.binary(row_bytes), len(rows), [None, buffer]).cast(
        pa.binary()
    )


def _unpack_rows(packed: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:end], dtype)
