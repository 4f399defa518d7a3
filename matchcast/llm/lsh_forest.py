"""MinHash signatures of word shingles and an LSH forest for finding near-duplicate candidates.

See Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search" (2005). Each
tree labels a document with a sequence of MinHash values. A tree is stored as a sorted list of
labels, so a subtree is a contiguous run of labels with a common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, xxhash64

from matchcast.llm import arrays
from matchcast.llm.batches import computed_columns, to_list_array
from matchcast.llm.texts import TextBatch

# Number of additional MinHash values, one byte each, that follow the region prefix in a label.
_TAIL_DEPTH = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are near duplicates, and how surely such a pair is found.

    They are if the Jaccard similarity of their sets of ``shingle_words``-word shingles reaches
    ``threshold``. A *region* of a tree holds the labels that agree in ``region_depth`` values.
    There are so many trees that a pair right at the threshold shares no region with a probability
    of ``miss_probability`` at most. A region is descended until ``leaf_size`` labels are left.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    region_depth: int = 5
    miss_probability: float = 1e-6
    leaf_size: int = 6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def trees(self) -> int:
        tree_miss_probability = 1 - self.threshold**self.region_depth
        return (
            ceil(log(self.miss_probability) / log(tree_miss_probability))
            if tree_miss_probability
            else 1
        )

    def is_reached(self, intersection, union):
        """Check the Jaccard threshold on set sizes (arrays or columns) using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def shingle_sets(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets.

    ASCII letters are lowercased. A non-empty text with fewer than ``shingle_words`` words produces
    a single shingle containing all of them.
    """
    words = TextBatch.of(pc.ascii_lower(column)).split()
    word_counts = words.counts()
    padding = np.maximum(shingle_words - word_counts, 0) * (word_counts > 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - shingle_words + 1, 0)
    starts = arrays.expand_ranges(
        arrays.counts_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    hashes = arrays.ngram_hashes(padded_hashes, shingle_words)[starts]
    offsets = arrays.counts_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = arrays.run_start_mask(hashes, arrays.owners(offsets))
    return hashes[distinct_mask], arrays.counts_to_offsets(distinct_mask)[offsets]


def shingle_column(text: Column, similarity: SimilarityConfig) -> Column:
    """Compute ``shingles``, the text's full set of shingle hashes."""

    def compute_shingles(column: pa.Array) -> dict:
        hashes, offsets = shingle_sets(column, similarity.shingle_words)
        return {"shingles": to_list_array(offsets, hashes.view(np.int64))}

    return computed_columns(compute_shingles, "shingles array<long>", text)


def signature_columns(text: Column, similarity: SimilarityConfig) -> Column:
    """Compute ``n_shingles``, a 128-bit ``digest`` of the shingle set, and per-tree ``labels``."""
    schema = """
        n_shingles long, digest struct<high long, low long>,
        labels array<struct<region long, tail long>>
    """
    return computed_columns(partial(_compute_signatures, similarity), schema, text)


def find_candidate_pairs(
    signatures_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Scan the sorted trees for candidate pairs.

    Returns the columns ``doc_id``, ``other``, ``depth``, ``crowded`` and ``region``. A row with a
    non-null ``other`` is a candidate pair whose labels share a prefix of length ``depth``. Each
    label is paired with the rest of its *leaf* (the largest enclosing subtree with at most
    ``leaf_size`` labels) and with the preceding label in its region. If the leaf is the whole
    region, this covers every pair in the region. Otherwise the pairs are flagged ``crowded``, and a
    row with a null ``other`` records that the document is in a ``region`` whose pairs were not all
    emitted.
    """
    labels_df = signatures_df.select("doc_id", "n_shingles", inline("labels"))
    sort_keys = "region", "tail", xxhash64("region", "doc_id")
    return (
        labels_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_scan_sorted_trees, similarity),
            "doc_id long, other long, depth long, crowded boolean, region long",
        )
    )


def _compute_signatures(similarity: SimilarityConfig, column: pa.Array) -> dict:
    hashes, offsets = shingle_sets(column, similarity.shingle_words)
    shingle_counts = np.diff(offsets)
    starts = offsets[:-1][shingle_counts > 0]
    num_trees = similarity.trees
    depth = similarity.region_depth

    hashes32 = hashes.astype(np.uint32)
    multipliers = arrays.splitmix64(np.arange(num_trees * depth)).astype(np.uint32) | 1
    minhashes = np.array(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    mixed_hashes = arrays.splitmix64(minhashes.T + (np.arange(num_trees * depth) << 32))
    regions = mixed_hashes.reshape(-1, num_trees, depth).sum(axis=2)
    # Each tail reuses the next trees' MinHash values; only the regions need to be independent.
    tail_indices = depth * np.arange(1, num_trees + 1)[:, None] + np.arange(_TAIL_DEPTH)
    tails = mixed_hashes.astype(np.uint8)[:, tail_indices % (num_trees * depth)]
    labels = [np.ravel(part).view(np.int64) for part in (regions, tails)]

    digest = np.zeros((2, len(shingle_counts)), np.uint64)
    digest[:, shingle_counts > 0] = [
        np.add.reduceat(part, starts) for part in (hashes, arrays.splitmix64(hashes))
    ]
    return {
        "n_shingles": shingle_counts,
        "digest": pa.StructArray.from_arrays(
            list(digest.view(np.int64)), ["high", "low"]
        ),
        "labels": to_list_array(
            arrays.counts_to_offsets(num_trees * (shingle_counts > 0)),
            pa.StructArray.from_arrays(labels, ["region", "tail"]),
        ),
    }


def _scan_sorted_trees(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    leaf_size = similarity.leaf_size
    region_depth = similarity.region_depth
    for batch in batches:
        doc_ids, shingle_counts, regions, tails = (
            column.to_numpy() for column in batch.columns
        )
        tail_xor = (tails[1:] ^ tails[:-1]).view(np.uint64)
        common_prefix_bytes = sum(
            tail_xor >> 8 * byte == 0 for byte in range(_TAIL_DEPTH)
        )
        prefix_lengths = (regions[1:] == regions[:-1]) * (
            region_depth + common_prefix_bytes
        )

        # A subtree is too large to be a leaf if it contains leaf_size + 1 consecutive labels.
        window_depths = arrays.sliding_minimum(
            np.pad(prefix_lengths, leaf_size), leaf_size
        )
        oversized_depth = -arrays.sliding_minimum(-window_depths, leaf_size + 1)
        is_crowded = oversized_depth >= region_depth
        leaf_depth = np.maximum(oversized_depth + 1, region_depth)

        def build_batch(
            indices: np.ndarray, other_ids: pa.Array, depths: np.ndarray
        ) -> pa.RecordBatch:
            columns = [
                doc_ids[indices],
                other_ids,
                depths,
                is_crowded[indices],
                regions[indices],
            ]
            return pa.record_batch(
                columns, ["doc_id", "other", "depth", "crowded", "region"]
            )

        for distance in range(1, min(max(leaf_size, 2), len(batch))):
            depths = arrays.sliding_minimum(prefix_lengths, distance)
            indices = np.flatnonzero(
                depths >= (leaf_depth[distance:] if distance > 1 else region_depth)
            )
            pair_sizes = shingle_counts[indices], shingle_counts[indices + distance]
            indices = indices[
                similarity.is_reached(np.minimum(*pair_sizes), np.maximum(*pair_sizes))
            ]
            yield build_batch(indices, doc_ids[indices + distance], depths[indices])

        # The first and last regions may span batch boundaries.
        indices = np.flatnonzero(
            is_crowded | (regions == regions[0]) | (regions == regions[-1])
        )
        yield build_batch(
            indices, pa.nulls(len(indices), pa.int64()), leaf_depth[indices]
        )
