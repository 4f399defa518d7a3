"""Compress vectors to short codes with product quantization.

Each integer vector is split into equal-length subvectors, and each subvector is replaced by the index
of the nearest centroid in its subspace's codebook. Codebooks are trained on all vectors with Lloyd's
algorithm. Blocks of subvectors are indexed as k-d trees once and materialized in shared storage. Each
iteration runs a dual-tree traversal of every block against its codebook (see ``dual_tree``), and tasks
emit only per-centroid totals. Vectors are never shuffled, and because all sums are integers, results
do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    flatten,
    from_json,
    inline,
    lit,
    transform,
)

from matchcast.llm.dual_tree import KDTree, assign, codebook_tree, squared_norms
from matchcast.llm.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    tree_aggregate_batches,
    valid_vector_or_null,
    infer_dimension,
)
from matchcast.operators.frames import column
from matchcast.sources import storage
from matchcast.sources.workspace import materialize, scratch_scope

# Target number of integers per k-d tree, which bounds task memory.
TREE_CELLS = 2**16

_TREES_SCHEMA = "part long, tree binary"


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantizer with integer ``codebooks`` of shape (parts, entries, subvector length)."""

    dimension: int
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        parts: int = 8,
        entries: int = 16,
        rounds: int = 6,
        of: str = "embedding",
        key: str = "vec_id",
    ) -> ProductQuantizer:
        """Train codebooks on a column of integer vectors, such as the output of ``to_fixed_point``.

        Centroids are seeded from the vectors with the smallest keys (nulls last, ties broken by
        vector). Fewer than ``entries`` vectors give fewer centroids, and empty input gives none. Each
        iteration moves a centroid to the floored mean of its subvectors; empty clusters are unchanged.

        Vectors are not deduplicated. Those that are null, contain a null or differ from the most
        common length are skipped. Vectors are zero-padded to a multiple of ``parts``. Raises
        ``ValueError`` if values are large enough for a squared distance to overflow 64 bits.
        """
        dimension = infer_dimension(df, column(of))
        vector_col = valid_vector_or_null(column(of), dimension).alias("vector")
        vectors_df = df.select(column(key).alias("key"), vector_col).dropna(
            subset="vector"
        )
        seed_rows = (
            vectors_df.orderBy(asc_nulls_last("key"), "vector").limit(entries).collect()
        )
        seeds = np.array([row.vector for row in seed_rows], np.int64).reshape(
            len(seed_rows), dimension
        )
        return cls(dimension, _split_subvectors(seeds, parts)).refined(df, rounds, of)

    @scratch_scope()
    def refined(
        self, df: DataFrame, rounds: int, of: str = "embedding"
    ) -> ProductQuantizer:
        """Return the quantizer after further Lloyd iterations on the same or drifted vectors.

        Centroid indices are preserved, and training stops early once no centroid moves. The codebooks
        are unchanged if there is no valid vector of the quantizer's dimension.
        """
        dimension = self.dimension
        codebooks = self.codebooks
        if not (rounds and codebooks.size):
            return self
        vectors_df = df.select(
            valid_vector_or_null(column(of), dimension).alias("vector")
        )
        trees_df = materialize(
            vectors_df.mapInArrow(
                partial(_build_trees, dimension, len(codebooks)), _TREES_SCHEMA
            )
        )
        for _ in range(rounds):
            previous = codebooks
            codebooks = _update_codebooks(codebooks, trees_df)
            if np.array_equal(previous, codebooks):
                break
        return ProductQuantizer(dimension, codebooks)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a JSON file. They are required to decode stored codes."""
        shape = self.codebooks.shape
        entries = self.codebooks.ravel().tolist()
        payload = {"dimension": self.dimension, "shape": shape, "entries": entries}
        storage.write_json(spark, path, payload, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductQuantizer:
        """Load the exact codebooks written by ``save``."""
        payload = storage.read_json(spark, path)
        return cls(
            payload["dimension"], np.int64(payload["entries"]).reshape(payload["shape"])
        )

    def encode(self, df: DataFrame, of: str = "embedding") -> DataFrame:
        """Add ``codes`` (each subvector's nearest centroid) and ``error`` (the squared distance).

        Ties go to the lower centroid index. Both columns are null for vectors that ``fit`` would
        skip, and they replace existing columns of the same names.
        """
        dimension = self.dimension
        codebooks = self.codebooks
        parts = len(self.codebooks)

        @arrow_udf("codes array<int>, error long")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            block_results = [
                _nearest(codebooks, block)
                for block in _blocks(vectors, dimension, parts)
            ]
            results = np.vstack([np.zeros((0, parts + 1), np.int64), *block_results])
            codes = matrix_to_vectors(results[:, :-1].astype(np.int32), vectors)
            errors = pc.list_element(matrix_to_vectors(results[:, -1:], vectors), 0)
            return pa.StructArray.from_arrays([codes, errors], ["codes", "error"])

        passthrough_cols = (
            column(name)
            for name in df.columns
            if name.lower() not in ("codes", "error")
        )
        return df.select(
            *passthrough_cols,
            inline(array(encode_batch(valid_vector_or_null(column(of), dimension)))),
        )

    def decoded(self, codes: Column) -> Column:
        """Reconstruct the approximate vector from its ``codes``."""
        _, entries, subvector_dim = self.codebooks.shape
        flat_codebooks = from_json(
            lit(str(self.codebooks.ravel().tolist())), "array<long>"
        )

        def lookup_centroid(code: Column, part: Column) -> Column:
            return F.slice(
                flat_codebooks,
                (part * entries + code) * subvector_dim + 1,
                subvector_dim,
            )

        return F.slice(flatten(transform(codes, lookup_centroid)), 1, self.dimension)


def _split_subvectors(matrix: np.ndarray, parts: int) -> np.ndarray:
    """Split vectors into a zero-padded array of shape (parts, vectors, subvector length)."""
    num_vectors, dimension = matrix.shape
    limit = math.isqrt((2**63 - 1) // max(dimension, 1)) // 2
    if matrix.max(initial=0) > limit or matrix.min(initial=0) < -limit:
        raise ValueError(
            f"squared distances outgrow 64 bits with entries beyond {limit:,}"
        )
    padded = np.pad(matrix, ((0, 0), (0, -dimension % parts)))
    return (
        padded.reshape(num_vectors, parts, math.ceil(dimension / parts))
        .swapaxes(0, 1)
        .copy()
    )


def _blocks(vectors: pa.Array, dimension: int, parts: int) -> Iterator[np.ndarray]:
    """Yield the non-null vectors as blocks of subvectors, sized for one k-d tree per subspace."""
    matrix = vectors_to_matrix(vectors, dimension, np.int64)
    if num_blocks := min(math.ceil(matrix.size / parts / TREE_CELLS), len(matrix)):
        yield from (
            _split_subvectors(block, parts)
            for block in np.array_split(matrix, num_blocks)
        )


def _build_trees(
    dimension: int, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch["vector"], dimension, parts):
            trees = [KDTree.build(points).to_bytes() for points in block]
            yield pa.record_batch({"part": list(range(parts)), "tree": trees})


def _update_codebooks(codebooks: np.ndarray, trees_df: DataFrame) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm in a single pass over the materialized trees."""
    totals = tree_aggregate_batches(
        trees_df, partial(_compute_cluster_totals, codebooks), np.add, codebooks.nbytes
    )
    if totals is None:
        return codebooks
    sums, counts = np.split(totals, [-1], axis=2)
    return np.where(
        counts > 0, (sums // np.maximum(counts, 1)).astype(np.int64), codebooks
    )


def _compute_cluster_totals(codebooks: np.ndarray, trees: pa.RecordBatch) -> np.ndarray:
    """Return the sum of assigned subvectors, followed by their count, per subspace and centroid."""
    parts, entries, subvector_dim = codebooks.shape
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    centroid_trees = list(map(codebook_tree, codebooks))
    for part, tree in zip(trees["part"].to_pylist(), trees["tree"]):
        totals[part] += assign(
            KDTree.from_bytes(tree.as_py()), centroid_trees[part]
        ).totals(entries)
    # Use Python integers because sums over the whole table may overflow 64 bits.
    return totals.astype(object)


def _nearest(codebooks: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return one row per vector in the block: its codes followed by its squared error."""
    codes, error = [], 0
    for points, codebook in zip(block, codebooks):
        codes.append(assign(KDTree.build(points), codebook_tree(codebook)).entries())
        error += squared_norms(points - codebook[codes[-1]])
    return np.column_stack([*codes, error])
