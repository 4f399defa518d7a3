"""Validate embedding columns, convert them to and from matrices, and aggregate over their batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    desc,
    exists,
    floor,
    lit,
    size,
    spark_partition_id,
    transform,
    when,
)

from matchcast.llm.arrays import counts_to_offsets
from matchcast.operators.frames import column, with_expensive_columns
from matchcast.workers import freeze_imports

Summary = TypeVar("Summary")

# Maximum number and total size in bytes of the summaries merged by one task or the Spark driver.
FAN_IN, MERGED_BYTES = 16, 2**27

_SUMMARY_SCHEMA = "summary binary"


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty and free of null, NaN and infinite elements."""
    # NaN sorts above infinity.
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(is_bounded & ~exists(vector, lambda x: x.isNull()), lit(False))


def infer_dimension(rows: DataFrame, vector: Column) -> int:
    """Return the most common length of the finite vectors (largest on ties), or 0 if there are none."""
    length_counts = (
        rows.filter(is_finite_vector(vector))
        .groupBy(size(vector).alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    return most_common.length if most_common else 0


def valid_vector_or_null(vector: Column, dimension: int) -> Column:
    """Return the vector if it is finite and has ``dimension`` elements, otherwise null."""
    return when((size(vector) == dimension) & is_finite_vector(vector), vector)


def to_fixed_point(
    rows: DataFrame, scale: int, offset: int = 0, of: str = "embedding"
) -> DataFrame:
    """Keep rows with finite vectors, mapping each element to the long ``floor(scale * x) + offset``."""
    quantized = transform(
        column(of), lambda x: floor(x.cast("double") * scale) + offset
    )
    return with_expensive_columns(
        rows.filter(is_finite_vector(column(of))), **{of: quantized}
    )


def vectors_to_matrix(vectors: pa.Array, dimension: int, dtype: type) -> np.ndarray:
    """Convert a ``valid_vector_or_null`` column to a matrix with one row per non-null vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(
        len(vectors) - vectors.null_count, dimension
    )


def matrix_to_vectors(matrix: np.ndarray, like: pa.Array) -> pa.ListArray:
    """Convert matrix rows to a list array with nulls in the same positions as ``like``."""
    lengths = like.is_valid().to_numpy(zero_copy_only=False) * matrix.shape[1]
    offsets = pa.array(counts_to_offsets(lengths), pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=like.is_null())


def tree_aggregate_batches(
    rows: DataFrame,
    summarize_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: int = 0,
) -> Summary | None:
    """Compute and merge fixed-size summaries of all batches. Return None for empty input.

    Summaries are merged within each partition and then combined by tree reduction, so no process
    holds more than about ``FAN_IN`` of them regardless of table size. If their combined
    ``summary_bytes`` would exceed ``MERGED_BYTES``, the fan-in is reduced, to a minimum of two per
    task and one on the Spark driver.
    """

    def merge_all(summaries: Iterator[Summary]) -> Summary | None:
        return reduce(merge, summaries, next(summaries, None))

    def deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            cloudpickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["summary"]
        )

    def compute_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
        return (summarize_batch(batch) for batch in batches if len(batch))

    def reduce_partition(
        get_summaries: Callable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        if (summary := merge_all(get_summaries(batches))) is not None:
            yield pa.record_batch({"summary": [cloudpickle.dumps(summary)]})

    num_partitions = rows.rdd.getNumPartitions()
    summaries_df = rows.mapInArrow(
        partial(reduce_partition, compute_summaries), _SUMMARY_SCHEMA
    )
    fan_in = min(FAN_IN, max(MERGED_BYTES // max(summary_bytes, 1), 1))
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / max(fan_in, 2))
        # A plain repartition would send each partition's single row to a random task, causing skew.
        tagged_df = summaries_df.withColumn("origin", spark_partition_id())
        repartitioned_df = tagged_df.repartitionById(num_partitions, "origin")
        summaries_df = repartitioned_df.mapInArrow(
            partial(reduce_partition, deserialize_summaries), _SUMMARY_SCHEMA
        )
    return merge_all(deserialize_summaries(summaries_df.toArrow().to_batches()))
