"""Spark helpers for size-bounded Arrow batches, computed columns, checkpoints and sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    inline,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from matchcast.llm.arrays import counts_to_offsets
from matchcast.llm.texts import decoded
from matchcast.sources.workspace import materialize

# Bytes of text processed at a time, chosen so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**18

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def slice_rows_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; a larger row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_rows_by_size(byte_lengths(batch[column]), limit)
        )


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def computed_columns(
    compute: Callable[..., Mapping[str, Any]], ddl: str, *inputs: Column
) -> Column:
    """Apply ``compute`` to slices of the inputs as an Arrow UDF and expand its result into columns.

    The first input must be a text column, and ``compute`` must return arrays keyed by column name.
    The result is wrapped in a generator expression so that downstream filters do not recompute it.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_slice(*columns: pa.Array) -> pa.StructArray:
        results = compute(*columns)
        arrays = [pa.array(results[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(*columns):
        slices = slice_rows_by_size(byte_lengths(columns[0]), SLICE_BYTES)
        chunks = [
            process_slice(*(column[rows] for column in columns)) for rows in slices
        ]
        return pa.concat_arrays(chunks or [pa.array([], pa.struct(fields))])

    return inline(array(arrow_udf(process_batch, schema)(*inputs)))


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    ddl: str,
    of: str = "text",
) -> DataFrame:
    """Add columns computed from the text column ``of``, replacing any with the same names."""
    base_df = df.drop(*StructType.fromDDL(ddl).names)
    return base_df.select("*", computed_columns(compute, ddl, col(of).cast("string")))


def text_variant_hash() -> Column:
    """Return a text hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.hash(col("text").cast("string"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``text`` and its join keys, ``doc_id`` and ``variant``."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_variant_hash().alias("variant"),
        col("text").cast("string").alias("text"),
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Left join ``findings`` to the documents on id and variant, and append ``extra_columns``.

    ``findings`` must have at most one row per join key. The extra columns refer to the two sides
    by the aliases ``document`` and ``finding``.
    """
    variant_col = f"variant_{uuid.uuid4().hex}"
    same_id = col("document.doc_id").eqNullSafe(col("finding.doc_id"))
    same_text = col(variant_col) == col("finding.variant")
    keyed_df = documents.withColumn(variant_col, text_variant_hash()).alias("document")
    joined_df = keyed_df.join(findings.alias("finding"), same_id & same_text, "left")
    return joined_df.select("document.*", *extra_columns).drop(variant_col)


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared workspace and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_training_rows(
    df: DataFrame, population_size: int, max_rows: int
) -> DataFrame:
    """Sample the ``max_rows`` distinct rows with the lowest hashes, regardless of partitioning.

    Rows are prefiltered by hash, so only about ``2 * max_rows`` of the ``population_size`` rows
    are sorted.
    """
    unit_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    candidates_df = df.where(
        unit_hash <= (2 * max_rows + 100) / max(population_size, 1)
    )
    return candidates_df.distinct().orderBy(unit_hash).limit(max_rows)


def sample_passages(
    documents: DataFrame, max_rows: int, passage_bytes: int = 4_096
) -> list[str]:
    """Sample at most ``max_rows`` passages for model training.

    Texts of any length are split into passages, which are then sampled uniformly.
    """
    text = col("text").cast("string")
    contents = documents.where(text != "").select(text.cast("binary").alias("content"))
    starts = sequence(lit(1), length("content"), lit(passage_bytes))
    exploded = contents.withColumn("start", explode(starts))
    passages = exploded.select(
        substring("content", col("start"), passage_bytes).alias("passage")
    )
    return decoded(
        sample_training_rows(passages, documents.count(), max_rows).toArrow()["passage"]
    )
