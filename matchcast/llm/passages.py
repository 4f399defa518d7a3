"""Partition a corpus to co-locate identical text windows in small indexes, and remove spans.

Comparing all pairs of indexes in a sharded corpus takes quadratic time. Instead, each window (a
fixed number of bytes or words) gets an *anchor*: its minimizer, the half-window with the lowest
hash. Identical windows have identical anchors, so a window whose anchor occurs once is unique and
need not be indexed. All other windows are routed by the partition key ``home``, which identifies
the section of text where their anchor first occurs. Adjacent windows usually share that key and
are shuffled together as one *passage*.

A hot anchor is split across several ``home`` keys so that each key's data fits in a task. Its
passages are flagged ``spread``, and their results must be merged across keys. Hashes only affect
partitioning: a collision adds a little work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from matchcast.llm import arrays
from matchcast.llm.batches import (
    computed_columns,
    chunk_by_size,
    select_keyed_texts,
    to_list_array,
    checkpoint_stage,
    split_batches,
    join_findings,
)
from matchcast.llm.texts import TextBatch
from matchcast.session import get_shuffle_partitions

PASSAGE_SCHEMA = (
    "spread boolean, home long, doc_id long, variant int, start long, body binary"
)
SPAN_SCHEMA = "doc_id long, variant int, start long, end long"

# One occurrence of an anchor and the run of consecutive windows that share it.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("windows", "<u2"),
        ("start", "<u4"),
        ("spread", "?"),
        ("variant", "<i4"),
        ("doc_id", "<i8"),
    ]
)
# A run of consecutive windows in a document and its partition key (``home``).
_ROUTE_DTYPE = np.dtype(
    [
        ("home", "<i8"),
        ("windows", "<u4"),
        ("start", "<u4"),
        ("spread", "?"),
        ("variant", "<i4"),
        ("doc_id", "<i8"),
    ]
)
# Records are shuffled as packed binary, with one row for each of a task's non-empty buckets.
_PACKED_ARROW_SCHEMA = pa.schema({"bucket": pa.int32(), "records": pa.binary()})
_PACKED_SCHEMA = "bucket int, records binary"

_WINDOWS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class PartitionLayout:
    """Size limits that bound per-task memory without affecting results.

    A ``home`` key covers ``section`` units of text and up to ``copies`` occurrences of each of its
    anchors. These groups are packed into indexes of about ``index_bytes``. About ``records``
    anchors or window keys are buffered at a time.
    """

    section: int = 2048
    copies: int = 256
    index_bytes: int = 2**18
    records: int = 2**19


@dataclass(frozen=True)
class TextUnits:
    """A batch of texts represented as sequences of bytes or words.

    Text ``i`` has the units ``offsets[i]:offsets[i + 1]``. ``values()`` returns a number for each
    unit, and ``byte_range`` converts half-open unit ranges to byte ranges within the batch.
    """

    offsets: np.ndarray
    values: Callable[[], np.ndarray]
    byte_range: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def as_bytes(texts: TextBatch) -> TextUnits:
    return TextUnits(
        texts.offsets, lambda: texts.data, lambda starts, ends: (starts, ends)
    )


def as_words(texts: TextBatch) -> TextUnits:
    words = texts.split()

    def to_byte_range(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return words.starts[starts], words.ends[ends - 1]

    return TextUnits(words.offsets, words.hashes, to_byte_range)


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``length`` units, where a unit is about ``unit_bytes`` bytes of text."""

    units: Callable[[TextBatch], TextUnits]
    length: int
    unit_bytes: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window needs a positive length")


def find_candidate_passages(
    documents: DataFrame, windows: SlidingWindows, layout: PartitionLayout
) -> DataFrame:
    """Return passages that cover every potentially duplicated window exactly once."""
    texts = select_keyed_texts(documents).dropna(subset="doc_id")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    # The anchor changes about four times per window length.
    estimated_anchors = text_bytes / windows.unit_bytes * 4 / (windows.length + 3)
    buckets = max(
        ceil(estimated_anchors / layout.records),
        get_shuffle_partitions(documents.sparkSession),
    )
    # Salts depend on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc_id", "variant")
    anchors = sorted_texts.mapInArrow(
        partial(_bucket_anchors, windows, layout, buckets), _PACKED_SCHEMA
    )
    packed_routes = group_by_bucket(anchors).applyInArrow(
        _make_bucket_router(layout, buckets), _PACKED_SCHEMA
    )
    routes_schema = "doc_id long, variant int, routes binary"
    routes = checkpoint_stage(
        group_by_bucket(packed_routes).applyInArrow(
            _group_routes_by_document, routes_schema
        )
    )
    routed_texts = texts.join(routes, ["doc_id", "variant"])
    return checkpoint_stage(
        routed_texts.mapInArrow(partial(_extract_passages, windows), PASSAGE_SCHEMA)
    )


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by ``bucket``, assigning buckets round-robin for less skew than hash partitioning."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    ).groupBy("bucket")


def partition_by_home(passages: DataFrame) -> DataFrame:
    """Repartition by ``home`` and sort each key's passages in corpus order."""
    return passages.repartition("home").sortWithinPartitions(
        "spread", "home", "doc_id", "variant", "start"
    )


def to_document_spans(
    passages: pa.Table, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert sorted unit ranges in concatenated passages to spans in their source documents."""
    starts, ends, span_offsets = arrays.merge_spans(starts, ends, offsets)
    rows = arrays.owners(span_offsets)
    shift = passages["start"].to_numpy()[rows] - offsets[rows]
    return {
        "doc_id": passages["doc_id"].to_numpy()[rows],
        "variant": passages["variant"].to_numpy()[rows],
        "start": starts + shift,
        "end": ends + shift,
    }


def remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    to_units: Callable[[TextBatch], TextUnits],
    size: str,
    kept: str,
) -> DataFrame:
    """Remove the given spans from the documents.

    Adds four columns, in order: the unit count, ``n_removed``, the merged ``removed_spans`` and the
    remaining text. ``size`` and ``kept`` are the DDL definitions of the first and last.
    """
    ddl = f"{size}, n_removed long, removed_spans array<struct<start: long, end: long>>, {kept}"
    column_names = StructType.fromDDL(ddl).names
    spans_by_document = spans.groupBy("doc_id", "variant").agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )
    result_columns = computed_columns(
        lambda texts, batch_spans: dict(
            zip(column_names, _remove_batch_spans(to_units, texts, batch_spans))
        ),
        ddl,
        col("document.text").cast("string"),
        coalesce("finding.spans", array()),
    )
    return join_findings(
        documents.drop(*column_names), spans_by_document, result_columns
    )


def _find_anchor_occurrences(
    windows: SlidingWindows, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the anchor occurrences in a batch of documents and their hashes, chunk by chunk."""
    units = windows.units(TextBatch.of(batch["text"]))
    values, offsets = units.values(), units.offsets
    ngram_size = (windows.length + 1) // 2
    window_ends = offsets[1:] - windows.length + 1
    boundaries = np.concatenate([offsets, window_ends])
    for chunk_start in range(0, len(values) - windows.length + 1, _WINDOWS_PER_CHUNK):
        ngrams = arrays.ngram_hashes(
            values[chunk_start:][: _WINDOWS_PER_CHUNK + windows.length - 1], ngram_size
        )
        indexed_hashes = ngrams << 32 | np.arange(len(ngrams), dtype=np.uint64)
        minimizers = arrays.sliding_minimum(
            indexed_hashes, windows.length - ngram_size + 1
        )
        is_run_start = arrays.run_start_mask(minimizers)
        is_run_start[
            boundaries[
                (boundaries >= chunk_start)
                & (boundaries < chunk_start + len(is_run_start))
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        rows = arrays.positions_to_rows(offsets, chunk_start + starts)
        occurrences = np.zeros(len(starts), _OCCURRENCE_DTYPE)
        occurrences["windows"] = np.diff(starts, append=len(is_run_start))
        occurrences["start"] = chunk_start + starts - offsets[rows]
        occurrences["variant"] = batch["variant"].to_numpy()[rows]
        occurrences["doc_id"] = batch["doc_id"].to_numpy()[rows]
        within_text = np.flatnonzero(chunk_start + starts < window_ends[rows])
        hashes = arrays.splitmix64(
            ngrams[minimizers[starts[within_text]].astype(np.uint32)]
        )
        yield occurrences.take(within_text), hashes


def _bucket_anchors(
    windows: SlidingWindows,
    layout: PartitionLayout,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences packed by anchor bucket, salting anchors that are locally hot."""
    occurrence_parts = (
        part
        for batch in split_batches(batches, "text")
        for part in _find_anchor_occurrences(windows, batch)
    )
    for parts in chunk_by_size(
        occurrence_parts, lambda part: len(part[0]), layout.records
    ):
        occurrences, hashes = map(np.concatenate, zip(*parts))
        occurrences["anchor"] = hashes.astype(np.uint32)
        bucket = (hashes >> 32) % buckets
        keys, order = arrays.sort_with_indices(bucket << 32 | occurrences["anchor"])
        starts, counts = arrays.find_runs(keys)
        starts = starts[counts > layout.copies]
        counts = counts[counts > layout.copies]
        hot_indices = order[arrays.expand_ranges(starts, counts)]
        salts = arrays.expand_ranges(np.zeros_like(counts), counts) // layout.copies
        salted_hashes = arrays.splitmix64(
            np.repeat(occurrences["doc_id"][order[starts]], counts) ^ salts << 48
        )
        # Keep the first occurrence in the unsalted bucket to signal that the anchor was salted.
        unsalted_buckets = bucket[order[starts]]
        bucket[hot_indices] = salted_hashes % buckets
        bucket[order[starts]] = unsalted_buckets
        occurrences["spread"][hot_indices] = True
        yield _pack_by_bucket(occurrences, bucket)


def _pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    buckets, order = arrays.sort_with_indices(buckets)
    run_starts, counts = arrays.find_runs(buckets)
    return pa.record_batch(
        [buckets[run_starts], _to_binary_array(records.take(order), counts)],
        _PACKED_ARROW_SCHEMA,
    )


def _to_binary_array(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize consecutive records into binary values, with ``counts[i]`` records in value ``i``."""
    return TextBatch(
        records.view(np.uint8), arrays.counts_to_offsets(counts * records.itemsize)
    ).to_arrow()


def _make_bucket_router(layout: PartitionLayout, buckets: int) -> Callable:
    def route_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the routes for one bucket, flushing hot anchors early if the buffer overflows."""
        buffer = np.empty(0, _OCCURRENCE_DTYPE)
        buffer_limit = 4 * layout.records
        for batch in batches:
            buffer = np.concatenate(
                [buffer, TextBatch.of(batch["records"]).data.view(_OCCURRENCE_DTYPE)]
            )
            if len(buffer) > buffer_limit:
                buffer, starts, counts = _group_by_anchor(buffer)
                flush_mask = np.repeat(counts > layout.copies, counts)
                buffer["spread"] |= flush_mask
                flush_mask[starts] = False
                yield _build_routes(buffer[flush_mask], layout, buckets)
                buffer = buffer[~flush_mask]
                buffer_limit = max(buffer_limit, 2 * len(buffer))
        yield _build_routes(buffer, layout, buckets)

    return route_bucket


def _group_by_anchor(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return occurrences stably sorted by anchor, with each anchor's start index and count."""
    anchors, order = arrays.sort_with_indices(occurrences["anchor"])
    return occurrences.take(order), *arrays.find_runs(anchors)


def _build_routes(
    occurrences: np.ndarray, layout: PartitionLayout, buckets: int
) -> pa.RecordBatch:
    """Assign ``home`` keys to repeated anchors and pack the routes by document bucket."""
    occurrences, _, counts = _group_by_anchor(occurrences)
    repeated = occurrences.compress(
        np.repeat(counts > 1, counts) | occurrences["spread"]
    )
    repeated, starts, counts = _group_by_anchor(_sort_by_corpus_order(repeated))
    is_hot = (counts > layout.copies) | np.logical_or.reduceat(
        repeated["spread"], starts
    )
    rank = arrays.expand_ranges(np.zeros_like(counts), counts)
    section_hashes = arrays.splitmix64(
        arrays.splitmix64(repeated["doc_id"]) + repeated["start"] // layout.section
    )

    routes = np.empty(len(repeated), _ROUTE_DTYPE)
    for name in ("windows", "start", "variant", "doc_id"):
        routes[name] = repeated[name]
    routes["spread"] = np.repeat(is_hot, counts)
    routes["home"] = section_hashes.view(np.int64)[
        np.arange(len(repeated)) - rank % layout.copies
    ]
    return _pack_by_bucket(routes, arrays.splitmix64(routes["doc_id"]) % buckets)


def _sort_by_corpus_order(records: np.ndarray) -> np.ndarray:
    for key in ("start", "variant", "doc_id"):
        values = records[key].astype(np.int64)
        records = records.take(
            arrays.sort_with_indices(values - values.min(initial=0))[1]
        )
    return records


def _group_routes_by_document(bucket: pa.Table) -> pa.Table:
    """Return one row per document, merging adjacent routes that have the same ``home`` key."""
    routes = _sort_by_corpus_order(
        TextBatch.of(bucket["records"]).data.view(_ROUTE_DTYPE)
    )
    doc_index = np.cumsum(arrays.run_start_mask(routes["doc_id"], routes["variant"]))
    positions = doc_index << 32 | routes["start"]
    # Duplicate rows produce overlapping routes; assign each window to the first that covers it.
    ends = np.maximum.accumulate(positions + routes["windows"])
    starts = np.maximum(positions, np.append(0, ends[:-1]))
    routes, starts, ends = (
        values.compress(starts < ends) for values in (routes, starts, ends)
    )

    cumulative_gaps = starts - arrays.counts_to_offsets(ends - starts)[:-1]
    run_starts, counts = arrays.find_runs(
        cumulative_gaps, routes["home"], routes["spread"]
    )
    routes = routes.take(run_starts)
    routes["start"], routes["windows"] = (
        starts[run_starts],
        ends[run_starts + counts - 1] - starts[run_starts],
    )
    run_starts, counts = arrays.find_runs(routes["doc_id"], routes["variant"])
    key_columns = {name: routes[name][run_starts] for name in ("doc_id", "variant")}
    return pa.table({**key_columns, "routes": _to_binary_array(routes, counts)})


def _extract_passages(
    windows: SlidingWindows, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 2**20):
        texts = TextBatch.of(batch["text"])
        packed_routes = TextBatch.of(batch["routes"])
        routes = packed_routes.data.view(_ROUTE_DTYPE)
        rows = arrays.owners(packed_routes.offsets // _ROUTE_DTYPE.itemsize)
        units, data = windows.units(texts), texts.data.tobytes()
        starts = units.offsets[rows] + routes["start"]
        byte_ranges = units.byte_range(
            starts, starts + routes["windows"] + windows.length - 1
        )
        yield pa.record_batch(
            {
                "spread": routes["spread"].copy(),
                "home": routes["home"].copy(),
                "doc_id": batch["doc_id"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": routes["start"].astype(np.int64),
                "body": pa.array(
                    [data[start:end] for start, end in zip(*byte_ranges)], pa.binary()
                ),
            }
        )


def _remove_batch_spans(
    to_units: Callable[[TextBatch], TextUnits], column: pa.Array, spans: pa.ListArray
) -> tuple:
    texts = TextBatch.of(column)
    units = to_units(texts)
    base_offsets = np.repeat(units.offsets[:-1], spans.value_lengths().to_numpy())
    starts, ends = (
        field.to_numpy() + base_offsets for field in spans.flatten().flatten()
    )
    starts, ends, offsets = arrays.merge_spans(starts, ends, units.offsets)
    base_offsets = units.offsets[arrays.owners(offsets)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return (
        np.diff(units.offsets),
        arrays.row_sums(ends - starts, offsets),
        to_list_array(offsets, removed_spans),
        texts.without(*units.byte_range(starts, ends)).to_arrow(),
    )
