"""Deduplicate exact byte substrings across documents using sharded suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, octet_length

from matchcast.llm import arrays
from matchcast.llm.batches import byte_lengths, slice_rows_by_size, checkpoint_stage
from matchcast.llm.passages import (
    SPAN_SCHEMA,
    PartitionLayout,
    SlidingWindows,
    as_bytes,
    group_by_bucket,
    partition_by_home,
    to_document_spans,
    remove_spans,
    find_candidate_passages,
)
from matchcast.llm.suffix_arrays import build_lcp_array, build_suffix_array
from matchcast.llm.texts import TextBatch
from matchcast.session import get_shuffle_partitions

# The corpus location of one occurrence of a key; ``slot`` is the key's index in its sorted run.
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<u4"), ("slot", "<u4")]
)
_SENTINEL_DOC_ID = np.iinfo(np.int64).max

_SHARD_RESULT_SCHEMA = f"""
    spans array<struct<{SPAN_SCHEMA}>>, runs array<struct<bucket int, keys binary, places binary>>
"""
_RUN_TYPE = pa.struct(
    {"bucket": pa.int32(), "keys": pa.binary(), "places": pa.binary()}
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 50,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Candidate passages are sharded by content (see ``passages``). Each shard builds a suffix array
    and an LCP array, in which equal substrings are adjacent. Substrings too frequent for one shard
    are emitted from each shard as sorted runs, which are then merged by binary search. Comparisons
    always use the original input bytes rather than hashes, so the result is exact.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` as half-open byte ranges, and
    ``kept_bytes``, which is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Repeats within one ``doc_id``
    are kept, so duplicate rows get identical results. Rows with a null id are left unchanged and do
    not affect other rows.
    Empty input gives empty output. Other columns are preserved unless an added column replaces one.
    """
    windows = SlidingWindows(as_bytes, min_length, unit_bytes=1)
    candidates_df = find_candidate_passages(documents, windows, layout)
    spread_bytes = (
        candidates_df.filter("spread").agg(F.sum(octet_length("body"))).first()[0] or 0
    )
    parts = max(
        ceil(spread_bytes / layout.records),
        get_shuffle_partitions(documents.sparkSession),
    )
    shard_results_df = checkpoint_stage(
        partition_by_home(candidates_df).mapInArrow(
            partial(_find_duplicates_in_shards, min_length, layout.index_bytes, parts),
            _SHARD_RESULT_SCHEMA,
        )
    )
    local_spans_df = shard_results_df.select(inline("spans"))
    runs_df = shard_results_df.select(inline("runs"))
    cross_shard_spans_df = group_by_bucket(runs_df).applyInArrow(
        _make_run_merger(min_length), SPAN_SCHEMA
    )
    spans_df = local_spans_df.unionByName(cross_shard_spans_df)
    return remove_spans(
        documents,
        spans_df,
        windows.units,
        size="n_bytes long",
        kept="kept_bytes binary",
    )


@dataclass(frozen=True)
class _SortedRun:
    """Sorted distinct substrings, each with its locations in the earliest document seen so far."""

    keys: np.ndarray
    places: np.ndarray


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield passages in tables of about ``shard_bytes``, never splitting a ``home`` key."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch]).combine_chunks()
        group_offsets = arrays.counts_to_offsets(
            arrays.find_runs(table["home"].to_numpy())[1]
        )
        group_sizes = arrays.row_sums(byte_lengths(table["body"]), group_offsets)
        *complete_shards, last_shard = slice_rows_by_size(group_sizes, shard_bytes)
        yield from (
            table[group_offsets[shard.start] : group_offsets[shard.stop]]
            for shard in complete_shards
        )
        buffered = table[group_offsets[last_shard.start] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_duplicates_in_shards(
    length: int, shard_bytes: int, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's local duplicate spans and its sorted runs for the cross-shard merge."""
    for passages in _iter_shards(batches, shard_bytes):
        # Identical passages would only add identical suffixes, so index just the earliest.
        body_ids = (
            passages["body"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_duplicate = _has_earlier_occurrence(body_ids, passages["doc_id"].to_numpy())
        duplicates = passages.filter(is_duplicate)
        offsets = arrays.counts_to_offsets(byte_lengths(duplicates["body"]))
        passage_spans = to_document_spans(
            duplicates, offsets, offsets[:-1], offsets[1:]
        )

        substring_spans, runs = _find_shard_duplicates(
            passages.filter(~is_duplicate), length, parts
        )
        spans = pa.concat_batches(
            map(pa.record_batch, (substring_spans, passage_spans))
        ).to_struct_array()
        yield pa.record_batch(
            {"spans": _to_single_row_list(spans), "runs": _to_single_row_list(runs)}
        )


def _find_shard_duplicates(
    shard: pa.Table, length: int, parts: int
) -> tuple[dict, pa.Array]:
    texts = TextBatch.of(shard["body"])
    doc_ids = shard["doc_id"].to_numpy()
    suffixes = build_suffix_array(texts.data, depth=length)
    string_ids = np.cumsum(build_lcp_array(texts.data, suffixes, depth=length) < length)
    rows = arrays.owners(texts.offsets)[suffixes]
    within_passage = np.flatnonzero(suffixes + length <= texts.offsets[1:][rows])
    suffixes, string_ids, rows = (
        values[within_passage] for values in (suffixes, string_ids, rows)
    )

    is_duplicate = _has_earlier_occurrence(string_ids, doc_ids[rows])
    starts = np.flatnonzero(np.bincount(suffixes[is_duplicate]))
    spans = to_document_spans(shard, texts.offsets, starts, starts + length)

    unresolved = np.flatnonzero(~is_duplicate & shard["spread"].to_numpy()[rows])
    suffixes, string_ids, rows = (
        values[unresolved] for values in (suffixes, string_ids, rows)
    )
    locations = np.zeros(len(rows), _LOCATION_DTYPE)
    locations["doc_id"] = doc_ids[rows]
    locations["variant"] = shard["variant"].to_numpy()[rows]
    locations["start"] = (
        shard["start"].to_numpy()[rows] + suffixes - texts.offsets[rows]
    )
    runs = _partition_sorted_runs(
        texts.data, length, parts, suffixes, string_ids, locations
    )
    return spans, pa.array(list(runs), _RUN_TYPE)


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _has_earlier_occurrence(string_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose string also occurs in a document with a smaller id."""
    min_doc_ids = np.full(int(string_ids.max(initial=0)) + 1, _SENTINEL_DOC_ID)
    np.minimum.at(min_doc_ids, string_ids, doc_ids)
    return doc_ids > min_doc_ids[string_ids]


def _partition_sorted_runs(
    data: np.ndarray,
    length: int,
    parts: int,
    suffixes: np.ndarray,
    string_ids: np.ndarray,
    locations: np.ndarray,
) -> Iterator[dict]:
    """Hash-partition sorted suffixes by prefix into ``parts`` runs, preserving sort order."""
    if not len(suffixes):
        return
    for bucket, indices in arrays.group_indices_by_key(
        arrays.ngram_hashes(data, length)[suffixes] % parts
    ):
        is_group_start = arrays.run_start_mask(string_ids[indices])
        bucket_locations = locations.take(indices)
        bucket_locations["slot"] = np.cumsum(is_group_start) - 1
        keys = sliding_window_view(data, length)[suffixes[indices[is_group_start]]]
        yield {
            "bucket": bucket,
            "keys": keys.tobytes(),
            "places": bucket_locations.tobytes(),
        }


def _merge_sorted_runs(
    left: _SortedRun, right: _SortedRun
) -> tuple[_SortedRun, np.ndarray]:
    """Merge two runs by binary search; return the merged run and the locations of duplicates."""
    insertion_points = np.searchsorted(left.keys, right.keys)
    is_new = left.keys.take(insertion_points, mode="clip") != right.keys
    left_slots = np.arange(len(left.keys))
    left_slots += np.searchsorted(insertion_points[is_new], left_slots, "right")
    right_slots = insertion_points + np.cumsum(is_new) - is_new
    slots = np.concatenate(
        [left_slots[left.places["slot"]], right_slots[right.places["slot"]]]
    )
    locations = np.concatenate([left.places, right.places])
    locations["slot"] = slots
    is_duplicate = _has_earlier_occurrence(slots, locations["doc_id"].copy())
    keys = np.insert(left.keys, insertion_points[is_new], right.keys[is_new])
    return _SortedRun(keys, locations.compress(~is_duplicate)), locations.compress(
        is_duplicate
    )


def _make_run_merger(length: int) -> Callable:
    def to_span_batch(duplicates: list[np.ndarray]) -> pa.RecordBatch:
        locations = np.concatenate([np.empty(0, _LOCATION_DTYPE), *duplicates])
        starts = locations["start"].astype(np.int64)
        id_columns = {name: locations[name].copy() for name in ("doc_id", "variant")}
        return pa.record_batch({**id_columns, "start": starts, "end": starts + length})

    def merge_top_runs(stack: list[_SortedRun]) -> np.ndarray:
        merged, duplicates = _merge_sorted_runs(*stack[-2:])
        stack[-2:] = [merged]
        return duplicates

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge similarly sized runs as they arrive, so only distinct substrings stay in memory."""
        stack: list[_SortedRun] = []
        for batch in batches:
            duplicates = []
            for keys, locations in zip(
                batch["keys"].to_pylist(), batch["places"].to_pylist()
            ):
                stack.append(
                    _SortedRun(
                        np.frombuffer(keys, f"S{length}"),
                        np.frombuffer(locations, _LOCATION_DTYPE),
                    )
                )
                while len(stack) > 1 and len(stack[-2].keys) <= 2 * len(stack[-1].keys):
                    duplicates.append(merge_top_runs(stack))
            yield to_span_batch(duplicates)
        yield to_span_batch([merge_top_runs(stack) for _ in stack[1:]])

    return merge_runs
