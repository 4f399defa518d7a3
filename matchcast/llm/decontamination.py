"""Detect benchmark contamination using sliding-window SimHash and multi-index Hamming search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    posexplode,
    struct,
    xxhash64,
)

from matchcast.llm import arrays
from matchcast.llm.batches import (
    with_computed_columns,
    computed_columns,
    chunk_by_size,
    select_keyed_texts,
    to_list_array,
    checkpoint_stage,
    join_findings,
)
from matchcast.llm.simhash import (
    HammingIndex,
    match_probability,
    compute_fingerprints,
    count_window_bits,
)
from matchcast.llm.texts import ALPHANUMERIC, TextBatch
from matchcast.operators.frames import union_sources

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, start: long, end: long, similarity: double>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document span to a benchmark item.

    A match requires a weighted Jaccard similarity of at least ``min_similarity`` over
    ``shingle_words``-word shingles. Similarity is only computed where one of a window's 64-bit
    SimHashes is within Hamming distance ``radius`` of the item's. The number of SimHashes is chosen
    so that a copy exactly at the threshold is missed with ``miss_probability``. Each pass over the
    documents searches for about ``block_shingles`` benchmark shingles, which bounds memory without
    affecting results.
    """

    shingle_words: int = 2
    radius: int = 14
    min_similarity: float = 0.5
    miss_probability: float = 0.02
    block_shingles: int = 2**20

    @property
    def hashes(self) -> int:
        """The number of independent SimHashes per window."""
        overlap = 2 * self.min_similarity / (1 + self.min_similarity)
        miss_per_hash = 1 - match_probability(self.radius, overlap)
        return (
            ceil(log(self.miss_probability) / log(miss_per_hash))
            if miss_per_hash > 0
            else 1
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add each document's ``matches`` against a benchmark with ``item_id`` and ``text`` columns.

    A match contains the ``item_id``, the best-matching half-open word range and its
    ``similarity``. ``contaminated`` flags documents with at least one match. Case and punctuation
    are ignored.

    Every sliding window of every document is scanned, at window sizes that grow by about a third.
    A window is fingerprinted unless it contains too few benchmark shingles to be a copy. Each item
    is indexed by all of its windows of the largest size that fits, so verbatim copies are always
    found. A shingle shared by ``n`` items has weight ``1 / n``, which down-weights boilerplate from
    common templates. Ties between ranges go to the earliest.

    The first benchmark block is searched without shuffling the documents. Each additional block
    requires a separate pass, whose matches are joined back to the documents.

    Long texts are not truncated. Null and empty texts never match, nor do items shorter than one
    shingle. Duplicate rows and rows with a null id are processed like any other, and a duplicate
    item is reported once.
    Empty input produces empty output. Other columns pass through, except that existing ``matches``
    and ``contaminated`` columns are replaced.
    """

    def search_block(df: DataFrame, items: Sequence[_BenchmarkItem]) -> DataFrame:
        return with_computed_columns(
            df, _BenchmarkBlock(items, matching).search, _MATCHES_SCHEMA
        )

    blocks = chunk_by_size(
        _build_weighted_items(benchmark, matching), len, matching.block_shingles
    )
    result_df = search_block(documents.drop("contaminated"), next(blocks, []))
    has_match = F.size("matches") > 0
    additional_dfs = [
        checkpoint_stage(
            search_block(select_keyed_texts(documents), items)
            .filter(has_match)
            .drop("text")
        )
        for items in blocks
    ]
    if additional_dfs:
        result_df = _merge_additional_matches(result_df, union_sources(additional_dfs))
    sorted_matches = array_sort(array_distinct("matches"))
    return result_df.withColumns({"matches": sorted_matches, "contaminated": has_match})


def _merge_additional_matches(
    result_df: DataFrame, additional_df: DataFrame
) -> DataFrame:
    findings = (
        additional_df.select("doc_id", "variant", explode("matches").alias("match"))
        .groupBy("doc_id", "variant")
        .agg(collect_set("match").alias("matches"))
    )
    all_matches = concat("document.matches", coalesce("finding.matches", array()))
    # "contaminated" is safe as a temporary name because the documents do not have that column yet.
    joined_df = join_findings(result_df, findings, all_matches.alias("contaminated"))
    return joined_df.drop("matches").withColumnRenamed("contaminated", "matches")


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    shingles: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.shingles)

    def similarity(self, window: set[int]) -> float:
        """Return the weighted Jaccard similarity; shingles not in the item get its mean weight."""
        weights = self._weight_of
        shared_weights = [
            weight for shingle, weight in weights.items() if shingle in window
        ]
        num_unmatched = len(window) - len(shared_weights)
        return sum(shared_weights) / (
            sum(weights.values()) * (1 + num_unmatched / len(weights))
        )

    @cached_property
    def _weight_of(self) -> dict[int, float]:
        return dict(zip(self.shingles.tolist(), self.weights.tolist()))


def _shingles(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts in order, and the offsets that delimit each text."""
    words = TextBatch.folded(column).split(ALPHANUMERIC)
    counts = np.maximum(words.counts() - shingle_words + 1, 0)
    hashes = arrays.ngram_hashes(words.hashes(), shingle_words).view(np.int64)
    return hashes[
        arrays.expand_ranges(words.offsets[:-1], counts)
    ], arrays.counts_to_offsets(counts)


def _build_weighted_items(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[_BenchmarkItem]:
    def compute_shingles(column: pa.Array) -> dict:
        hashes, offsets = _shingles(column, matching.shingle_words)
        return {"shingles": to_list_array(offsets, hashes)}

    text = col("text").cast("string")
    item_key = struct(col("item_id").cast("long").alias("id"), xxhash64(text)).alias(
        "item"
    )
    items = benchmark.select(
        item_key, computed_columns(compute_shingles, "shingles array<long>", text)
    )
    exploded = checkpoint_stage(
        items.distinct().select(
            "item", posexplode("shingles").alias("place", "shingle")
        )
    )
    weights = exploded.groupBy("shingle").agg(
        (1 / count_distinct("item")).alias("weight")
    )
    terms = array_sort(collect_list(struct("place", "shingle", "weight"))).alias(
        "terms"
    )
    weighted = exploded.join(weights, "shingle").groupBy("item").agg(terms)
    rows = checkpoint_stage(
        weighted.select("item.id", "terms.shingle", "terms.weight")
    ).toLocalIterator()
    for item_id, shingles, shingle_weights in rows:
        yield _BenchmarkItem(item_id, np.array(shingles), np.array(shingle_weights))


def window_size(num_shingles: int) -> int:
    """Return the largest supported window size that fits. Sizes are odd to avoid tied bit votes."""
    size = 1
    while (next_size := max(size + 2, size * 4 // 3 | 1)) <= num_shingles:
        size = next_size
    return size


class _BenchmarkBlock:
    """A block of benchmark items, indexed lazily by each task on its first search."""

    def __init__(self, items: Sequence[_BenchmarkItem], matching: MatchConfig):
        self._items, self._matching = items, matching

    def search(self, column: pa.Array) -> dict:
        """Return each text's ``matches``: the best candidate per item if it meets the threshold."""
        shingles, offsets = _shingles(column, self._matching.shingle_words)
        best = {}
        for row, item_idx, position in self._candidates(shingles, offsets):
            item = self._items[item_idx]
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            position = position - offsets[row]
            start = max(position, 0)
            end = min(position + len(item), len(row_shingles))
            sort_key = (
                -item.similarity(set(row_shingles[start:end].tolist())),
                start,
                end,
            )
            best[row, item_idx] = min(sort_key, best.get((row, item_idx), sort_key))
        matches = [[] for _ in range(len(column))]
        for (row, item_idx), (neg_similarity, start, end) in best.items():
            if -neg_similarity >= self._matching.min_similarity:
                end_word = end + self._matching.shingle_words - 1
                matches[row].append(
                    (self._items[item_idx].item_id, start, end_word, -neg_similarity)
                )
        return {"matches": matches}

    @cached_property
    def _shelves(self) -> list[_WindowIndex]:
        by_size = defaultdict(dict)
        for item_idx, item in enumerate(self._items):
            by_size[window_size(len(item))][item_idx] = item.shingles
        return [
            _WindowIndex(items, size, self._matching) for size, items in by_size.items()
        ]

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the row, item index and start position in ``shingles`` of each candidate match."""
        for window_index in self._shelves:
            for window_starts, item_indices, item_offsets in window_index.near_windows(
                shingles
            ):
                rows = arrays.positions_to_rows(offsets, window_starts)
                candidates = np.column_stack(
                    [rows, item_indices, window_starts - item_offsets]
                )
                candidates = candidates[
                    window_starts + window_index.size <= offsets[rows + 1]
                ]
                candidates = candidates[np.lexsort(candidates.T)]
                yield from candidates[arrays.run_start_mask(*candidates.T)].tolist()


class _WindowIndex:
    """A SimHash index over the benchmark items that share one window size.

    Fingerprints that tolerate edits are expensive, and most windows barely overlap with any item.
    As a prefilter, items are grouped into small *lanes*, each with a bitmap of its shingles. A
    window is skipped if the fraction of its shingles found is below ``min_similarity`` in every
    lane.
    """

    ITEMS_PER_LANE = 32
    # Batch sizes that bound the intermediate arrays for prefiltering, fingerprinting and searching.
    WINDOWS_AT_ONCE, SEARCHES_AT_ONCE = 2**14, 2**7

    def __init__(
        self, items: Mapping[int, np.ndarray], size: int, matching: MatchConfig
    ):
        self.size = size
        self._matching = matching
        self._numbers = np.array(list(items))
        self._shingles = np.concatenate(list(items.values()))
        self._offsets = arrays.counts_to_offsets(list(map(len, items.values())))

        slot_bytes = ceil(len(items) / self.ITEMS_PER_LANE / 8)
        num_slots = 2 ** (4 * len(self._shingles) // slot_bytes).bit_length()
        lanes = arrays.owners(self._offsets) % (8 * slot_bytes)
        self._lane_maps = np.zeros((num_slots, slot_bytes), np.uint8)
        byte_indices = self._shingles & num_slots - 1, lanes // 8
        np.bitwise_or.at(
            self._lane_maps, byte_indices, (1 << lanes % 8).astype(np.uint8)
        )

    def near_windows(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield window starts, item indices and in-item offsets for hits within the radius."""
        starts, run_starts, run_lengths = self._by_content(
            shingles, self._screened(shingles)
        )
        for batch_offset, queries in self._fingerprints(shingles, starts[run_starts]):
            index, indexed_starts = self._index
            for query_offset in range(0, len(queries), self.SEARCHES_AT_ONCE):
                hits, entries = index.search(
                    queries[query_offset:][: self.SEARCHES_AT_ONCE]
                )
                hits += batch_offset + query_offset
                window_starts = starts[
                    arrays.expand_ranges(run_starts[hits], run_lengths[hits])
                ]
                positions = indexed_starts[entries].repeat(run_lengths[hits])
                items = arrays.positions_to_rows(self._offsets, positions)
                yield window_starts, self._numbers[items], positions - self._offsets[
                    items
                ]

    def _by_content(
        self, shingles: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return window starts grouped by identical shingles, with each group's offset and length.

        This deduplicates queries, so all windows of a repeated phrase share one search.
        """
        prefix_sums = arrays.counts_to_offsets(shingles)
        unique_sums = np.unique_all(
            prefix_sums[starts + self.size] - prefix_sums[starts]
        )
        group_ids, order = arrays.sort_with_indices(
            unique_sums.indices[unique_sums.inverse_indices]
        )
        return starts[order], *arrays.find_runs(group_ids)

    def _screened(self, shingles: np.ndarray) -> np.ndarray:
        (num_slots, slot_bytes), starts = self._lane_maps.shape, [np.zeros(0, np.int64)]
        min_hits = ceil(self._matching.min_similarity * self.size)
        for offset in range(0, len(shingles), self.WINDOWS_AT_ONCE):
            batch = shingles[offset:][: self.WINDOWS_AT_ONCE + self.size - 1]
            hits = count_window_bits(
                self._lane_maps.take(batch & num_slots - 1, axis=0), self.size
            )
            starts.append(
                offset + np.unique(np.flatnonzero(hits >= min_hits) // (8 * slot_bytes))
            )
        return np.concatenate(starts)

    def _fingerprints(
        self, shingles: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each batch's offset into the ascending ``starts`` and its window fingerprints."""
        for offset, count in zip(*arrays.find_runs(starts // self.WINDOWS_AT_ONCE)):
            batch_starts = starts[offset : offset + count]
            yield offset, compute_fingerprints(
                shingles, batch_starts, self.size, self._matching.hashes
            )

    @cached_property
    def _index(self) -> tuple[HammingIndex, np.ndarray]:
        """The Hamming index of the items' windows, and the start position of each window."""
        starts = arrays.expand_ranges(
            self._offsets[:-1], np.diff(self._offsets) - self.size + 1
        )
        fingerprints = np.vstack(
            [batch for _, batch in self._fingerprints(self._shingles, starts)]
        )
        return HammingIndex(fingerprints, self._matching.radius), starts
