"""Remove repeated word sequences by relative Lempel-Ziv parsing.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes for large-scale storage
and retrieval" (2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchcast.llm import arrays
from matchcast.llm.batches import checkpoint_stage, split_batches
from matchcast.llm.passages import (
    PASSAGE_SCHEMA,
    PartitionLayout,
    SlidingWindows,
    as_words,
    partition_by_home,
    to_document_spans,
    remove_spans,
    find_candidate_passages,
)
from matchcast.llm.suffix_arrays import PrefixMatcher, build_suffix_array
from matchcast.llm.texts import TextBatch, TokenBatch

_TYPICAL_WORD_BYTES = 5


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 20,
    layout: PartitionLayout = PartitionLayout(index_bytes=2**20),
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same
    document. Candidate passages are partitioned into reference blocks by content (see
    ``passages``), so each is compared only with the blocks that could match it. Each block is
    greedily parsed into factors, the longest phrases that occur earlier in the block. Long factors
    are duplicates, and windows that cross a factor boundary are checked separately. Windows that
    are too frequent for one block and have no earlier match in their own are parsed again with the
    matching windows from all other blocks. The result is exact.

    Adds ``n_words``, ``n_removed``, the maximal ``removed_spans`` as half-open word ranges, and
    ``kept_text``, which preserves the whitespace around each removed span.

    Words are delimited by ASCII whitespace. Null text is treated as empty, and long texts are not
    truncated. Duplicate rows count as one and get identical results; different texts that share an
    id are ordered by hash. Rows with a null id are left unchanged and do not affect other rows.
    Empty input gives empty output. Other columns are preserved unless an added column replaces one.
    """
    windows = SlidingWindows(as_words, min_words, _TYPICAL_WORD_BYTES)

    def parse_passages(passages_df: DataFrame) -> DataFrame:
        parse_partition = partial(_parse_blocks, min_words, layout.index_bytes)
        return partition_by_home(passages_df).mapInArrow(
            parse_partition, f"{PASSAGE_SCHEMA}, end long"
        )

    parsed_df = checkpoint_stage(
        parse_passages(find_candidate_passages(documents, windows, layout))
    )
    is_span = col("end").isNotNull()
    spans_df = parsed_df.filter(is_span).unionByName(
        parse_passages(parsed_df.filter(~is_span).drop("end"))
    )
    deduplicated_df = remove_spans(
        documents, spans_df, as_words, size="n_words long", kept="kept_text binary"
    )
    return deduplicated_df.withColumn("kept_text", col("kept_text").cast("string"))


class ReferenceBlock:
    """An index over passages in corpus order for finding the longest earlier match at any word."""

    def __init__(self, words: TokenBatch):
        self._offsets = words.offsets
        self._places = np.arange(len(words)) + words.rows()
        separators = np.arange(len(words.texts))
        symbols = np.insert(
            words.ids() + len(separators), words.offsets[1:], separators
        )
        symbols = symbols.astype(np.uint32)
        suffixes = build_suffix_array(symbols)
        # The longest earlier match is the nearest earlier suffix on either side in sorted order.
        self._sources = np.empty((2, len(symbols)), np.int64)
        self._sources[0, suffixes] = _previous_smaller(suffixes)
        self._sources[1, suffixes[::-1]] = _previous_smaller(suffixes[::-1])
        self._sources[self._sources < 0] = len(symbols)
        self._matcher = PrefixMatcher(symbols)

    def longest_match(
        self, word_indices: np.ndarray, most: int | None = None
    ) -> np.ndarray:
        """Return the length of the longest earlier match at each word index, capped at ``most``."""
        positions = self._places[word_indices]
        lengths = self._matcher.lengths(
            np.tile(positions, 2), self._sources[:, positions].ravel(), 0, most
        )
        return lengths.reshape(2, -1).max(axis=0)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each greedy factor; an unseen word has length 0."""
        cursors = self._offsets[:-1]
        ends = self._offsets[1:]
        starts, lengths = [], []
        while len(cursors):
            starts.append(cursors)
            lengths.append(self.longest_match(cursors))
            cursors = cursors + np.maximum(lengths[-1], 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(starts), np.concatenate(lengths)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return each element's previous smaller value, or -1. Values must be distinct and >= 0."""
    values = values.astype(np.int32)
    sparse_table = [np.append(np.int32(-1), values)]
    for level in range(len(values).bit_length() - 1):
        prev_minima, step = sparse_table[-1], 1 << level
        sparse_table.append(
            np.append(
                prev_minima[:step], np.minimum(prev_minima[step:], prev_minima[:-step])
            )
        )
    positions = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level][positions] > values) * (1 << level)
    return sparse_table[0][positions]


def _find_repeated_windows(
    words: TokenBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of the block's duplicate windows and of its first occurrences."""
    block = ReferenceBlock(words)
    starts, lengths = block.factors()
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[arrays.expand_ranges(starts, np.maximum(lengths - length + 1, 0))] = (
        True
    )
    window_starts = arrays.expand_ranges(
        words.offsets[:-1], words.counts() - length + 1
    )
    boundary_windows = window_starts[~is_duplicate[window_starts]]
    is_duplicate[boundary_windows] = (
        block.longest_match(boundary_windows, most=length) == length
    )
    return (
        np.flatnonzero(is_duplicate),
        boundary_windows[~is_duplicate[boundary_windows]],
    )


def _parse_blocks(
    length: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans (``end`` is set) and windows for the second pass (``end`` is null).

    A ``home`` key may continue into the next block, so its passages that contain a first
    occurrence are carried over as reference text.
    """
    carryover = []
    for batch in split_batches(batches, "body", block_bytes):
        block = _sort_and_deduplicate_passages(
            pa.Table.from_batches([*carryover, batch])
        )
        words = TextBatch.of(block["body"]).split()
        duplicate_starts, new_starts = _find_repeated_windows(words, length)
        spans = to_document_spans(
            block, words.offsets, duplicate_starts, duplicate_starts + length
        )
        schema = batch.schema.append(pa.field("end", pa.int64()))
        yield _batch_with_null_defaults(spans, schema)

        rows = arrays.positions_to_rows(words.offsets, new_starts)
        yield _batch_with_null_defaults(
            _windows_to_passages(
                block, words, new_starts[block["spread"].to_numpy()[rows]], length
            ),
            schema,
        )
        has_last_key = block["home"].to_numpy()[rows] == batch["home"][-1].as_py()
        carryover = block.take(np.unique(rows[has_last_key])).to_batches()


def _sort_and_deduplicate_passages(block: pa.Table) -> pa.Table:
    """Sort and deduplicate passages by ``doc_id``, ``variant`` and ``start``."""
    keys = [block[name].to_numpy() for name in ("start", "variant", "doc_id")]
    order = np.lexsort(keys)
    return block.take(order[arrays.run_start_mask(*(key[order] for key in keys))])


def _windows_to_passages(
    block: pa.Table, words: TokenBatch, starts: np.ndarray, length: int
) -> dict:
    """Convert each window to a passage, keyed by its hash so equal windows share a partition."""
    rows = arrays.positions_to_rows(words.offsets, starts)
    data = words.texts.data.tobytes()
    byte_ranges = zip(words.starts[starts], words.ends[starts + length - 1])
    hashes = (
        arrays.ngram_hashes(words.hashes(), length)[starts] if len(starts) else starts
    )
    return {
        "spread": np.zeros(len(starts), bool),
        "home": hashes.view(np.int64),
        "doc_id": block["doc_id"].to_numpy()[rows],
        "variant": block["variant"].to_numpy()[rows],
        "start": block["start"].to_numpy()[rows] + starts - words.offsets[rows],
        "body": [data[start:end] for start, end in byte_ranges],
    }


def _batch_with_null_defaults(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["doc_id"]))
    return pa.record_batch(
        {
            field.name: pa.array(columns.get(field.name, nulls), field.type)
            for field in schema
        }
    )
