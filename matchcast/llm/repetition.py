"""Quality filters that reject documents that are too short or too repetitive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchcast.llm.arrays import (
    counts_to_offsets,
    positions_to_rows,
    row_sums,
    run_start_mask,
    merge_spans,
)
from matchcast.llm.batches import with_computed_columns, to_list_array
from matchcast.llm.suffix_arrays import build_lcp_array, build_suffix_array
from matchcast.llm.texts import NOT_NEWLINE, STARTS_CODE_POINT, TextBatch, TokenBatch

_SYMBOL_LOOKUP = bytes(byte in b"#*$%&|<>" for byte in range(256))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_spans array<struct<start: long, end: long>>, repeat_fraction double,
    longest_repeat long
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` of
    them in a repeated n-gram of ``phrase_words`` words. The repetition rules apply to maximal
    repeats of at least ``min_repeat_words`` words: together they may cover at most
    ``max_repeat_fraction`` of the word characters, first occurrences included, and none may be
    longer than ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    min_repeat_words: int = 10
    max_repeat_fraction: float = 0.4
    max_repeat_words: int = 500


def check_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each document's repetition metrics with a word suffix array and apply the rules.

    Words are split on ASCII whitespace. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a short n-gram that occurs at least twice;
    - ``repeat_spans``: the union of the long maximal repeats as half-open word ranges, and
      ``repeat_fraction``, the fraction of ``word_chars`` they cover;
    - ``longest_repeat``, in words; occurrences may overlap;
    - ``base_failed`` and ``kept``.

    Each row is evaluated independently and in full, without a shuffle, so duplicate rows and null
    ids need no special handling. Null text is treated as empty: its metrics are zero and it is not
    kept. Empty input gives empty output. Other columns pass through unless an added column has the
    same name.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_phrase_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    within_limits = (col("repeat_fraction") <= rules.max_repeat_fraction) & (
        col("longest_repeat") <= rules.max_repeat_words
    )
    metrics_df = with_computed_columns(
        documents, partial(_compute_metrics, rules), _METRICS_SCHEMA
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(rules: QualityRules, column: pa.Array) -> dict:
    texts = TextBatch.of(column)
    words = texts.split()
    code_points = counts_to_offsets(texts.flags(STARTS_CODE_POINT))
    char_offsets = counts_to_offsets(
        code_points[words.ends] - code_points[words.starts]
    )
    word_chars = np.diff(char_offsets[words.offsets])
    starts, lengths = _find_maximal_repeats(_text_scoped_token_ids(words))

    def merge_repeats(min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = lengths >= min_words
        return merge_spans(starts[mask], starts[mask] + lengths[mask], words.offsets)

    phrase_starts, phrase_ends, phrase_offsets = merge_repeats(rules.phrase_words)
    span_starts, span_ends, span_offsets = merge_repeats(rules.min_repeat_words)
    repeat_chars = row_sums(
        char_offsets[span_ends] - char_offsets[span_starts], span_offsets
    )
    text_starts = words.offsets[positions_to_rows(words.offsets, span_starts)]
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, positions_to_rows(words.offsets, starts), lengths)
    return {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(texts.flags(_SYMBOL_LOOKUP)), texts.offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": row_sums(phrase_ends - phrase_starts, phrase_offsets),
        "repeat_spans": to_list_array(span_offsets, spans),
        "repeat_fraction": repeat_chars / np.maximum(word_chars, 1),
        "longest_repeat": longest_repeat,
    }


def _text_scoped_token_ids(tokens: TokenBatch) -> np.ndarray:
    """Return token ids that are disjoint across texts, so a batch can share one suffix array."""
    return tokens.rows() * len(tokens) + tokens.ids()


def _find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer repeat.

    Suffixes that start with the same repeat form an LCP interval. A suffix's innermost interval
    has the larger of its two adjacent LCP values, which is the length of the longest repeat
    starting there. That repeat is maximal unless the one starting a position earlier covers it.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _count_duplicate_lines(words: TokenBatch) -> np.ndarray:
    lines = words.texts.split(NOT_NEWLINE)
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_ids = np.sort(_text_scoped_token_ids(lines)[first_word < next_word])
    return np.bincount(
        line_ids[~run_start_mask(line_ids)] // max(len(lines), 1),
        minlength=len(words.texts),
    )
