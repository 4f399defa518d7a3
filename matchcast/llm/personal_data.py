"""Find personal data by pattern, and with a skip-chain conditional random field."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchcast.llm import arrays
from matchcast.llm.batches import sample_training_rows
from matchcast.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from matchcast.llm.personal_words import Lexicon
from matchcast.llm.skip_chain import SkipChainCRF, TokenGraph
from matchcast.llm.spans import Span, with_spans
from matchcast.llm.texts import ALPHANUMERIC, STARTS_CODE_POINT, TextBatch, TokenBatch

KINDS = (*PATTERN_KINDS, "name", "address", "id")
# These kinds must pass a range or checksum validation, so CRF predictions for them are discarded.
_VALIDATED_KINDS = ("ip", "card")

# Token case classes; _STUTTER marks a token repeated three or more times in a row. Word shapes use
# the same codes, except that numbers get a separate shape for each length.
_LOWER, _TITLE, _UPPER, _MIXED, _STUTTER, _NUMBER, _NO_TOKEN = range(7)
_CASES, _SHAPES = 7, 17
# Tokens separated by more bytes than this (e.g. across paragraphs or table cells) are not adjacent.
_MAX_TOKEN_GAP = 3

# Tagging uses about 80 bytes of memory per character, so longer texts are tagged in segments.
SEGMENT_CHARACTERS = 2**21
# Context needed on each side of a token to compute all of its features.
_CONTEXT_CHARACTERS = 200
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class PersonalDataTagger:
    """Tags alphanumeric tokens using word and shape features of each token and its neighbours.

    ``words`` is the token vocabulary and ``gaps`` is the vocabulary of separators between tokens.
    Out-of-vocabulary words are represented by their ``lexicon`` class. Skip edges link each
    capitalised word or long number to its next mention.
    """

    words: pa.Array
    gaps: pa.Array
    lexicon: Lexicon
    field: SkipChainCRF | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_rows: int = 2000,
        max_words: int = 3000,
        max_gaps: int = 60,
        lexicon: Lexicon = Lexicon(),
    ) -> PersonalDataTagger:
        """Train on up to ``max_rows`` rows with ``text`` and ``spans`` (kind, start, end) columns.

        Rows with a null are dropped. The vocabularies hold the ``max_words`` most frequent words
        and ``max_gaps`` most frequent gaps. Adding names to the lexicon improves recall on names
        that have no context cue.
        """
        valid_df = examples.select("text", "spans").dropna()
        rows = sample_training_rows(valid_df, valid_df.count(), max_rows).collect()
        if not rows:
            raise ValueError("there is no usable example")
        tokens = _tokenize([row.text for row in rows])
        lowercased = pc.utf8_lower(
            tokens.texts.slices(tokens.starts, tokens.ends).cast(pa.string())
        )
        tagger = cls(
            _most_frequent(lowercased, max_words),
            _most_frequent(_token_gaps(tokens), max_gaps),
            lexicon,
        )
        batches = []
        for batch in batched(rows, 16):
            tokens = _tokenize([row.text for row in batch])
            batches.append(
                (
                    tagger._graph(tokens),
                    _token_labels(tokens, [row.spans for row in batch]),
                )
            )
        return replace(tagger, field=SkipChainCRF.fit(batches, len(KINDS) + 1))

    def tag(self, texts: Sequence[str], min_confidence: float) -> list[list[Span]]:
        """Return each text's same-kind token runs with mean probability >= ``min_confidence``."""
        short_texts = [
            text if len(text) <= SEGMENT_CHARACTERS else "" for text in texts
        ]
        return [
            (
                spans
                if len(text) <= SEGMENT_CHARACTERS
                else self._tag_segments(text, min_confidence)
            )
            for text, spans in zip(
                texts, self._tag_at_once(short_texts, min_confidence)
            )
        ]

    def _tag_segments(self, text: str, min_confidence: float) -> list[Span]:
        """Tag a long text segment by segment, in two passes.

        The second pass prefixes each segment with the passages where the first pass tagged its
        words. These come from the whole text, so skip edges still carry evidence across segments.
        """

        def tag_segment(start: int, prefix: str = "") -> list[Span]:
            context_start = max(start - _CONTEXT_CHARACTERS, 0)
            end = start + SEGMENT_CHARACTERS
            passage = prefix + text[context_start : end + _CONTEXT_CHARACTERS]
            offset = context_start - len(prefix)
            (spans,) = self._tag_at_once([passage], min_confidence)
            shifted = (
                Span(span.kind, span.start + offset, span.end + offset, False)
                for span in spans
            )
            return [span for span in shifted if start <= span.start < end]

        starts = range(0, len(text), SEGMENT_CHARACTERS)
        context_by_word = {}
        for _, start, end, _ in (
            span for start in starts for span in tag_segment(start)
        ):
            context_range = (
                max(start - _CONTEXT_CHARACTERS, 0),
                end + _CONTEXT_CHARACTERS,
            )
            for word in _WORD.findall(text[start:end].lower()):
                context_by_word.setdefault(word, context_range)

        def build_prefix(start: int) -> str:
            words = _WORD.findall(text[start : start + SEGMENT_CHARACTERS].lower())
            ranges = sorted(
                {context_by_word[word] for word in words if word in context_by_word}
            )
            return "".join(text[lo:hi] + "\n" for lo, hi in ranges)

        return [
            span for start in starts for span in tag_segment(start, build_prefix(start))
        ]

    def _tag_at_once(
        self, texts: Sequence[str], min_confidence: float
    ) -> list[list[Span]]:
        tokens = _tokenize(texts)
        marginals = self.field.marginals(self._graph(tokens))
        tagged = np.flatnonzero(marginals[0] < 0.5)
        kinds = marginals[1:, tagged].argmax(axis=0)
        rows = arrays.positions_to_rows(tokens.offsets, tagged)
        segment_ids = _segment_ids(tokens)[tagged]
        run_starts, run_lengths = arrays.find_runs(
            kinds, segment_ids, tagged - np.arange(len(tagged))
        )
        is_confident = (
            np.add.reduceat(marginals[kinds + 1, tagged], run_starts)
            >= min_confidence * run_lengths
        )
        spans_by_text = [[] for _ in texts]
        if is_confident.any():
            starts, ends = _code_point_ranges(tokens)
            for run_start, run_length in zip(
                run_starts[is_confident], run_lengths[is_confident]
            ):
                start = int(starts[tagged[run_start]])
                end = int(ends[tagged[run_start] + run_length - 1])
                start -= _has_preceding_open_bracket(texts[rows[run_start]], start, end)
                spans_by_text[rows[run_start]].append(
                    Span(KINDS[kinds[run_start]], start, end, by_pattern=False)
                )
        return spans_by_text

    def _graph(self, tokens: TokenBatch) -> TokenGraph:
        encoded = tokens.encoded()
        ids = encoded.indices.to_numpy().astype(np.intp)
        distinct_tokens = encoded.dictionary.cast(pa.string())
        lowercased = pc.utf8_lower(distinct_tokens)
        rows = tokens.rows()
        word_ids = _numbers(lowercased, self.words)[ids]
        shapes = _word_shapes(distinct_tokens)[ids]
        _, run_lengths = arrays.find_runs(ids, rows)
        shapes[np.repeat(run_lengths > 2, run_lengths) & (shapes < _NUMBER)] = _STUTTER
        skip_edges = _link_repeated_mentions(rows, ids, shapes, lowercased)
        templates = self._templates(
            tokens, word_ids, shapes, self._word_classes(lowercased)[ids]
        )
        # An isolated capitalised word is rarely a name; a linked one can defer to its skip edges.
        is_linked = np.bincount(skip_edges.ravel(), minlength=len(ids)) > 0
        templates.append((is_linked * _SHAPES + shapes, 2 * _SHAPES))
        offsets = arrays.counts_to_offsets([size for _, size in templates])
        features = np.array(
            [values + offset for (values, _), offset in zip(templates, offsets)]
        )
        return TokenGraph(features, int(offsets[-1]), tokens.offsets, skip_edges)

    def _word_classes(self, lowercased: pa.Array) -> np.ndarray:
        """Return each word's lexicon class index, or the number of classes if it is not listed."""
        lexicon_words = pa.array(
            [word.lower() for words in self.lexicon for word in words], pa.string()
        )
        classes = np.repeat(range(len(self.lexicon) + 1), [*map(len, self.lexicon), 1])
        return classes[_numbers(lowercased, lexicon_words)]

    def _templates(
        self,
        tokens: TokenBatch,
        word_ids: np.ndarray,
        shape: np.ndarray,
        word_class: np.ndarray,
    ) -> list[tuple[np.ndarray, int]]:
        """Return the per-token values and the cardinality of each feature template."""
        segment_ids = _segment_ids(tokens)
        n_words = len(self.words) + 2
        n_gaps = len(self.gaps) + 2

        def shift(values: np.ndarray, distance: int, fill_value: int) -> np.ndarray:
            padding = (max(-distance, 0), max(distance, 0))
            window = slice(padding[1], padding[1] + len(segment_ids))
            in_same_segment = (
                np.pad(segment_ids, padding, constant_values=-1)[window] == segment_ids
            )
            return np.where(
                in_same_segment, np.pad(values, padding)[window], fill_value
            )

        gap_before = shift(_numbers(_token_gaps(tokens), self.gaps), -1, n_gaps - 1)
        gap_after = shift(gap_before, 1, n_gaps - 1)
        templates = [
            (
                (gap_before * n_gaps + gap_after) * _SHAPES + shape,
                n_gaps * n_gaps * _SHAPES,
            )
        ]
        for distance, gap in ((-1, gap_before), (1, gap_after)):
            pair = shift(shape, distance, _NO_TOKEN) * _SHAPES + shape
            templates.append((pair * n_gaps + gap, _SHAPES * _SHAPES * n_gaps))
        case = np.where(shape > _NO_TOKEN, _NUMBER, shape)
        for distance in range(-3, 3):
            templates.append(
                (
                    shift(word_ids, distance, n_words - 1) * _CASES + case,
                    n_words * _CASES,
                )
            )
        class_case = word_class * _CASES + case
        n_class_cases = (len(self.lexicon) + 1) * _CASES
        space_id = _numbers(pa.array([b" "]), self.gaps)[0]
        for distance, gap in ((-1, gap_before), (1, gap_after), (2, gap_after)):
            pair = shift(class_case, distance, _NO_TOKEN) * n_class_cases + class_case
            templates.append(
                (2 * pair + (gap == space_id), 2 * n_class_cases * n_class_cases)
            )
        return templates


def find_personal_data(
    documents: DataFrame, tagger: PersonalDataTagger, min_confidence: float = 0.8
) -> DataFrame:
    """Add the ``spans`` of personal data in each text, and a ``redacted_text`` without them.

    E-mail and IP addresses, card numbers and international phone numbers are found by pattern.
    Beside those the tagger finds names, street addresses, identity numbers, and phone numbers and
    e-mail addresses in other forms. It labels a whole document jointly, so a name that is
    introduced once is also found where it recurs with nothing to give it away.

    Each row is scanned alone and whole, without a shuffle, so repeated rows and null ids are like
    any others. A null or empty text has no spans and stays as it is.
    An empty table gives an empty one. Other columns pass through, unless named like an added one.
    """
    return with_spans(documents, partial(_scan, tagger, min_confidence), KINDS)


def _scan(
    tagger: PersonalDataTagger, min_confidence: float, texts: list[str]
) -> list[list[Span]]:
    spans_by_text = []
    for text, tagged_spans in zip(texts, tagger.tag(texts, min_confidence)):
        pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
        running_max_end = [0, *accumulate((span.end for span in pattern_spans), max)]
        starts = [span.start for span in pattern_spans]
        non_overlapping = [
            span
            for span in tagged_spans
            if running_max_end[bisect_left(starts, span.end)] <= span.start
        ]
        spans_by_text.append(
            pattern_spans
            + [span for span in non_overlapping if span.kind not in _VALIDATED_KINDS]
        )
    return spans_by_text


def _has_preceding_open_bracket(text: str, start: int, end: int) -> bool:
    """Return whether the span closes a parenthesis opened just before it, as in an area code."""
    return text[start - 1 : start] == "(" and ")" in text[start:end]


def _tokenize(texts: Sequence[str]) -> TokenBatch:
    return TextBatch.of(pa.array(texts, pa.string())).split(ALPHANUMERIC)


def _segment_ids(tokens: TokenBatch) -> np.ndarray:
    """Return a segment id per token that increases at each new text and after each wide gap."""
    return tokens.rows() + np.cumsum(
        tokens.starts - np.roll(tokens.ends, 1) > _MAX_TOKEN_GAP
    )


def _token_gaps(tokens: TokenBatch) -> pa.Array:
    return tokens.texts.slices(tokens.ends[:-1], tokens.starts[1:])


def _most_frequent(values: pa.Array, most: int, min_count: int = 15) -> pa.Array:
    counts = pa.Table.from_struct_array(values.value_counts())
    ranked = counts.sort_by([("counts", "descending"), ("values", "ascending")])[:most]
    return ranked.filter(pc.field("counts") >= min_count)["values"].combine_chunks()


def _numbers(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's vocabulary index, or ``len(vocabulary)`` if it is out of vocabulary."""
    return (
        pc.index_in(values, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.intp)
    )


def _word_shapes(tokens: pa.Array) -> np.ndarray:
    predicates = pc.utf8_is_digit, pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper
    number_shapes = _NO_TOKEN + np.minimum(
        pc.binary_length(tokens).to_numpy(), _SHAPES - _CASES
    )
    masks = [
        predicate(tokens).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(masks, [number_shapes, _LOWER, _TITLE, _UPPER], _MIXED).astype(
        np.intp
    )


def _link_repeated_mentions(
    rows: np.ndarray, ids: np.ndarray, shapes: np.ndarray, lowercased: pa.Array
) -> np.ndarray:
    """Return skip edges from each capitalised word or long number to its next mention in the text.

    Mentions are matched ignoring case and any trailing "s".
    """
    is_candidate = (shapes == _TITLE) | (shapes == _UPPER) | (shapes >= _NO_TOKEN + 4)
    mentions = np.flatnonzero(
        is_candidate & (pc.utf8_length(lowercased).to_numpy() >= 3)[ids]
    )
    stem_ids = (
        pc.ascii_rtrim(lowercased.take(ids[mentions]), "s")
        .dictionary_encode()
        .indices.to_numpy()
    )
    keys, order = arrays.sort_with_indices(rows[mentions] * len(lowercased) + stem_ids)
    repeat_indices = np.flatnonzero(~arrays.run_start_mask(keys))
    return mentions[order[np.array([repeat_indices - 1, repeat_indices])]]


def _code_point_ranges(tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end code point offsets, relative to its own text."""
    code_points = arrays.counts_to_offsets(tokens.texts.flags(STARTS_CODE_POINT))
    text_starts = code_points[tokens.texts.offsets[tokens.rows()]]
    return (
        code_points[tokens.starts] - text_starts,
        code_points[tokens.ends] - text_starts,
    )


def _token_labels(
    tokens: TokenBatch, annotations: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return each token's label: its kind's 1-based index in ``KINDS``, or 0 outside any span."""
    starts, ends = _code_point_ranges(tokens)
    rows = tokens.rows()
    labels = np.zeros(len(tokens), np.intp)
    for row, spans in enumerate(annotations):
        for span in spans:
            in_span = (rows == row) & (starts < span.end) & (ends > span.start)
            labels[in_span] = KINDS.index(span.kind) + 1
    return labels
