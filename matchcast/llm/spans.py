"""Sensitive spans of text, as the scanners for secrets and personal data report and mask them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from matchcast.llm.batches import with_computed_columns
from matchcast.llm.texts import decoded

_SCAN_RESULT_SCHEMA = """
    spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>,
    redacted_text string
"""


class Span(NamedTuple):
    """A half-open range of code points, detected by either a fixed pattern or a model."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's kind.
    """
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def with_spans(
    documents: DataFrame,
    scan_fn: Callable[[list[str]], list[list[Span]]],
    kinds: Sequence[str],
) -> DataFrame:
    """Add the ``spans`` found by ``scan_fn``, sorted by start then kind, and ``redacted_text``."""

    def scan_batch(text_column: pa.Array) -> dict:
        texts = decoded(text_column)
        spans_per_text = scan_fn(texts)
        for spans in spans_per_text:
            spans.sort(key=lambda span: (span.start, kinds.index(span.kind), span.end))
        # Return null for texts without spans to avoid serialising them back to the JVM.
        redacted_texts = [
            redact(text, spans) if spans else None
            for text, spans in zip(texts, spans_per_text)
        ]
        return {"spans": spans_per_text, "redacted_text": redacted_texts}

    scanned_df = with_computed_columns(documents, scan_batch, _SCAN_RESULT_SCHEMA)
    return scanned_df.withColumn(
        "redacted_text", coalesce("redacted_text", col("text").cast("string"))
    )
