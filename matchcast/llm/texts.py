"""Vectorized text batching and tokenization on flat byte arrays, avoiding per-item Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchcast.llm.arrays import (
    sliding_uint64,
    expand_ranges,
    splitmix64,
    counts_to_offsets,
    owners,
)

# Lookup tables that flag token bytes. Every non-ASCII byte is treated as a letter.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

STARTS_CODE_POINT = bytes(byte & 0xC0 != 0x80 for byte in range(256))

_TYPOGRAPHIC_MARKS = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)


def decoded(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to "" and invalid UTF-8 to the replacement character."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in raw_texts]


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @classmethod
    def folded(cls, column: pa.Array) -> TextBatch:
        """Create a batch of lowercased texts, with typographic punctuation replaced by spaces."""
        try:
            lowercased = pc.utf8_lower(column)
        except pa.ArrowInvalid:
            lowercased = pc.utf8_lower(pa.array(decoded(column), pa.string()))
        return cls.of(pc.replace_substring_regex(lowercased, _TYPOGRAPHIC_MARKS, " "))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes flagged by ``lookup_table``."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def split(self, lookup_table: bytes = NOT_SPACE) -> TokenBatch:
        """Tokenize each text into maximal runs of flagged bytes, splitting on whitespace by default."""
        in_token = self.flags(lookup_table)
        continues_token = np.zeros(len(in_token) + 1, bool)
        continues_token[1:-1] = in_token[:-1] & in_token[1:]
        continues_token[self.offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
        return TokenBatch(self, starts, ends, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract sorted, non-overlapping byte ranges as a binary array."""
        with_gaps = TextBatch(self.data, self._cuts(starts, ends)).to_arrow()
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Return the batch with the given sorted, non-overlapping byte ranges removed."""
        lengths = np.diff(self._cuts(starts, ends))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_before = counts_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBatch(self.data[keep_mask], self.offsets - removed_before)

    def _cuts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )


@dataclass(frozen=True)
class TokenBatch:
    """Token byte ranges in a ``TextBatch``; text ``i`` has tokens ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return owners(self.offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Return the tokens as a dictionary-encoded array."""
        return self.texts.slices(self.starts, self.ends).dictionary_encode()

    def ids(self) -> np.ndarray:
        """Return dense, batch-local token IDs that match if and only if the tokens are equal."""
        return self.encoded().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * expand_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        chunks = sliding_uint64(self.texts.data)[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        prefix_sums = np.zeros(len(chunk_starts) + 1, np.uint64)
        np.cumsum(splitmix64(splitmix64(chunks) + remaining_bytes), out=prefix_sums[1:])
        return np.diff(prefix_sums[counts_to_offsets(chunk_counts)])
