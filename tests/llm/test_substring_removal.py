"""Removal of repeated bytes and words against brute force."""

import random
from itertools import groupby

import pytest

from matchcast.llm import queries
from matchcast.llm.passages import PartitionLayout
from matchcast.llm.rlz_dedup import remove_repeated_words
from matchcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    digest,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import collect_by_key, collect_sorted_rows

# Small enough that nearly every duplicate crosses a shard boundary and buckets overflow.
SMALL_LAYOUT = PartitionLayout(section=16, copies=2, index_bytes=600, records=40)


def reference_duplicate_masks(
    sequences: dict, length: int, within_document: bool
) -> dict[int, list[bool]]:
    """Return a mask per document marking the tokens covered by a previously seen window."""
    first_seen, masks = {}, {}
    for doc_id, tokens in sorted(sequences.items()):
        masks[doc_id] = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            first = first_seen.setdefault(
                tokens[start : start + length], (doc_id, start)
            )
            if first[0] < doc_id or within_document and first[1] < start:
                masks[doc_id][start : start + length] = [True] * length
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run) for flag, run in groupby(range(len(mask)), mask.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def expected_bytes(rows, length: int) -> dict:
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    return {
        doc_id: (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
            bytes(
                byte
                for byte, is_duplicate in zip(texts[doc_id], mask)
                if not is_duplicate
            ),
        )
        for doc_id, mask in reference_duplicate_masks(
            texts, length, within_document=False
        ).items()
    }


def expected_words(rows, length: int) -> dict:
    texts = {doc_id: tuple(split_words(text)) for doc_id, text in rows}
    return {
        doc_id: (
            len(mask),
            sum(mask),
            mask_to_spans(mask),
            [
                word
                for word, is_duplicate in zip(texts[doc_id], mask)
                if not is_duplicate
            ],
        )
        for doc_id, mask in reference_duplicate_masks(
            texts, length, within_document=True
        ).items()
    }


def byte_result(row) -> tuple:
    return row.n_bytes, row.n_removed, row.removed_spans, bytes(row.kept_bytes)


def word_result(row) -> tuple:
    return row.n_words, row.n_removed, row.removed_spans, split_words(row.kept_text)


def generate_rows_with_random_ids(seed: int) -> list[tuple]:
    texts = [*generate_overlapping_texts(seed, 90), None, "", " \n "]
    texts += texts[:10]
    return list(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


@pytest.mark.parametrize(
    "length, layout", [(50, PartitionLayout()), (50, SMALL_LAYOUT), (7, SMALL_LAYOUT)]
)
def test_byte_dedup_matches_brute_force(spark, configure, length, layout):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rows = generate_rows_with_random_ids(length)
    actual = collect_by_key(
        remove_repeated_bytes(create_documents_df(spark, rows), length, layout),
        "doc_id",
    )
    assert {key: byte_result(row) for key, row in actual.items()} == expected_bytes(
        rows, length
    )


@pytest.mark.parametrize(
    "length, layout", [(20, PartitionLayout()), (20, SMALL_LAYOUT), (1, SMALL_LAYOUT)]
)
def test_word_dedup_matches_brute_force(spark, configure, length, layout):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rows = generate_rows_with_random_ids(length)
    actual = collect_by_key(
        remove_repeated_words(create_documents_df(spark, rows), length, layout),
        "doc_id",
    )
    assert {key: word_result(row) for key, row in actual.items()} == expected_words(
        rows, length
    )


def test_detects_duplicate_window_spanning_two_short_factors(spark):
    rows = [(1, "a b c x"), (2, "b c d e"), (3, "y\na b c\td e\nz")]
    third_doc = collect_by_key(
        remove_repeated_words(create_documents_df(spark, rows), min_words=4), "doc_id"
    )[3]
    assert (third_doc.removed_spans, third_doc.kept_text) == ([(2, 6)], "y\na \nz")


@pytest.mark.parametrize(
    "remove, result, expected, length",
    [
        (remove_repeated_bytes, byte_result, expected_bytes, 50),
        (remove_repeated_words, word_result, expected_words, 20),
    ],
)
class TestOddCorpora:
    def test_handles_long_and_high_frequency_texts(
        self, spark, remove, result, expected, length
    ):
        long_text = generate_text(1, 50_000)
        common_text = generate_text(2, 30)
        rows = [
            (1, long_text),
            (2, f"x {long_text[1000:]}"),
            (3, "a " * 40_000),
            (4, "a " * 99),
        ]
        rows += [
            (
                10 + n,
                f"{generate_text(10 + n, 5)} {common_text} {generate_text(n % 7, 8)}",
            )
            for n in range(900)
        ]
        actual = collect_by_key(remove(create_documents_df(spark, rows)), "doc_id")
        assert {key: result(row) for key, row in actual.items()} == expected(
            rows, length
        )

    def test_handles_duplicate_rows_and_duplicate_or_null_ids(
        self, spark, remove, result, expected, length
    ):
        first, second, third = (generate_text(seed, 40) for seed in range(3))
        rows = [
            (1, first),
            (1, first),
            (2, first),
            (2, second),
            (None, first),
            (None, third),
        ]
        actual = remove(create_documents_df(spark, [*rows, (3, third)])).collect()
        assert len(actual) == 7
        assert [(row.doc_id, row.text) for row in actual if row.n_removed] == [
            (2, first)
        ]
        assert sum(not result(row)[3] for row in actual) == 1


def test_suffix_array_dedup_query_matches_brute_force(spark, tiny_tables):
    expected = expected_bytes(
        read_stored_rows(tiny_tables, "documents", "doc_id", "text"), 50
    )
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, tiny_tables)) == [
        (doc_id, n_bytes, n_removed, len(spans), digest(kept_bytes))
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected.items()
    ]


def test_substring_dedup_query_matches_brute_force(spark, sample_tables):
    expected = expected_words(
        read_stored_rows(sample_tables, "documents", "doc_id", "text"), 20
    )
    assert collect_sorted_rows(queries.substring_dedup(spark, sample_tables)) == [
        (doc_id, n_words, n_removed, digest(" ".join(kept_words)))
        for doc_id, (n_words, n_removed, _, kept_words) in expected.items()
    ]
