"""Tests for the quality rules against pure-Python reference implementations."""

from collections import Counter

import pytest

from matchcast.llm import queries
from matchcast.llm.repetition import check_quality
from tests.llm.corpus import (
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import collect_by_key, get_physical_plan


def find_repeated_word_positions(words: list[str], ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {
        position for start in starts for position in range(start, start + ngram_size)
    }


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_repeated = len(find_repeated_word_positions(words, 3))
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 50 or 2 * num_repeated > len(words),
    )


def test_metrics_match_reference(spark):
    texts = [
        *generate_overlapping_texts(3, 80),
        None,
        "",
        " \n \n ",
        "a\r\na\n\na\n# é😀 |",
        "x x",
        "x y",
    ]
    for row in check_quality(create_documents_df(spark, enumerate(texts))).collect():
        words = split_words(row.text)
        assert (*row[2:7], row.base_failed) == reference_base_metrics(row.text)
        repeated_positions = find_repeated_word_positions(words, 10)
        assert [
            position for span in row.repeat_spans for position in range(*span)
        ] == sorted(repeated_positions)
        expected_fraction = sum(
            len(words[position]) for position in repeated_positions
        ) / max(row.word_chars, 1)
        assert row.repeat_fraction == pytest.approx(expected_fraction)
        assert not find_repeated_word_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or find_repeated_word_positions(
            words, row.longest_repeat
        )


def test_each_threshold_rejects_independently(spark):
    passage = generate_text(1, 45)
    chapter = generate_text(2, 600)
    texts = {
        "clean": generate_text(3, 50),
        "short": generate_text(3, 49),
        "one refrain": f"{passage} {generate_text(4, 300)} {passage}",
        "mostly refrain": f"{passage} {generate_text(4, 100)} {passage}",
        "pasted chapter": f"{chapter} {generate_text(5, 100_000)} {chapter}",
        "one word": "spam " * 200_000,
    }
    rows_by_id = collect_by_key(
        check_quality(create_documents_df(spark, enumerate(texts.values()))), "doc_id"
    )
    assert {
        name: (rows_by_id[n].base_failed, rows_by_id[n].kept)
        for n, name in enumerate(texts)
    } == {
        "clean": (False, True),
        "short": (True, False),
        "one refrain": (False, True),
        "mostly refrain": (False, False),
        "pasted chapter": (False, False),
        "one word": (True, False),
    }
    assert rows_by_id[5].longest_repeat == 199_999


def test_duplicate_rows_and_null_ids_get_identical_results(spark):
    rows = [(doc_id, generate_text(1, 60)) for doc_id in (1, 1, None)]
    first, *others = (
        check_quality(create_documents_df(spark, rows)).drop("doc_id").collect()
    )
    assert others == [first, first] and first.kept


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark, sample_tables):
    documents_df = queries.read_corpus_table(spark, sample_tables, "documents")
    plan = get_physical_plan(check_quality(documents_df).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_reference(spark, sample_tables):
    rows_by_id = collect_by_key(queries.quality_rules(spark, sample_tables), "doc_id")
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        assert rows_by_id[doc_id][1:7] == reference_base_metrics(text)
        assert not (rows_by_id[doc_id].kept and rows_by_id[doc_id].base_failed)
