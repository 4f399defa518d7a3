"""Tests for benchmark contamination detection, using brute-force references and injected items."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from matchcast.llm import arrays, queries
from matchcast.llm.decontamination import MatchConfig, find_contamination
from matchcast.llm.simhash import HammingIndex, match_probability, compute_fingerprints
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    generate_text,
    read_stored_rows,
)
from tests.support import collect_by_key, get_physical_plan, collect_sorted_rows


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("radius", [0, 3, 6, 11, 14, 17])
def test_hamming_index_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=(200, 3), dtype=np.uint64)
    flip_mask = rng.random((3000, 3 * 64)) < rng.random((3000, 1)) / 3
    probes = rng.choice(indexed, 3000) ^ np.packbits(flip_mask, axis=1).view(np.uint64)
    expected = np.nonzero(
        (np.bitwise_count(probes[:, None] ^ indexed) <= radius).any(axis=2)
    )
    assert (
        list(zip(*HammingIndex(indexed, radius).search(probes)))
        == list(zip(*expected))
        != []
    )


@pytest.mark.parametrize("size", [1, 31, 255, 601])
def test_sliding_window_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(size).integers(2**64, size=2500, dtype=np.uint64)
    starts = np.array([*range(40), 70, 900, 901, 2500 - size])
    for hash_index, actual in enumerate(
        compute_fingerprints(features, starts, size, hashes=3).T
    ):
        hashed = arrays.splitmix64(features ^ arrays.splitmix64(np.array([hash_index])))
        bits = np.unpackbits(hashed.view(np.uint8)).reshape(-1, 64)
        majority_bits = [
            2 * bits[start : start + size].sum(axis=0) > size for start in starts
        ]
        assert (actual == np.packbits(majority_bits).view(np.uint64)).all()


def test_overlapping_windows_match_at_predicted_rate():
    features = np.random.default_rng(0).integers(2**64, size=60, dtype=np.uint64)
    first, second = compute_fingerprints(
        features, np.array([0, 15]), size=45, hashes=5000
    )
    match_rate = (np.bitwise_count(first ^ second) <= 14).mean()
    assert match_rate == pytest.approx(match_probability(14, shared=2 / 3), abs=0.03)


def reference_similarities(documents, items):
    """Compute the best similarity per (document, item) pair by brute force over all windows."""

    def get_shingles(text):
        return list(pairwise(re.findall(r"\w+", text.lower())))

    items = {item_id: get_shingles(text) for item_id, text in items}
    item_counts = Counter(shingle for item in items.values() for shingle in set(item))
    weights_by_item = {
        item_id: {s: 1 / item_counts[s] for s in item}
        for item_id, item in items.items()
    }

    def compute_similarity(weights, window):
        total = sum(weights.values())
        num_unmatched = len(window - weights.keys())
        return sum(weights[s] for s in window & weights.keys()) / (
            total + num_unmatched * total / len(weights)
        )

    best_scores = {}
    for doc_id, shingles in (
        (doc_id, get_shingles(text)) for doc_id, text in documents
    ):
        shingle_set = set(shingles)
        for item_id, weights in weights_by_item.items():
            if 2 * sum(weights[s] for s in shingle_set & weights.keys()) >= sum(
                weights.values()
            ):
                length = len(items[item_id])
                windows = (
                    set(shingles[max(i, 0) : i + length])
                    for i in range(-length, len(shingles))
                )
                best_scores[doc_id, item_id] = max(
                    compute_similarity(weights, window) for window in windows
                )
    return best_scores


def test_recall_against_brute_force_by_edit_count(spark, data_dir):
    rng = random.Random(1)
    items = read_stored_rows(data_dir / "sf0.1", "benchmark", "item_id", "text")

    def make_document(text, num_edits):
        edited = replace_words(text, *rng.sample(range(len(text.split())), num_edits))
        return f"{generate_text(rng.random(), 30)} {edited} {generate_text(rng.random(), rng.choice([0, 30]))}"

    rows = list(
        enumerate(
            make_document(text, num_edits)
            for _, text in items
            for num_edits in range(10)
        )
    )
    expected = {
        key: s
        for key, s in reference_similarities(rows, items).items()
        if s >= 0.5 - 1e-9
    }
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    actual = {
        (row.doc_id, m.item_id): m.similarity for row in result for m in row.matches
    }
    assert all(similarity <= expected[key] + 1e-9 for key, similarity in actual.items())
    recall = [
        np.mean([key in actual for key in expected if key[0] % 10 == n])
        for n in range(10)
    ]
    assert recall[0] == 1 and min(recall) >= 0.95


def test_searches_large_benchmark_in_single_pass(spark):
    items = [(n, generate_text(n, 15 + n % 45)) for n in range(20_000)]
    rows = [
        (n, f"{generate_text(-n - 10**6, 90)} {replace_words(items[n][1], 7)}")
        for n in range(0, 20_000, 997)
    ]
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    result = find_contamination(df, create_benchmark_df(spark, items))
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in get_physical_plan(result)
    assert collect_sorted_rows(result.select("doc_id", "matches.item_id")) == [
        (n, [n]) for n, _ in rows
    ]


def test_finds_repetitive_item_in_repetitive_documents(spark):
    rows = [(1, "na ki " * 500), (2, "lo " + "na ki " * 9), (3, "na ki lo " * 300)]
    result = find_contamination(
        create_documents_df(spark, rows, 1),
        create_benchmark_df(spark, [(7, "na ki " * 8)]),
    )
    assert collect_sorted_rows(result.select("doc_id", "matches.similarity")) == [
        (1, [1]),
        (2, [1]),
        (3, []),
    ]


def test_reports_first_span_on_similarity_tie(spark):
    item = generate_text(1, 20)
    text = f"{replace_words(item, 9)} {generate_text(2, 5)} {item} {generate_text(3, 5)} {item}"
    result = find_contamination(
        create_documents_df(spark, [(1, text)]), create_benchmark_df(spark, [(7, item)])
    )
    assert result.first().matches == [(7, 25, 45, 1.0)]


@pytest.mark.parametrize("block_shingles", [300, 2**16])
def test_locates_verbatim_items_of_any_length(spark, block_shingles):
    lengths = [2, 3, 14, 15, 37, 59, 400]
    items = [(length, generate_text(length, length)) for length in lengths]
    rows = [
        (n, f"{generate_text(100, 8180)}\n{text.upper().replace(' ', ', ')} — end")
        for n, text in items
    ]
    rows += [(0, generate_text(101, 50_000)), (-1, None), (-2, "")]
    edge_case_items = [(900, None), (901, ""), (902, "end"), items[3]]
    config = MatchConfig(block_shingles=block_shingles)
    result = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items + edge_case_items),
        config,
    )
    assert {
        row.doc_id: (row.contaminated, row.matches) for row in result.collect()
    } == {
        **{n: (True, [(n, 8180, 8180 + n, 1.0)]) for n in lengths},
        **{n: (False, []) for n in (0, -1, -2)},
    }


def test_finds_lightly_edited_items_but_not_fragments(spark):
    items = [(n, generate_text(n, 30 + n % 30)) for n in range(100)]
    rows = [
        (
            n,
            f"{generate_text(200 + n, 20)} {replace_words(text, 12)} {generate_text(400 + n, 9)}",
        )
        for n, text in items
    ]
    rows += [
        (1000 + n, f"{generate_text(200 + n, 60)} {text[:50]}") for n, text in items
    ]
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    hits = result.filter("contaminated").select("doc_id", "matches.item_id").collect()
    assert len(hits) >= 95 and all([doc_id] == item_ids for doc_id, item_ids in hits)


def test_ignores_template_shared_by_all_items(spark):
    template = generate_text(1, 45)
    items = [(n, f"{template} {generate_text(10 + n, 6)}") for n in range(40)]
    rows = [
        (1, f"{template} {generate_text(2, 30)}"),
        (2, items[7][1]),
        (2, items[7][1]),
        (None, items[8][1]),
    ]
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    actual = collect_sorted_rows(result.select("doc_id", "matches.item_id"))
    assert actual == [(1, []), (2, [7]), (2, [7]), (None, [8])]


def test_merges_matches_across_blocks_and_skips_join_for_single_block(spark):
    items = [(n, generate_text(n, 20)) for n in range(4)]
    text = " ".join(text for _, text in items)
    df = create_local_dataframe(
        spark, [(1, text), (1, text), (None, text)], "doc_id long, text string"
    )
    single_block, multi_block = (
        find_contamination(
            df, create_benchmark_df(spark, items), MatchConfig(block_shingles=size)
        )
        for size in (1000, 1)
    )
    matches = [(n, 20 * n, 20 * n + 20, 1.0) for n in range(4)]
    expected = [(doc_id, text, matches, True) for doc_id in (1, 1, None)]
    assert (
        collect_sorted_rows(single_block)
        == collect_sorted_rows(multi_block)
        == expected
    )
    assert not any(
        operator in get_physical_plan(single_block) for operator in ("Join", "Exchange")
    )


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "a b c")]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result) == [(1, "a b c", [], False)]


def test_query_flags_documents_containing_benchmark_items(spark, sample_tables):
    items = [text for (text,) in read_stored_rows(sample_tables, "benchmark", "text")]
    rows_by_id = collect_by_key(
        queries.benchmark_contamination(spark, sample_tables), "doc_id"
    )
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        if any(item in text for item in items):
            assert (
                rows_by_id[doc_id].contaminated and rows_by_id[doc_id].similarity > 0.9
            )
        elif rows_by_id[doc_id].contaminated:
            assert any(item[:30] in text or item[-30:] in text for item in items)
