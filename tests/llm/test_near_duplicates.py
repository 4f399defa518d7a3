"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from matchcast.llm import near_duplicates, queries
from matchcast.llm.components import connected_components
from matchcast.llm.lsh_forest import SimilarityConfig
from matchcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import collect_sorted_rows

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)
COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def shingle_set(text: str | None) -> set:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(rows) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    edges = (
        (left, right)
        for (left, a), (right, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction("0.85")
    )
    roots = reference_connected_components(shingles, edges)
    return sorted(
        (node, len(shingles[node]), root, root == node) for node, root in roots.items()
    )


def test_query_matches_brute_force(spark, sample_tables):
    expected = reference_near_duplicates(
        read_stored_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, sample_tables))
        == expected
    )


def test_handles_threshold_boundary_transitive_matches_casing_and_short_texts(spark):
    base = generate_text(1, 22)
    long_text = generate_text(2, 60_000)
    chain = [
        replace_words(generate_text(3, 100), *range(5, 5 + 6 * step, 6))
        for step in range(12)
    ]
    texts = [
        base,
        " ".join(split_words(base)[:19]),
        " ".join(split_words(base)[4:]),
        *chain[::-1],
    ]
    texts += ["A b", "a\nB", "b a", "a", "É", "é", "a b a", None, "", "", " \n"]
    texts += [
        long_text,
        replace_words(long_text, 7),
        f"{long_text[:9000]} {generate_text(4, 60_000)}",
    ]
    actual = collect_sorted_rows(
        group_near_duplicates(
            create_documents_df(spark, enumerate(texts)), STRICT_SIMILARITY
        ).select(*COLUMNS)
    )
    assert actual == reference_near_duplicates(enumerate(texts))
    assert actual[:3] == [(0, 20, 0, True), (1, 17, 0, False), (2, 16, 2, True)]


def test_finds_all_matches_in_skewed_lsh_buckets(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 100)
    rng = random.Random(5)
    base = generate_text(1, 110)
    footer = generate_text(2, 80)
    texts = [
        replace_words(base, *rng.sample(range(110), rng.randint(2, 3)), tag=f"t{n}x")
        for n in range(500)
    ]
    texts += [
        f"{generate_text(n, rng.randint(5, 30))} {footer}" for n in range(300)
    ] + 200 * texts[:1]
    rows = list(zip(rng.sample(range(2**40), len(texts)), texts))
    result_df = group_near_duplicates(
        create_documents_df(spark, rows), STRICT_SIMILARITY
    ).select(*COLUMNS)
    assert collect_sorted_rows(result_df) == reference_near_duplicates(rows)


def test_cost_scales_linearly_for_templated_pages(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    tile_row_counts = []
    words = split_words(generate_text(1, 110))

    def spy_tiles(members_df):
        tile_row_counts.append(original_tiles(members_df).count())
        return original_tiles(members_df)

    def generate_page(rng):
        replacements = {
            i: f"v{i}x{rng.randrange(3)}" for i in rng.sample(range(110), 4)
        }
        return " ".join(replacements.get(i, word) for i, word in enumerate(words))

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 128)
    for num_pages in (500, 2000):
        rows = [(n, generate_page(random.Random(n))) for n in range(num_pages)]
        actual = collect_sorted_rows(
            group_near_duplicates(
                create_documents_df(spark, rows), STRICT_SIMILARITY
            ).select(*COLUMNS)
        )
        assert actual == reference_near_duplicates(rows) and not all(
            kept for *_, kept in actual
        )
    assert tile_row_counts[1] <= 6 * tile_row_counts[0]


def test_prefix_filtering_alone_finds_all_matches_across_text_lengths(
    spark, monkeypatch
):
    for name, value in {
        "FIRST_TRIES": 0,
        "BLOCK_DOCUMENTS": 50,
        "SENDING_COST": -10,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(3)
    word_lists = (
        split_words(replace_words(generate_text(1, 70), *rng.sample(range(8, 62), 3)))
        for _ in range(600)
    )
    rows = list(
        enumerate(
            " ".join(words[rng.randrange(8) : -rng.randint(1, 8)])
            for words in word_lists
        )
    )
    actual = collect_sorted_rows(
        group_near_duplicates(
            create_documents_df(spark, rows), STRICT_SIMILARITY
        ).select(*COLUMNS)
    )
    assert (
        actual == reference_near_duplicates(rows)
        and 100 < sum(kept for *_, kept in actual) < 600
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 40)
    rows = [(1, first), (1, first), (2, first), (2, second), (3, second), (None, first)]
    assert collect_sorted_rows(
        group_near_duplicates(create_documents_df(spark, rows)).select(*COLUMNS)
    ) == [
        (1, 26, 1, True),
        (1, 26, 1, True),
        (2, 26, 1, False),
        (2, 36, 1, False),
        (3, 36, 1, False),
        (None, 26, None, True),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == [(1, first), (None, first)]


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 3000)
    edges = [
        *pairwise(nodes[:1000]),
        *((nodes[1000], node) for node in nodes[1000:2000]),
    ]
    edges += [tuple(rng.sample(nodes[2000:], 2)) for _ in range(500)]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "left long, right long"), 400
    )
    assert dict(result_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_lsh_tree_count_bounds_false_negative_rate():
    for similarity in (SimilarityConfig(), STRICT_SIMILARITY):
        assert (
            1 - similarity.threshold**similarity.region_depth
        ) ** similarity.trees <= 1e-6
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
