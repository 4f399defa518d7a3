"""Tests for source mixing against hand-computed budgets and a sort-based reference."""

import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, xxhash64

from matchcast.llm import queries
from matchcast.llm.mixing import (
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
    load_token_counter,
)
from matchcast.operators.frames import create_local_dataframe
from tests.llm.corpus import split_words
from tests.support import get_physical_plan, collect_sorted_rows

AVAILABLE_TOKENS = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 50,
    ("web", "de", "a"): 400,
    ("books", "en", "c"): 5000,
    ("books", None, "c"): 5000,
}
MIXTURE = MixtureConfig(
    domains={"web": 3, "books": 1}, languages={None: 0}, max_epochs=1
)


def create_corpus_df(spark, rows, num_partitions=3):
    ddl = "doc_id long, text string, lang string, source string"
    return create_local_dataframe(spark, rows, ddl).repartition(num_partitions)


@pytest.mark.parametrize(
    "budget, expected",
    [
        pytest.param(160, [30, 30, 60, 40, 0], id="no shortage"),
        pytest.param(800, [250, 50, 300, 200, 0], id="a sibling source steps in"),
        pytest.param(1600, [750, 50, 400, 400, 0], id="a sibling language steps in"),
        pytest.param(4000, [1000, 50, 400, 2550, 0], id="another domain steps in"),
        pytest.param(10**15, [1000, 50, 400, 5000, 0], id="the corpus runs dry"),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(
    spark, budget, expected
):
    leaves_df = create_local_dataframe(
        spark, AVAILABLE_TOKENS.items(), "path array<string>, tokens long"
    )
    actual = {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, MIXTURE, budget).collect()
    }
    assert actual == dict(zip(AVAILABLE_TOKENS, expected))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_leaf_selects_prefix_in_epoch_order(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 9), "en", "big" if n % 200 else None)
        for n in range(40_000)
    ]
    mixture = MixtureConfig(sources={"big": 30, None: 1}, max_epochs=3, seed=7)
    rows_by_source = defaultdict(list)
    for row in (
        mix_sources(create_corpus_df(spark, rows), mixture, budget=10**9)
        .drop("text")
        .collect()
    ):
        rows_by_source[row.source].append(
            (row.epoch, row.order_key, row.doc_id, row.n_tokens)
        )
    expected = []
    for source, remaining in (("big", 75_000), (None, 2500)):
        for epoch, _, doc_id, tokens in sorted(rows_by_source[source]):
            if remaining > 0:
                expected.append((doc_id, epoch, min(tokens, remaining)))
            remaining -= tokens
    mixed_df = mix_sources(create_corpus_df(spark, rows, 7), mixture, budget=77_500)
    assert collect_sorted_rows(
        mixed_df.select("doc_id", "epoch", "n_budgeted")
    ) == sorted(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def reference_budgets(available_tokens, budget, levels):
    """Split a budget among siblings by weight, reallocating what exhausted branches cannot use."""
    if not levels:
        return dict.fromkeys(available_tokens, budget)
    branches = defaultdict(dict)
    for path, tokens in available_tokens.items():
        branches[path[-len(levels)]][path] = tokens
    weights = {name: levels[0].get(name, 1) for name in branches}
    shares = {}
    while weights:
        rate = Fraction(budget - sum(shares.values()), sum(weights.values()))
        limits = {
            name: (rate * weight, sum(branches[name].values()))
            for name, weight in weights.items()
        }
        finalized = [
            name for name, (quota, capacity) in limits.items() if quota > capacity
        ] or list(limits)
        for name in finalized:
            shares[name] = min(limits[name])
            del weights[name]
    branch_budgets = (
        reference_budgets(branches[name], share, levels[1:])
        for name, share in shares.items()
    )
    return {
        path: share
        for leaf_budgets in branch_budgets
        for path, share in leaf_budgets.items()
    }


def test_query_matches_reference_allocation_and_ordering(spark, sample_tables):
    mixture = queries.TRAINING_MIXTURE
    doc_hash = xxhash64("doc_id", F.hash("text"))
    order_keys = array(
        *(xxhash64(lit(0), lit(n).cast("long"), doc_hash) for n in (0, 1))
    )
    docs_by_leaf = defaultdict(list)
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    for row in documents_df.withColumn("draws", order_keys).collect():
        path = mixture.domain_of_source.get(row.source, "other"), row.lang, row.source
        docs_by_leaf[path].append((row.draws, row.doc_id, len(split_words(row.text))))
    available_tokens = {
        path: 2 * sum(tokens for *_, tokens in docs)
        for path, docs in docs_by_leaf.items()
    }

    expected = []
    for path, share in reference_budgets(
        available_tokens, sum(available_tokens.values()) // 2, mixture.levels
    ).items():
        remaining = int(share + Fraction(1, 2))
        for epoch in (0, 1):
            for _, doc_id, tokens in sorted(
                docs_by_leaf[path], key=lambda doc: doc[0][epoch]
            ):
                expected += [(doc_id, epoch, min(tokens, remaining))] * (
                    remaining > 0 and tokens > 0
                )
                remaining -= tokens
    mixed_df = queries.source_mixture(spark, sample_tables)
    assert collect_sorted_rows(
        mixed_df.select("doc_id", "epoch", "n_budgeted")
    ) == sorted(expected)


def test_seed_changes_sample_and_plan_has_no_hash_shuffle(spark, sample_tables):
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    mixed_dfs = [
        mix_sources(documents_df, replace(MIXTURE, seed=seed), budget=50_000)
        for seed in (1, 2)
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_dfs[0])
    assert collect_sorted_rows(mixed_dfs[0].select("doc_id")) != collect_sorted_rows(
        mixed_dfs[1].select("doc_id")
    )


def test_handles_duplicate_null_blank_and_oversized_rows(spark):
    rows = 3 * [(1, "a b c d", "en", "x")] + [(2, None, "en", "x"), (3, " ", "de", "x")]
    rows += [(None, "a " * 200_000, None, None)]
    mixed_df = mix_sources(create_corpus_df(spark, rows), MixtureConfig(), budget=36)
    actual = collect_sorted_rows(mixed_df.select("doc_id", "epoch", "n_budgeted"))
    assert Counter(actual) == {(1, 0, 4): 3, (1, 1, 2): 3, (None, 0, 18): 1}


def test_counts_tokens_with_custom_tokenizer(spark):
    token_counter = load_token_counter(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    rows = [(1, "Hello, world!", "en", "x"), (2, None, "en", "x")]
    mixed_df = mix_sources(
        create_corpus_df(spark, rows), MixtureConfig(), count_tokens=token_counter
    )
    assert collect_sorted_rows(mixed_df.select("doc_id", "n_tokens")) == [(1, 4)]


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureConfig(languages={"en": -1})
