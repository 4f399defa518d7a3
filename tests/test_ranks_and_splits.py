"""Test exact ranks, medians, holdout splits and folds against sort-based Python references."""

import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit, when

from matchcast.operators.cleaning import compute_exact_medians
from matchcast.operators.frames import create_local_dataframe
from matchcast.operators.ranks import Distribution
from matchcast.operators.splitting import (
    assign_folds,
    allocate_holdout_counts,
    stratified_split,
)
from matchcast.queries import preparation
from tests.support import get_physical_plan, collect_sorted_rows

TENTH = Fraction(1, 10)
few_examples = settings(max_examples=12, deadline=None, database=None)


@few_examples
@given(
    st.lists(
        st.none() | st.floats() | st.sampled_from([0.0, -0.0, 1e-9, 1.0]), max_size=40
    )
)
def test_exact_median_of_arbitrary_doubles(spark, values):
    finite_values = [
        Fraction(value)
        for value in values
        if value is not None and math.isfinite(value)
    ]
    median = compute_exact_medians(
        create_local_dataframe(spark, zip(values), "x double")
    )["x"]
    assert median == (
        pytest.approx(float(statistics.median(finite_values)))
        if finite_values
        else None
    )


def test_small_integers_get_singleton_buckets_and_buckets_are_ordered(spark):
    def get_buckets(value_col):
        return Distribution(spark.range(-1200, 1201), lit(0), value_col).buckets[0]

    assert {(n, n, 1) for n in range(-127, 128)} <= set(get_buckets(col("id")))
    assert all(
        lower.high < upper.low for lower, upper in pairwise(get_buckets(col("id") / 8))
    )


def test_values_at_ranks_of_clustered_64_bit_integers(spark):
    rng = random.Random(1)
    values = [-(2**63), 2**63 - 1, *([2**62] * 500), *(2**62 + n for n in range(500))]
    values += [rng.getrandbits(64) - 2**63 for _ in range(500)]
    df = create_local_dataframe(
        spark, [(None, value) for value in values], "g string, value bigint"
    )
    ranks = [0, *range(7, len(values), 97), len(values) - 1]
    actual = Distribution(df, col("g"), col("value")).values_at({None: ranks})
    assert actual == {None: [sorted(values)[rank] for rank in ranks]}


@settings(database=None)
@given(st.dictionaries(st.text(max_size=2), st.integers(1, 10**13), max_size=6))
def test_holdout_counts_sum_to_total_and_are_proportional(stratum_sizes):
    holdout_counts = allocate_holdout_counts(stratum_sizes, TENTH)
    total_rows = sum(stratum_sizes.values())
    holdout_size = -(-total_rows // 10)
    assert sum(holdout_counts.values()) == holdout_size
    assert all(
        abs(holdout_counts[name] - Fraction(holdout_size * size, total_rows)) < 1
        for name, size in stratum_sizes.items()
    )


def test_remainder_ties_are_broken_by_stratum_name():
    assert allocate_holdout_counts({"b": 5, "a": 5}, TENTH) == {"a": 1, "b": 0}


@pytest.fixture
def strata(spark):
    stratum = (
        when(col("id") == 0, "rare").when(col("id") % 3 == 0, "cup").otherwise("league")
    )
    return spark.range(5003).select(
        col("id").alias("row_id"), stratum.alias("competition_type")
    )


def test_stratified_split_is_exact_and_independent_of_partitioning(strata):
    split_df = stratified_split(strata)
    holdout_df = split_df.filter("split = 'holdout'")
    stratum_sizes = dict(strata.groupBy("competition_type").count().collect())
    holdout_counts = Counter(allocate_holdout_counts(stratum_sizes, TENTH))
    assert (
        Counter(row.competition_type for row in holdout_df.collect()) == holdout_counts
    )
    assert holdout_df.agg(avg("row_id")).first()[0] == pytest.approx(2501, abs=250)
    assert collect_sorted_rows(
        stratified_split(strata.repartition(5))
    ) == collect_sorted_rows(split_df)
    assert collect_sorted_rows(stratified_split(strata, seed=1)) != collect_sorted_rows(
        split_df
    )


def test_split_and_fold_assignment_avoid_shuffle(strata):
    assert "Exchange" not in get_physical_plan(assign_folds(stratified_split(strata)))


@pytest.mark.parametrize(
    ("rows", "splits"), [(0, []), (1, ["holdout"]), (2, ["holdout", "train"])]
)
def test_split_handles_empty_and_tiny_tables(strata, rows, splits):
    split_df = assign_folds(stratified_split(strata.filter(col("row_id") < rows)))
    assert sorted(row.split for row in split_df.collect()) == splits


@few_examples
@given(
    st.dictionaries(
        st.integers(-(2**40), 2**40), st.sampled_from([0, 1, 2, None]), max_size=30
    )
)
def test_stratified_folds_match_round_robin_reference(spark, labels):
    sorted_ids = sorted(labels)
    classes = list(dict.fromkeys(labels[row_id] for row_id in sorted_ids))
    ids_in_class_order = sorted(
        sorted_ids, key=lambda row_id: classes.index(labels[row_id])
    )
    expected = {}
    for label in classes:
        positions = [
            position
            for position, row_id in enumerate(ids_in_class_order)
            if labels[row_id] == label
        ]
        expected.update(
            zip(
                (ids_in_class_order[p] for p in positions),
                sorted(p % 5 for p in positions),
            )
        )

    df = create_local_dataframe(spark, labels.items(), "row_id bigint, outcome bigint")
    folds_df = assign_folds(df, label=col("outcome"))
    assert dict(folds_df.select("row_id", "fold").collect()) == expected


def test_archive_splits_match_allocated_holdout_counts(spark, sample_tables):
    rows = preparation.stratified_holdout_split(spark, sample_tables).collect()
    assert len({(row.granularity, row.row_id) for row in rows}) == len(rows)
    for granularity in {row.granularity for row in rows}:
        archive_rows = [row for row in rows if row.granularity == granularity]
        holdout_counts = allocate_holdout_counts(
            Counter(row.competition_type for row in archive_rows), TENTH
        )
        assert Counter(
            r.competition_type for r in archive_rows if r.split == "holdout"
        ) == Counter(holdout_counts)
