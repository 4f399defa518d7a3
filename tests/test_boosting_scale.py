"""Test that a boosting pass's working set and result size do not grow with the row count."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from matchcast.models import boosting, patterns
from matchcast.models.boosting import Trial, boost
from matchcast.models.examples import NO_FOLD, ExampleTable
from matchcast.models.specs import BOOSTED, Candidate


def make_trials(spark, num_rows, values, label, num_classes=None):
    df = spark.range(num_rows).selectExpr(
        f"id % {values} a", "id % 3 b", f"{label} y", "id % 5 f"
    )
    examples = ExampleTable.count(
        df, ["a", "b"], {"y": col("y")}, col("f"), num_classes
    )
    return [
        Trial(examples, "y", Candidate(BOOSTED, 1, 0.3, 2, 2), fold)
        for fold in (0, NO_FOLD)
    ]


def test_examples_in_same_bins_share_margins(spark, monkeypatch):
    original_checkpoint = boosting._MarginStore.checkpoint
    checkpoint_sizes = set()

    def checkpoint_spy(store, requests):
        original_checkpoint(store, requests)
        checkpoint_sizes.add(store._rows.agg(F.sum(length("margins"))).first()[0])

    monkeypatch.setattr(boosting._MarginStore, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    trials = make_trials(spark, 5_000, values=7, label="id % 101")
    boost(trials)
    assert checkpoint_sizes == {7 * 3 * len(trials) * np.dtype(float).itemsize}


def test_pass_result_size_does_not_grow_with_bins_or_tasks(spark, monkeypatch):
    original_summed = boosting._MarginStore.summed
    result_sizes = []

    def summed_spy(store, requests):
        results = original_summed(store, requests)
        result_sizes[-1] += len(pickle.dumps(results))
        return results

    monkeypatch.setattr(boosting._MarginStore, "summed", summed_spy)
    monkeypatch.setattr(boosting, "MIN_TASK_CELLS", 2_000)
    for num_rows, cardinality in ((100, 2), (5_000, 199)):
        result_sizes.append(0)
        boost(make_trials(spark, num_rows, cardinality, label="id % 11"))
    assert result_sizes[1] == result_sizes[0]


@pytest.mark.parametrize(
    ("label", "classes"), [("id % 13 / 3 - id % 7", None), ("id % 13 % 3", 3)]
)
def test_patterns_can_span_blocks(spark, monkeypatch, configure, label, classes):
    trials = make_trials(spark, 1_000, 7, label, classes)
    expected = boost(trials)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(patterns, "EXAMPLES_PER_BLOCK", 10)
    monkeypatch.setattr(boosting, "MIN_TASK_CELLS", 300)
    actual = boost(trials)
    np.testing.assert_equal(
        actual._cohorts[trials[0]].trees, expected._cohorts[trials[0]].trees
    )
    assert actual.errors(trials[0]) == pytest.approx(
        expected.errors(trials[0]), rel=1e-14
    )


def test_bin_examples_reads_features_and_labels_from_one_array():
    cuts = [np.array([0.5]), np.array([1.5, 2.5])]
    folds = np.array([NO_FOLD])
    layout = patterns.TableLayout(
        np.array([0, 2, 5]), 2, 1, np.full(2, 2.0**-20), np.zeros(2), folds
    )
    values = [[9.0, 9.0, 9.0, 9.0], [0.0, 3.0, 7.0, None], [1.0, 2.0, None, 4.0]]
    batch = pa.record_batch({"fold": [0, 1, 2], "weight": [1, 2, 3], "values": values})
    (binned,) = patterns.bin_examples(0, cuts, layout, [batch[1:]])
    pattern_bytes, label_bytes = (
        b"".join(binned[name].to_pylist()) for name in ("pattern", "labels")
    )
    assert np.frombuffer(pattern_bytes, layout.pattern_type)["bins"].tolist() == [
        [0, 4],
        [1, 3],
    ]
    np.testing.assert_equal(np.frombuffer(label_bytes), [7, np.nan, np.nan, 4])


def test_pass_reads_cached_blocks_without_running_sql_queries(spark, monkeypatch):
    original_summed = boosting._MarginStore.summed
    query_counts = set()
    cached_fractions = set()
    jvm_sc = spark.sparkContext._jsc.sc()
    shared_state = spark._jsparkSession.sharedState()

    def get_last_execution_id():
        jvm_sc.listenerBus().waitUntilEmpty()
        return shared_state.statusStore().executionsList().last().executionId()

    def summed_spy(store, requests):
        previous_id = get_last_execution_id()
        results = original_summed(store, requests)
        query_counts.add(get_last_execution_id() - previous_id)
        cached_partitions = {
            rdd.id(): rdd.numCachedPartitions() for rdd in jvm_sc.getRDDStorageInfo()
        }
        cached_fractions.add(cached_partitions[store._blocks.id()] / store._partitions)
        return results

    monkeypatch.setattr(boosting._MarginStore, "summed", summed_spy)
    monkeypatch.setattr(boosting, "MIN_TASK_CELLS", 300)
    boost(make_trials(spark, 1_000, values=7, label="id % 11"))
    assert (query_counts, cached_fractions) == ({0}, {1})


def test_lost_blocks_are_recovered_from_shared_storage(spark, monkeypatch):
    trials = make_trials(spark, 1_000, values=7, label="id % 11")
    original_summed = boosting._MarginStore.summed
    expected = boost(trials)

    def evict_blocks_and_sum(store, requests):
        store._blocks.unpersist(blocking=True).cleanShuffleDependencies(blocking=True)
        return original_summed(store, requests)

    monkeypatch.setattr(boosting._MarginStore, "summed", evict_blocks_and_sum)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(boosting, "MIN_TASK_CELLS", 300)
    actual = boost(trials)
    np.testing.assert_equal(
        actual._cohorts[trials[0]].trees, expected._cohorts[trials[0]].trees
    )


def test_fractional_labels_do_not_increase_margin_storage(spark, monkeypatch):
    original_checkpoint = boosting._MarginStore.checkpoint
    checkpoint_sizes = set()

    def checkpoint_spy(store, requests):
        original_checkpoint(store, requests)
        checkpoint_sizes.add(store._rows.agg(F.sum(length("margins"))).first()[0])

    monkeypatch.setattr(boosting._MarginStore, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "MIN_TASK_CELLS", 2_000)
    trials = make_trials(spark, 5_000, values=7, label="id % 101 / 101")
    boost(trials)
    assert checkpoint_sizes == {7 * 3 * len(trials) * np.dtype(float).itemsize}


@pytest.mark.parametrize("is_lost", [False, True])
def test_large_pass_keeps_tree_backlog_bounded(spark, monkeypatch, is_lost):
    candidate = Candidate(BOOSTED, 1, 0.3, 2, 21)
    jsc = spark.sparkContext._jsc
    trials = [
        trial._replace(candidate=candidate)
        for trial in make_trials(spark, 1_000, 7, "id % 11")
    ]
    expected = boost(trials)
    original_summed = boosting._MarginStore.summed
    backlog_sizes = set()
    cached_rdd_counts = set()
    existing_rdd_ids = set(jsc.getPersistentRDDs())

    def summed_spy(store, requests):
        if is_lost:
            store._blocks.unpersist(blocking=True).cleanShuffleDependencies(
                blocking=True
            )
        results = original_summed(store, requests)
        backlog_sizes.update(len(request.recent) for request in requests)
        cached_rdd_counts.add(len(set(jsc.getPersistentRDDs()) - existing_rdd_ids))
        return results

    monkeypatch.setattr(boosting._MarginStore, "summed", summed_spy)
    monkeypatch.setattr(boosting, "MIN_RENEWED_CELLS", 1)
    actual = boost(trials)
    assert (backlog_sizes, cached_rdd_counts) == ({0, 1, 2, 3}, {0 if is_lost else 1})
    assert set(jsc.getPersistentRDDs()) <= existing_rdd_ids
    np.testing.assert_equal(
        actual._cohorts[trials[0]].trees, expected._cohorts[trials[0]].trees
    )
    assert actual.curve(trials[0]) == expected.curve(trials[0])
