"""Tests that operators return the same rows when shuffle output is lost during execution."""

from contextlib import contextmanager
from functools import partial
from threading import Event, Thread

import pytest
from pyspark.sql.functions import col, lit

from matchcast.llm.batches import checkpoint_stage
from matchcast.llm.exact_dedup import group_exact_duplicates
from matchcast.llm.mixing import MixtureConfig, mix_sources
from matchcast.llm.near_duplicates import group_near_duplicates
from matchcast.llm.passages import PartitionLayout
from matchcast.llm.rlz_dedup import remove_repeated_words
from matchcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    generate_overlapping_texts,
)
from tests.support import assert_same_rows

# Use a low per-partition copy limit to force salting of frequent anchors.
SALTED_LAYOUT = PartitionLayout(copies=4)

OPERATORS = {
    "repeated bytes": partial(remove_repeated_bytes, layout=SALTED_LAYOUT),
    "repeated words": partial(remove_repeated_words, layout=SALTED_LAYOUT),
    "near duplicates": group_near_duplicates,
    "exact duplicates": group_exact_duplicates,
    "mixing": partial(mix_sources, mixture=MixtureConfig(), budget=5000),
}


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by removing the first map output of each new shuffle once."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    statuses = tracker.shuffleStatuses()
    stop_event = Event()
    lost_shuffle_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keys().mkString(" ").split()))

    def remove_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_shuffle_ids:
                status = statuses.get(shuffle_id)
                outputs = status.get().mapStatuses() if status.isDefined() else []
                if len(outputs) and (first_output := outputs[0]):
                    status.get().removeMapOutput(0, first_output.location())
                    lost_shuffle_ids.add(shuffle_id)

    fault_injector = Thread(target=remove_map_outputs, args=[get_shuffle_ids()])
    fault_injector.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, name):
    texts = generate_overlapping_texts(3, 150)
    documents_df = create_documents_df(
        spark, enumerate(texts + [replace_words(text, 0) for text in texts[:60]])
    )
    corpus_df = checkpoint_stage(
        documents_df.withColumns({"lang": lit("en"), "source": col("doc_id") % 3})
    )
    expected = OPERATORS[name](corpus_df).toArrow()
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        actual = OPERATORS[name](corpus_df).toArrow()
    assert lost_shuffle_ids
    assert_same_rows(actual, expected)
