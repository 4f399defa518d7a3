"""Test learning curves and their summaries against hand-computed values."""

import pytest

from matchcast.operators.curves import summarize_curves, learning_curves
from matchcast.operators.frames import create_local_dataframe

SCHEMA = (
    "model string, metric string, learning_rate double, depth int, trees int, fold int, "
    "score double"
)


def fold_scores(spark, metric, scores_by_tree_count):
    rows = [
        ("m", metric, 0.1, 3, num_trees, fold, score)
        for num_trees, scores in scores_by_tree_count.items()
        for fold, score in enumerate(scores)
    ]
    return create_local_dataframe(spark, rows, SCHEMA).coalesce(1)


@pytest.mark.parametrize(
    ("metric", "by_trees", "verdict"),
    [
        # Scores vary widely between folds, but compared with the best count (30), 10 trees are
        # worse on every fold while 20 trees are better on one.
        (
            "mae",
            {10: [1.5, 9.5], 20: [0.5, 9.75], 30: [1, 9], 40: [2, 9]},
            (30, 5, 20, False),
        ),
        ("r2", {10: [0.25, 0.5], 20: [0.5, 0.75]}, (20, 0.625, 20, True)),
        ("accuracy", {10: [0.25], 20: [0.5], 30: [0.5]}, (20, 0.5, 20, False)),
    ],
)
def test_summary_reports_best_and_minimum_sufficient_tree_counts(
    spark, metric, by_trees, verdict
):
    curves_df = learning_curves(fold_scores(spark, metric, by_trees))
    assert [row[4:] for row in summarize_curves(curves_df).collect()] == [verdict]


def test_empty_scores_produce_empty_summary(spark):
    assert (
        summarize_curves(learning_curves(fold_scores(spark, "mae", {}))).collect() == []
    )
