"""Test boosting and tuning against a recursive reference that tries every split on the raw rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import col, rand, when

from matchcast.models import boosting
from matchcast.models.binning import Bins
from matchcast.models.boosting import fit_boosted
from matchcast.models.examples import ExampleTable
from matchcast.models.specs import BOOSTED, TOTAL_GOALS, Candidate, build_boosting_grid
from matchcast.models.trained import TrainedModel
from matchcast.models.tuning import tune
from matchcast.operators.scaling import Scaler
from tests.support import count_jobs, get_physical_plan

FEATURES = ["a", "b", "c"]


def reference_leaf_values(x, node_mask, level_stats, l2_penalty):
    """Return leaf values for the masked rows, given gradients and Hessians for each tree level."""
    (gradient, hessian), *deeper_stats = level_stats

    def leaf_value(mask):
        return gradient[mask].sum() / (hessian[mask].sum() + l2_penalty)

    def node_score(mask):
        return gradient[mask].sum() * leaf_value(mask)

    best_gain, best_split = 1e-9, [node_mask]
    for feature in x.T:
        for threshold in np.unique(feature):
            split = [
                node_mask & (feature <= threshold),
                node_mask & (feature > threshold),
            ]
            if all(hessian[mask].sum() >= 1 for mask in split):
                gain = sum(map(node_score, split)) - node_score(node_mask)
                if gain > best_gain * (1 + 1e-9):
                    best_gain, best_split = gain, split
    return sum(
        (
            reference_leaf_values(x, mask, deeper_stats, l2_penalty)
            if deeper_stats
            else mask * leaf_value(mask)
        )
        for mask in best_split
    )


def softmax(margins):
    return np.exp(margins) / np.exp(margins).sum(axis=0)


def reference_boosting(x, y, candidate, train_mask, classes=None):
    """Fit on the rows selected by ``train_mask`` and return predictions for all rows."""
    targets = np.array(
        [y == k for k in range(classes)] if classes else [np.nan_to_num(y)], float
    )
    mean = targets[:, train_mask].mean(axis=1, keepdims=True)
    margins = np.tile(np.log(mean) if classes else mean, len(y))
    history = []
    for tree_index in range(candidate.trees):
        predictions = softmax(margins) if classes else margins
        hessians = (
            2 * predictions * (1 - predictions) if classes else np.ones_like(margins)
        )
        history.append(np.stack([targets - predictions, hessians], axis=1) * train_mask)
        lags = (
            range(candidate.depth)[::-1] if candidate.overlap else [0] * candidate.depth
        )
        for k in range(len(margins)):
            level_stats = [history[max(tree_index - lag, 0)][k] for lag in lags]
            leaf_values = reference_leaf_values(
                x, np.ones(len(y), bool), level_stats, 1 if classes else 0
            )
            margins[k] += candidate.learning_rate * leaf_values
    return (softmax(margins) if classes else margins).T


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = rng.integers([9, 4, 2], size=(600, 3)).astype(float)
    y = np.round(np.sin(x[:, 0]) + x[:, 1] * x[:, 2] + rng.normal(size=600), 1)
    return x, y, np.arange(600) % 3


def create_features_df(spark, x, **columns):
    return spark.createDataFrame(pa.table({**dict(zip(FEATURES, x.T)), **columns}))


def make_example_table(spark, x, fold, classes=None, **labels):
    df = create_features_df(spark, x, fold=fold, **labels)
    targets = {name: col(name) for name in labels}
    return ExampleTable.count(df, FEATURES, targets, col("fold").cast("int"), classes)


def make_model_spec(name, metric, grid):
    return replace(TOTAL_GOALS, name=name, metric=metric, candidates=grid)


def outputs(spark, model, x):
    output_cols = [f"output_{index}" for index in range(model.outputs)]
    scored_df = model.predict(
        create_features_df(spark, x), list(map(col, FEATURES)), output_cols
    )
    return scored_df.toPandas()[output_cols].to_numpy()


@pytest.mark.parametrize("overlap", [True, False])
def test_grid_search_matches_reference_cross_validation(
    spark, rows, monkeypatch, overlap
):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    x, y, fold = rows
    labels = {
        "mae": y,
        "r2": np.where(np.arange(600) % 7 == 0, np.nan, x[:, 0] - y),
        "accuracy": np.digitize(y, [-0.5, 0.8]).astype(float),
    }
    regression_table = make_example_table(
        spark, x, fold, mae=labels["mae"], r2=labels["r2"]
    )
    tables = [
        regression_table,
        regression_table,
        make_example_table(spark, x, fold, 3, accuracy=labels["accuracy"]),
    ]
    grid = build_boosting_grid([0.2, 0.4], [2, 3], [3, 7])
    specs = [
        make_model_spec(metric, metric, grid).with_growth(overlap=overlap)
        for metric in labels
    ]
    searches = tune(dict(zip(specs, tables)))

    for (metric, label), table in zip(labels.items(), tables):
        search = searches[metric]
        has_label = ~np.isnan(label)
        for result in search.results:
            scores = []
            for k in range(3):
                train_mask = has_label & (fold != k)
                val_mask = has_label & (fold == k)
                predictions = reference_boosting(
                    x, label, result.candidate, train_mask, table.classes
                )[val_mask]
                errors = label[val_mask] - (
                    predictions.argmax(axis=1) if table.classes else predictions[:, 0]
                )
                r2 = 1 - (errors**2).mean() / label[val_mask].var()
                metrics = {
                    "mae": np.abs(errors).mean(),
                    "r2": r2,
                    "accuracy": (errors == 0).mean(),
                }
                scores.append(metrics[metric])
            assert result.fold_scores == pytest.approx(scores)
            assert result.std_score == pytest.approx(np.std(result.fold_scores))
        select_best = min if metric == "mae" else max
        assert search.winner is select_best(
            search.results, key=lambda result: round(result.mean_score, 9)
        )
        expected = reference_boosting(
            x, label, search.winner.candidate, has_label, table.classes
        )
        assert outputs(spark, search.refit(), x) == pytest.approx(expected, abs=1e-6)


def test_learning_curves_match_reference_at_each_tree_count(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CURVE_POINT", 2)
    x, y, fold = rows
    spec = make_model_spec("y", "mae", build_boosting_grid([0.3, 0.6], [2], [3, 7]))
    points = (
        tune({spec: make_example_table(spark, x, fold, y=y)})["y"].curves().collect()
    )
    assert sorted(point.trees for point in points) == sorted(2 * [2, 3, 4, 6, 7])
    for point in points:
        candidate = Candidate(BOOSTED, 1, point.learning_rate, point.depth, point.trees)
        fold_predictions = (
            reference_boosting(x, y, candidate, fold != k)[:, 0] for k in range(3)
        )
        scores = [
            np.abs(y - predictions)[fold == k].mean()
            for k, predictions in enumerate(fold_predictions)
        ]
        assert point.mean_score == pytest.approx(np.mean(scores))


def test_job_count_does_not_grow_with_candidates_folds_or_targets(spark, rows):
    x, y, _ = rows

    def count_tuning_jobs(num_folds, grid, **labels):
        table = make_example_table(spark, x, np.arange(600) % num_folds, **labels)
        assert all(
            len(examples.folds) == num_folds for examples in table.by_target.values()
        )
        return count_jobs(
            spark,
            lambda: tune(
                {make_model_spec(name, "mae", grid): table for name in labels}
            ),
        )

    baseline_jobs = count_tuning_jobs(2, build_boosting_grid([0.3], [3], [6]), y=y)
    large_search_jobs = count_tuning_jobs(
        6, build_boosting_grid([0.1, 0.2, 0.3], [1, 2, 3], [2, 4, 6]), y=y, z=-y
    )
    more_trees_jobs = count_tuning_jobs(2, build_boosting_grid([0.3], [3], [10]), y=y)
    assert (large_search_jobs, more_trees_jobs) == (baseline_jobs, baseline_jobs + 4)


def test_fit_is_unaffected_by_partitioning_and_cache_eviction(
    spark, rows, monkeypatch, configure
):
    x, y, fold = rows
    table, (candidate,) = make_example_table(spark, x, fold, y=y), build_boosting_grid(
        [0.3], [4], [4]
    )
    expected = outputs(spark, fit_boosted(table, candidate)["y"], x)

    original_summed = boosting._MarginStore.summed
    partition_counts = set()

    def clear_cache_and_sum(store, requests):
        spark.catalog.clearCache()
        partition_counts.add(store._partitions)
        return original_summed(store, requests)

    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    monkeypatch.setattr(boosting._MarginStore, "summed", clear_cache_and_sum)
    for name, value in {
        "MIN_TASK_CELLS": 70,
        "MAX_TASK_CELLS": 70,
        "FAN_IN": 3,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    np.testing.assert_array_equal(
        outputs(spark, fit_boosted(table, candidate)["y"], x), expected
    )
    assert min(partition_counts) > 3


def test_only_predictive_feature_has_importance(spark, rows):
    x, _, fold = rows
    table = make_example_table(
        spark, x, fold, useful=x[:, 1] > 0, flat=np.full(600, 0.1)
    )
    models = fit_boosted(table, *build_boosting_grid([0.5], [2], [5]))
    assert models["useful"].importances().tolist() == [0, 1, 0]
    assert models["flat"].importances().tolist() == [0, 0, 0]
    assert outputs(spark, models["flat"], x) == pytest.approx(0.1)


def test_bins_separate_adjacent_values_or_split_by_quantile(spark):
    adjacent_floats = np.array(
        [1.0, np.nextafter(1, 2), np.nextafter(np.nextafter(1, 2), 2), 1.0] * 25
    )
    x = np.column_stack([np.arange(100.0) ** 3, adjacent_floats, np.zeros(100)])
    quantile_cuts, adjacent_cuts, constant_cuts = Bins.fit(
        create_features_df(spark, x), FEATURES, max_bins=4
    ).cuts
    assert np.bincount(quantile_cuts.searchsorted(x[:, 0])).tolist() == [25] * 4
    assert (
        adjacent_cuts.searchsorted(adjacent_floats[:4]).tolist() == [0, 1, 2, 0]
        and len(constant_cuts) == 0
    )


def test_multiple_high_cardinality_features_are_binned_evenly(spark):
    feature_cols = [f"x{index}" for index in range(8)]
    df = spark.range(200_000).select(
        *(rand(seed).alias(name) for seed, name in enumerate(feature_cols))
    )
    for cuts in Bins.fit(df, feature_cols, max_bins=256).cuts:
        assert cuts == pytest.approx(np.arange(1, 256) / 256, abs=0.005)


def test_small_scale_feature_with_outlier_uses_requested_bin_count(spark):
    feature = np.append(np.linspace(0, 1e-6, 3000), 1e9)
    x = np.column_stack([feature, np.zeros(3001), np.full(3001, np.nan)])
    y = np.minimum(feature, 1e-6) * 1e6
    table = make_example_table(spark, x, np.zeros(3001), y=y)
    coarse_predictions, fine_predictions = (
        outputs(
            spark,
            fit_boosted(table, Candidate(BOOSTED, 1, 0.5, 5, 12, max_bins))["y"],
            x,
        )[:, 0]
        for max_bins in (4, 256)
    )
    assert len(set(coarse_predictions)) == 4 and fine_predictions == pytest.approx(
        y, abs=0.02
    )


def test_single_row_produces_constant_model(spark):
    spec = make_model_spec("y", "accuracy", build_boosting_grid([0.1], [2], [1, 2]))
    search = tune(
        {spec: make_example_table(spark, np.ones((1, 3)), [0], classes=3, y=[2])}
    )["y"]
    assert (search.winner.candidate.number, search.winner.mean_score) == (1, None)
    assert outputs(spark, search.refit(), np.zeros((1, 3))).argmax() == 2


def test_target_without_labels_raises(spark):
    table = make_example_table(
        spark, np.ones((2, 3)), [0, 1], y=[1.0, 2.0], z=[np.nan, np.inf]
    )
    with pytest.raises(ValueError, match="z has no labelled"):
        tune({make_model_spec("z", "mae", build_boosting_grid([0.1], [2], [1])): table})


def test_reloaded_model_scores_in_jvm_with_scaling_and_masking(spark, rows, tmp_path):
    x, y, fold = rows
    model = fit_boosted(
        make_example_table(spark, x, fold, y=y), *build_boosting_grid([0.3], [3], [5])
    )["y"]
    TrainedModel("m", tuple(FEATURES), model, Scaler({"a": (10.0, 2.0)})).save(
        spark, str(tmp_path)
    )
    reloaded = TrainedModel.load(spark, str(tmp_path))
    unscaled_df = create_features_df(
        spark, x * [2, 1, 1] + [10, 0, 0], fold=fold
    ).coalesce(1)
    scored_df = reloaded.transform(
        unscaled_df, where=when(col("fold") > 0, col("fold") == 1)
    )
    expected = np.where(fold == 1, outputs(spark, model, x)[:, 0], np.nan)
    np.testing.assert_array_equal(scored_df.toPandas().output_m_0, expected)
    assert (
        "Python" not in get_physical_plan(scored_df)
        and reloaded.predictor.gains == model.gains
    )
    assert GBTRegressionModel.load(f"{tmp_path}/ensemble-0").getNumTrees == 5
