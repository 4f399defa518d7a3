"""Tests for the training queries with full hyperparameter grids, evaluated on holdout rows."""

import math

import numpy as np
import pytest

from matchcast.models.specs import MODEL_SPECS, REGRESSOR_GRID, SHOT_FEATURES
from matchcast.queries import extraction_sql, feed_sql, landing_sql, streams, training
from matchcast.queries.preparation_sql import imputed_archive_sql
from tests.support import TINY_GRID, boosting_settings, collect_by_key, run_sql


@pytest.fixture(scope="module")
def whole_run(spark, sample_tables):
    return training.train_on_archives(spark, sample_tables, MODEL_SPECS.values())


@pytest.fixture
def shared_run(whole_run, monkeypatch):
    """Patch the archive queries to reuse the seven models already trained by ``whole_run``."""

    def get_cached_run(spark, folder, models):
        trained = {spec.name: whole_run.trained[spec.name] for spec in models}
        return whole_run._replace(trained=trained)

    monkeypatch.setattr(training, "train_on_archives", get_cached_run)


def validate_and_split_predictions(predictions, model_name, tables_dir):
    """Check that every archive row is present with its imputed target; return (train, holdout)."""
    spec = MODEL_SPECS[model_name]
    archive = run_sql(imputed_archive_sql(spec.granularity), tables_dir).to_pandas()
    rows = predictions.merge(archive, on="row_id", how="outer", validate="one_to_one")
    assert (rows.actual == rows[spec.target]).all() and np.isfinite(
        rows.predicted
    ).all()
    assert (
        rows.groupby([*spec.features, "competition_type"]).predicted.nunique() == 1
    ).all()
    assert (rows.split == "holdout").sum() == math.ceil(len(rows) / 10)
    return rows[rows.split == "train"], rows[rows.split == "holdout"]


def relative_absolute_error(train, holdout):
    mae = (holdout.actual - holdout.predicted).abs().mean()
    return mae / (holdout.actual - train.actual.mean()).abs().mean()


@pytest.mark.parametrize(
    ("model", "query", "limit"),
    [
        ("total_goals", training.train_total_goals, 0.94),
        ("goals_distribution", training.train_goals_distribution, 0.94),
        ("corners", training.train_corners, 0.88),
    ],
)
def test_regressors_beat_mean_baseline(
    spark, sample_tables, shared_run, model, query, limit
):
    splits = validate_and_split_predictions(
        query(spark, sample_tables).toPandas(), model, sample_tables
    )
    assert relative_absolute_error(*splits) <= limit


def test_card_models_are_unbiased(spark, sample_tables, shared_run):
    predictions = training.train_cards(spark, sample_tables).toPandas()
    for model, limit in (("yellow_cards", 0.9), ("red_cards", 1.1)):
        model_predictions = predictions[predictions.model == model]
        train, holdout = validate_and_split_predictions(
            model_predictions, model, sample_tables
        )
        assert relative_absolute_error(train, holdout) <= limit
        assert train.predicted.mean() == pytest.approx(train.actual.mean(), rel=0.01)
        assert set(model_predictions.family) in ({"boosted"}, {"poisson"})


def test_classifier_beats_majority_class_baseline(spark, sample_tables, shared_run):
    predictions = training.train_match_outcome(spark, sample_tables).toPandas()
    probabilities = predictions.filter(like="probability").to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1) and (probabilities >= 0).all()
    assert (probabilities.argmax(axis=1) == predictions.predicted).all()
    train, holdout = validate_and_split_predictions(
        predictions, "match_outcome", sample_tables
    )
    baseline_accuracy = (holdout.actual == train.actual.mode()[0]).mean()
    assert (holdout.actual == holdout.predicted).mean() >= baseline_accuracy + 0.02


def test_player_model_explains_variance(spark, sample_tables, shared_run):
    predictions = training.train_player_sog(spark, sample_tables).toPandas()
    _, holdout = validate_and_split_predictions(
        predictions, "player_sog", sample_tables
    )
    mse = ((holdout.actual - holdout.predicted) ** 2).mean()
    assert 1 - mse / holdout.actual.var(ddof=0) >= 0.12


def test_failed_quality_gate_only_warns(spark, tiny_tables, caplog):
    with boosting_settings(TINY_GRID):
        assert training.train_player_sog(spark, tiny_tables).count() > 0
    assert "misses its quality gate" in caplog.text


def test_every_candidate_of_every_model_has_five_fold_scores(whole_run):
    for name, spec in MODEL_SPECS.items():
        run = whole_run.trained[name].run
        hyperparams = [
            (c["learning_rate"], c["depth"], c["trees"]) for c in run["candidates"]
        ]
        assert hyperparams == [
            (c.learning_rate, c.depth, c.trees) for c in spec.candidates
        ]
        assert {len(candidate["fold_scores"]) for candidate in run["candidates"]} == {5}
        means = [np.mean(candidate["fold_scores"]) for candidate in run["candidates"]]
        assert run["cv_mean"] == pytest.approx(
            min(means) if spec.metric == "mae" else max(means)
        )


def test_grid_search_covers_all_candidates_and_flags_best(spark, sample_tables):
    rows = sorted(training.grid_search_scores(spark, sample_tables).collect())
    assert [row[:4] for row in rows] == [
        (c.number, c.learning_rate, c.depth, c.trees) for c in REGRESSOR_GRID
    ]
    assert [row[1:4] for row in rows] == sorted(row[1:4] for row in rows)
    for row in rows:
        assert len(row.fold_mae) == 5 and row.mean_mae == pytest.approx(
            np.mean(row.fold_mae)
        )
    best = min(rows, key=lambda row: row.mean_mae)
    goals = run_sql(imputed_archive_sql("team_sog"), sample_tables)[
        "total_goals"
    ].to_numpy()
    assert [row for row in rows if row.is_best] == [best]
    assert best.mean_mae < 0.9 * np.abs(goals - goals.mean()).mean()


def test_learning_curves_record_best_and_sufficient_tree_counts(whole_run):
    for name, spec in MODEL_SPECS.items():
        run, sign = whole_run.trained[name].run, -1 if spec.metric == "mae" else 1
        curves = {(c["learning_rate"], c["depth"]): c for c in run["learning_curves"]}
        for candidate in (c for c in run["candidates"] if c["trees"]):
            curve = curves[candidate["learning_rate"], candidate["depth"]]
            assert sign * (curve["best_score"] - candidate["mean_score"]) >= -1e-9
            assert 10 <= curve["enough_trees"] <= curve["best_trees"] <= 200


def test_each_player_learning_curve_has_twenty_points_and_one_best(spark, tiny_tables):
    points = training.player_learning_curves(spark, tiny_tables).toPandas()
    curves = points.groupby(["learning_rate", "depth"])
    assert len(curves) == 4
    for _, curve in curves:
        assert sorted(curve.trees) == list(range(10, 201, 10))
        assert curve.mean_score[curve.is_best].tolist() == [curve.mean_score.max()]


def test_first_half_goals_have_highest_feature_importance(spark, sample_tables):
    ranked = (
        training.boosted_feature_importance(spark, sample_tables)
        .sort("feature_no")
        .toPandas()
    )
    assert (
        tuple(ranked.feature[:6]) == SHOT_FEATURES
        and ranked.feature[6:].is_monotonic_increasing
    )
    assert ranked.importance.sum() == pytest.approx(1) and ranked.in_top_ten.sum() == 10
    assert set(ranked[ranked.importance_rank <= 2].feature) == {
        "ht_goals_home",
        "ht_goals_away",
    }


def test_compared_learners_are_scored_on_same_folds(spark, tiny_tables):
    scores = collect_by_key(
        training.compare_player_learners(spark, tiny_tables), "learner"
    )
    assert set(scores) == {"boosted", "linear", "random_forest"}
    assert all(
        0.05 < row.mean_score < 0.6 and row.std_score > 0 for row in scores.values()
    )


def assert_models_beat_baseline_except_red_cards(summary):
    assert list(summary) == list(MODEL_SPECS)
    for name, row in summary.items():
        gain = (row.holdout_score - row.baseline_score) * (
            -1 if row.metric == "mae" else 1
        )
        assert gain > 0 or name == "red_cards"


def test_all_models_except_red_cards_beat_baseline(spark, sample_tables, shared_run):
    summary = collect_by_key(training.train_all_models(spark, sample_tables), "model")
    assert_models_beat_baseline_except_red_cards(summary)


def test_served_predictions_correlate_with_first_half_statistics(
    spark, sample_tables, shared_run
):
    responses = streams.serve_feed_markets(spark, sample_tables).toPandas()
    snapshots = run_sql(feed_sql.SNAPSHOT_FEATURES, sample_tables).to_pandas()
    periods = run_sql(feed_sql.SNAPSHOT_PERIOD_GATE, sample_tables).to_pandas()
    half_time_ids = periods.snapshot_id[periods.period == "HT"]
    snapshots = snapshots[
        snapshots.snapshot_id.isin(half_time_ids) & (snapshots.status == "ok")
    ]
    for market, model, prefix in (
        ("total_goals", "total_goals", "ht_goals"),
        ("corners", "corners", "ht_corners"),
        ("cards", "yellow_cards", "ht_yellow_cards"),
    ):
        spec = MODEL_SPECS[model]
        rows = responses[responses.market == market].merge(snapshots)
        archive = run_sql(
            imputed_archive_sql(spec.granularity), sample_tables
        ).to_pandas()
        assert (
            rows.expected.corr(rows[f"{prefix}_home"] + rows[f"{prefix}_away"]) >= 0.7
        )
        assert rows.expected.mean() == pytest.approx(
            archive[spec.target].mean(), rel=0.25
        )


def test_models_trained_on_large_event_dataset_beat_baseline(spark, data_dir):
    summary = collect_by_key(
        training.events_to_models(spark, str(data_dir / "sf0.1")), "model"
    )
    assert summary["corners"].train_rows >= 2000
    assert_models_beat_baseline_except_red_cards(summary)


def test_training_from_documents_uses_retained_and_extracted_rows(spark, sample_tables):
    summary = collect_by_key(
        training.documents_to_models(spark, sample_tables), "model"
    )
    contexts = run_sql(landing_sql.RESUMED_EXTRACTION, sample_tables).to_pandas()
    records = run_sql(landing_sql.FEATURE_RECORDS, sample_tables).to_pandas()
    for name, spec in MODEL_SPECS.items():
        written = contexts[contexts.action == "written"]
        is_overwritten = records.path.isin(
            "features/" + written.source_context + f"_{spec.granularity}.csv"
        )
        retained = ((records.granularity == spec.granularity) & ~is_overwritten).sum()
        extracted = (
            written.player_rows if name == "player_sog" else written.match_rows
        ).sum()
        holdout = math.ceil((retained + extracted) / 10)
        assert summary[name][1:5] == (
            retained,
            extracted,
            retained + extracted - holdout,
            holdout,
        )


def test_pipeline_runs_end_to_end_on_small_dataset(spark, tiny_tables):
    with boosting_settings(TINY_GRID):
        summary = collect_by_key(training.events_to_models(spark, tiny_tables), "model")
    match_rows = run_sql(extraction_sql.TEAM_SOG_FEATURES, tiny_tables).num_rows
    player_rows = run_sql(extraction_sql.PLAYER_SOG_FEATURES, tiny_tables).num_rows
    assert list(summary) == list(MODEL_SPECS)
    for name, row in summary.items():
        total = player_rows if name == "player_sog" else match_rows
        assert (row.train_rows + row.holdout_rows, row.holdout_rows) == (
            total,
            math.ceil(total / 10),
        )
        assert None not in row
