"""End-to-end CLI tests, from feature files to served predictions."""

import json
import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, isnull, when

from matchcast.cli import main
from matchcast.models import specs
from matchcast.models.registry import ModelRegistry
from matchcast.plans import release
from matchcast.plans.training import predict_prepared_rows, train_models
from matchcast.queries import feed_sql, streams, streams_sql, training
from matchcast.sources.prepared import FeatureStore, PreparedSets
from matchcast.sources.tables import read_archives
from matchcast.streaming.predictions import (
    FeedMarkets,
    FeedPredictions,
    RequestResponses,
)
from tests.support import (
    TINY_GRID,
    assert_same_rows,
    boosting_settings,
    collect_by_key,
    run_sql,
)


@pytest.fixture(scope="module", autouse=True)
def few_trees():
    with boosting_settings(TINY_GRID):
        yield


def run(spark, command, folder, *names, **paths):
    """Run a CLI command, passing each of ``names`` as a path option under ``folder``."""
    paths = {**{name: folder / name for name in names}, **paths}
    return main(
        [*command.split(), *(f"--{name}={path}" for name, path in paths.items())], spark
    )


@pytest.fixture(scope="module")
def released(spark, tiny_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("released")
    assert run(spark, "extract", folder, "features", "reports", tables=tiny_tables) == 0
    assert run(spark, "prepare", folder, "features", "sets", "scalers") == 0
    assert run(spark, "build-store", folder, "sets", "scalers", "store") == 0
    assert run(spark, "train --no-tuning", folder, "sets", "scalers", "registry") == 0
    assert run(spark, "export", folder, "registry", "release") == 0
    return folder


@pytest.fixture
def work(released, tmp_path):
    """Return a copy of the ``released`` folder that a test can safely modify."""
    return shutil.copytree(
        released, tmp_path / "work", ignore=shutil.ignore_patterns("features")
    )


def test_run_records_selected_candidate_and_holdout_metrics(spark, released):
    registry = ModelRegistry(spark, str(released / "registry"))
    goals = registry.load("total_goals")
    outcome = registry.load("match_outcome").run
    assert goals.model.feature_names[:6] == specs.SHOT_FEATURES
    assert (goals.run["chosen"]["trees"], len(goals.run["chosen"]["fold_scores"])) == (
        2,
        5,
    )
    assert set(goals.run["holdout"]) == {"mae", "rmse", "r2"}
    assert (
        len(goals.run["residual_histogram"]) == 30
        and len(goals.run["top_features"]) <= 10
    )
    assert (
        len(outcome["confusion_matrix"]),
        len(outcome["classification_report"]),
    ) == (9, 5)
    assert registry.load("red_cards").run["is_rare"]
    assert not registry.load("yellow_cards").run["is_rare"]


def test_valid_release_is_staged(spark, work):
    assert run(spark, "validate", work, "release", "sets", "scalers", "registry") == 0
    registry = ModelRegistry(spark, str(work / "registry"))
    assert all(registry.is_staged(name, 1) for name in specs.MODEL_SPECS)


def test_only_corrupt_models_fail_validation_and_nothing_is_staged(spark, work):
    # Deliberately corrupt four of the exported models.
    model_dirs = {
        path.name.split("-")[0]: path for path in (work / "release").glob("*-v1-*")
    }
    (model_dirs["corners"] / "model.json").write_text("{")
    (model_dirs["red_cards"] / "model.json").unlink()
    for tree_file in model_dirs["match_outcome"].glob("ensemble-2/data/*.parquet"):
        tree_file.write_text("no trees")
    registry = ModelRegistry(spark, str(work / "registry"))
    goals_model = registry.load("total_goals").model
    shutil.rmtree(model_dirs["total_goals"])
    wrong_predictor = registry.load("goals_distribution").model.predictor
    replace(goals_model, predictor=wrong_predictor).save(
        spark, str(model_dirs["total_goals"])
    )

    sets = PreparedSets.inside(spark, str(work))
    results = collect_by_key(
        release.validate_release(str(work / "release"), sets, registry), "model"
    )
    failed = {name for name, row in results.items() if not row.passed}
    assert len(results) == 7 and failed == {
        "total_goals",
        "corners",
        "red_cards",
        "match_outcome",
    }
    assert results["total_goals"].max_difference > 0.5
    assert run(spark, "validate", work, "release", "sets", "scalers", "registry") == 1
    assert not any(registry.is_staged(name, 1) for name in specs.MODEL_SPECS)


def test_export_uses_latest_version_and_reports_untrained_models(
    spark, released, tmp_path
):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    corners = ModelRegistry(spark, str(released / "registry")).load("corners")
    for cv_mean in (1.0, 2.0):
        registry.save(corners.model, {**corners.run, "cv_mean": cv_mean})
    (tmp_path / "registry" / "corners" / "v3").mkdir()

    release.export_models(registry, f"{tmp_path}/release")
    manifest = collect_by_key(
        release.read_manifest(spark, f"{tmp_path}/release"), "model"
    )
    assert (len(manifest), manifest["corners"].cv_mean, manifest["corners"].error) == (
        7,
        2.0,
        None,
    )
    assert "no trained version" in manifest["red_cards"].error
    assert set(manifest["red_cards"][1:-1]) == {None}


def test_missing_inputs_return_nonzero_exit_code(spark, tmp_path, caplog):
    assert run(spark, "train", tmp_path, "sets", "scalers", "registry") == 1
    assert (
        run(spark, "validate", tmp_path, "release", "sets", "scalers", "registry") == 1
    )
    run(spark, "export", tmp_path, "registry", "release")
    assert (
        run(spark, "validate", tmp_path, "release", "sets", "scalers", "registry") == 1
    )
    for reason in ("no train set", "manifest.json does not exist", "lists no model"):
        assert reason in caplog.text


def test_training_ignores_holdout_rows_and_skips_missing_optional_target(
    spark, work, caplog
):
    original, altered = (
        PreparedSets.inside(spark, str(path)) for path in (work, work / "altered")
    )
    outliers = {
        name: when(col("split") == "train", col(name)).otherwise(99.0)
        for name in ("total_goals", "ht_goals_home")
    }
    altered.write(
        "team_sog",
        original.read("team_sog").withColumns(outliers).drop("goals_home_frac"),
    )
    altered.write_scaler("team_sog", original.read_scaler("team_sog"))

    registry = ModelRegistry(spark, str(work / "registry"))
    model_specs = [specs.TOTAL_GOALS.without_tuning(), specs.GOALS_DISTRIBUTION]
    (retrained,) = train_models(altered, registry, model_specs).values()
    assert retrained.version == 2 and "skipping goals_distribution" in caplog.text
    models = retrained.model, registry.load("total_goals", 1).model
    assert_same_rows(
        *(predict_prepared_rows(model, original.read("team_sog")) for model in models)
    )


def test_stored_features_are_scaled_exactly_once(spark, released):
    model = release.load_release(spark, str(released / "release")).models["total_goals"]
    prepared = PreparedSets.inside(spark, str(released)).read("team_sog")
    raw = (
        FeatureStore(spark, str(released / "store"))
        .read_raw()
        .where("granularity = 'team_sog'")
    )
    columns = ("match_id", "output_total_goals_0")
    assert_same_rows(
        model.transform(raw)[columns], predict_prepared_rows(model, prepared)[columns]
    )


def test_released_models_give_same_batch_and_streaming_predictions(
    spark, work, tiny_tables
):
    inputs = {"tables": tiny_tables, "deployed": work / "release"}
    assert run(spark, "score-feed", work, "output", **inputs) == 0
    assert run(spark, "score-requests", work, "output", "store", **inputs) == 0
    assert run(spark, "stream-feed", work, output=work / "feed", **inputs) == 0
    assert (
        run(spark, "stream-requests", work, "store", output=work / "requests", **inputs)
        == 0
    )
    streaming_jobs = {
        "feed_predictions": FeedPredictions(spark, str(work / "feed")),
        "responses": RequestResponses(spark, str(work / "requests")),
    }
    for name, job in streaming_jobs.items():
        batch_df = spark.read.parquet(str(work / "output" / name))
        assert not batch_df.dropna(
            subset=["draw_probability", "model_version"]
        ).isEmpty()
        assert_same_rows(job.read().drop("generated_at"), batch_df.drop("generated_at"))


def test_missing_model_disables_only_its_market(spark, work, tiny_tables, caplog):
    manifest = json.loads((work / "release" / "manifest.json").read_text())
    (model_dir,) = (
        entry["folder"] for entry in manifest["models"] if entry["model"] == "red_cards"
    )
    (work / "release" / model_dir / "model.json").unlink()
    inputs = {"tables": tiny_tables, "deployed": work / "release"}
    assert (
        run(
            spark, "serve-markets --markets cards total_goals", work, "output", **inputs
        )
        == 0
    )
    accepted = (
        FeedMarkets(spark, str(work / "output"))
        .read()
        .where("status RLIKE '^(ok|model_)'")
    )
    statuses = accepted.select(
        "market", "status", isnull("expected"), "model_version"
    ).distinct()
    assert set(statuses.collect()) == {
        ("cards", "model_unavailable", True, None),
        ("total_goals", "ok", False, "1.0.0"),
    }
    assert "red_cards is unavailable" in caplog.text


def test_new_release_returns_one_row_per_snapshot_and_market(spark, tiny_tables):
    responses = streams.serve_feed_markets(spark, tiny_tables).toPandas()
    snapshots = run_sql(feed_sql.SNAPSHOT_FEATURES, tiny_tables).to_pandas()
    assert responses.market.nunique() == 4
    for market, market_rows in responses.groupby("market"):
        joined = market_rows.merge(
            snapshots, on="snapshot_id", how="outer", validate="one_to_one"
        )
        is_ok = joined.status_y == "ok"
        assert (joined.status_x == joined.status_y).all()
        assert (
            joined.draw_probability.notna() == (is_ok & (market == "match_outcome"))
        ).all()
        assert (joined.expected.notna() == (is_ok & (market != "match_outcome"))).all()
        assert (
            joined.expected_red_cards.notna() == (is_ok & (market == "cards"))
        ).all()


def test_manifest_lists_features_in_order(spark, tiny_tables):
    manifest = collect_by_key(
        training.export_model_manifest(spark, tiny_tables), "model"
    )
    for name, spec in specs.MODEL_SPECS.items():
        row = manifest[name]
        num_numeric = len(spec.features)
        assert (row.version, row.metric, row.error) == ("1.0.0", spec.metric, None)
        assert row.feature_names == [
            *spec.features,
            *sorted(row.feature_names[num_numeric:]),
        ]
        assert row.n_features == len(row.feature_names) > num_numeric


def test_exported_models_match_originals_on_all_archive_rows(spark, tiny_tables):
    row_counts = {
        name: df.count() for name, df in read_archives(spark, tiny_tables).items()
    }
    results = collect_by_key(
        training.validate_exported_models(spark, tiny_tables), "model"
    )
    assert {name: row[1:] for name, row in results.items()} == {
        name: (row_counts[spec.granularity], 0.0, True, True)
        for name, spec in specs.MODEL_SPECS.items()
    }


def test_trained_and_deployed_models_serve_same_requests(spark, tiny_tables):
    responses = training.score_requests_with_release(spark, tiny_tables).toPandas()
    deployed = run_sql(streams_sql.ALL_RESPONSES, tiny_tables).to_pandas()
    joined = responses.merge(
        deployed, on="request_id", how="outer", validate="one_to_one"
    )
    assert (joined.status_x == joined.status_y).all()
    assert (joined.confidence_score_x.notna() == (joined.status_x == "ok")).all()
    stored = joined[joined.channel_x == "stored"]
    assert stored.home_win_probability_x.corr(stored.home_win_probability_y) > 0.7
