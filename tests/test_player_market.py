"""Tests for the player market against reference SQL, hand-computed counts and holdout results."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from matchcast.cli import main
from matchcast.models.registry import ModelRegistry
from matchcast.operators import evaluation, players
from matchcast.operators.frames import create_local_dataframe
from matchcast.plans import player_market
from matchcast.queries import training, training_sql
from matchcast.schemas import KEY_PASS_SCHEMA
from tests.samples import make_event, match, create_match_data
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)

PREDICTION_COLUMNS = [
    "score_probability",
    "assist_probability",
    "expected_fantasy_score",
]


def reference_auc(scores, labels):
    pairwise_diffs = np.subtract.outer(
        np.array(scores[labels]), np.array(scores[~labels])
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def run_market_pipeline(spark, output_dir, events, matches, key_passes=()):
    inputs = (
        *create_match_data(spark, events, matches),
        create_local_dataframe(spark, key_passes, KEY_PASS_SCHEMA),
    )
    registry = ModelRegistry(spark, f"{output_dir}/models")
    return player_market.run_player_market(*inputs, registry, str(output_dir))


@pytest.fixture(scope="module")
def work(spark, sample_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("players")
    path_args = (
        f"--tables {sample_tables} --registry {output_dir}/models --output {output_dir}"
    )
    assert main(f"player-market {path_args} --version 2.1.0".split(), spark) == 0
    return output_dir


def test_actuals_match_reference_sql(spark, sample_tables):
    market_df = training.player_performance_market(spark, sample_tables)
    assert (
        market_df.columns[2] == "split" and market_df.columns[-3:] == PREDICTION_COLUMNS
    )
    expected = run_sql(training_sql.PLAYER_PERFORMANCES, sample_tables)
    assert_same_rows(market_df.drop("split", *PREDICTION_COLUMNS), expected)


def test_holds_out_ten_percent_grouped_by_match(spark, work):
    predictions_pdf = spark.read.parquet(f"{work}/player_predictions").toPandas()
    splits_pdf = predictions_pdf[["match_id", "split"]].drop_duplicates()
    assert splits_pdf.match_id.is_unique
    assert (splits_pdf.split == "holdout").sum() == math.ceil(len(splits_pdf) / 10)
    assert (
        set(predictions_pdf.model_version) == {"2.1.0"}
        and predictions_pdf.generated_at.nunique() == 1
    )


def test_predictions_are_calibrated_and_rank_holdout_players(spark, work):
    predictions_pdf = spark.read.parquet(f"{work}/player_predictions").toPandas()
    metrics = collect_by_key(
        spark.read.parquet(f"{work}/player_errors"), "prediction", "split"
    )
    holdout_pdf = predictions_pdf[predictions_pdf.split == "holdout"]
    actuals = [
        holdout_pdf.goals > 0,
        holdout_pdf.assists > 0,
        holdout_pdf.fantasy_score,
    ]
    for name, actual, threshold in zip(PREDICTION_COLUMNS, actuals, [0, 0, 2]):
        train = metrics[name, "train"]
        holdout = metrics[name, "holdout"]
        assert train.mean_predicted == pytest.approx(train.mean_actual, rel=0.05)
        assert holdout.rmse == pytest.approx(
            ((holdout_pdf[name] - actual) ** 2).mean() ** 0.5
        )
        assert holdout.roc_auc == pytest.approx(
            reference_auc(holdout_pdf[name], actual > threshold)
        )
        assert holdout.roc_auc > 0.65


def test_saved_models_price_new_first_half_data(spark, work):
    registry = ModelRegistry(spark, f"{work}/models")
    saved_model = registry.load("player_later_sog")
    assert saved_model.model.feature_names[:2] == ("log_ht_goals", "log_ht_assists")
    assert [row["prediction"] for row in saved_model.run["holdout"]] == sorted(
        PREDICTION_COLUMNS
    )
    schema = ", ".join(
        f"{name} long"
        for name in (*players.FIRST_HALF_INVOLVEMENT, *players.FORM_COLUMNS)
    )
    feature_rows = [
        (0, 0, 0, 0, 3, 1, 0, 9, 0, 0, 0),
        (0, 1, 2, 3, 3, 1, 1, 9, 5, 2, 12),
    ]
    models = player_market.load_player_models(registry).models
    prices_df = player_market.price_players(
        create_local_dataframe(spark, feature_rows, schema), models
    )
    defender, striker = prices_df.collect()
    assert 0 < defender.score_probability < striker.score_probability < 1
    assert defender.assist_probability < striker.assist_probability == 1


def test_prices_open_match_from_first_half_and_finished_matches(spark, work, tmp_path):
    finished_matches = [
        (n, 1, 1, date(2022, 1, n), "A", "B", 1, 0) for n in range(1, 9)
    ]
    matches = [
        *finished_matches,
        match(9, score=(None, None)),
        match(10, 7, score=(None, None)),
    ]
    events = [
        make_event(n, 1, "Pass", "A", n, match_id=m)
        for n in (1, 2, 3)
        for m in range(1, 11)
    ]
    events += [
        make_event(4, 2, "Shot", "A", 3, match_id=m, shot="Goal") for m in range(1, 9)
    ]
    events += [make_event(4, 2, "Shot", "A", 2, match_id=9, shot="Goal")]
    inputs = (
        *create_match_data(spark, events, matches),
        create_local_dataframe(spark, [], KEY_PASS_SCHEMA),
    )
    registry = ModelRegistry(spark, f"{work}/models")
    prices_df = player_market.price_open_matches(*inputs, registry, str(tmp_path))
    assert collect_sorted_rows(prices_df["match_id", "model_version"]) == 3 * [
        (9, "2.1.0")
    ]
    non_scorer, late_scorer, in_form = (
        row[1:]
        for row in collect_sorted_rows(prices_df["player_id", *PREDICTION_COLUMNS])
    )
    assert non_scorer == late_scorer and non_scorer[0] < in_form[0] < 1


def test_query_prices_all_players_in_open_matches(spark, sample_tables):
    prices_df = training.open_match_player_prices(spark, sample_tables).dropna()
    expected = run_sql(training_sql.PLAYERS_OF_OPEN_MATCHES, sample_tables)
    assert expected.num_rows > 0
    assert_same_rows(prices_df["match_id", "player_id"], expected)


def test_loading_raises_for_missing_models_or_mismatched_runs(spark, work, tmp_path):
    trained_registry = ModelRegistry(spark, f"{work}/models")
    mixed_registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="player_later_goals"):
        player_market.load_player_models(mixed_registry)
    for name in player_market.MODEL_NAMES.values():
        mixed_registry.save(trained_registry.load(name).model, {"run_id": name})
    with pytest.raises(ValueError, match="different runs"):
        player_market.load_player_models(mixed_registry)


def test_pricing_command_does_not_retrain(spark, sample_tables, work, tmp_path):
    mtimes_before = get_file_mtimes(work)
    path_args = f"--tables {sample_tables} --registry {work}/models --output {tmp_path}"
    assert (
        main(f"price-players {path_args}".split(), spark) == 0
        and get_file_mtimes(work) == mtimes_before
    )
    assert not spark.read.parquet(f"{tmp_path}/open_player_prices").dropna().isEmpty()


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_assist_requires_key_pass_linked_to_same_team_goal(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    events = [
        *2
        * [
            make_event(1, 1, "Pass", "A", 1),
            make_event(7, 1, "Shot", "A", 9, shot="Goal"),
        ],
        make_event(2, 1, "Pass", "A", 2),
        make_event(3, 1, "Pass", "B", 3),
        make_event(4, 1, "Carry", "A", 4),
        make_event(5, 1, "Pass", None, 5),
        make_event(6, 1, "Pass", "A", 6),
        make_event(8, None, "Shot", "A", None, shot="Goal"),
        make_event(9, 5, "Shot", None, 9, shot="Goal"),
        make_event(10, 2, "Shot", "A", 9, shot="Saved"),
    ]
    pass_shot_pairs = [
        (1, 7),
        (1, 7),
        (1, 8),
        (2, 8),
        (3, 7),
        (4, 7),
        (5, 9),
        (6, 10),
        (6, None),
        (99, 7),
    ]
    key_passes_df = create_local_dataframe(
        spark, [(1, *pair) for pair in pass_shot_pairs] + [(2, 6, 7)], KEY_PASS_SCHEMA
    )
    involvement_df = players.compute_player_involvement(
        *create_match_data(spark, events, [match(1)]), key_passes_df
    )
    counts = collect_sorted_rows(
        involvement_df["player_id", "ht_goals", "ft_goals", "ht_assists", "ft_assists"]
    )
    zero_count_rows = [(player_id, 0, 0, 0, 0) for player_id in (3, 4, 5, 6)]
    assert counts == [
        (1, 0, 0, 2, 2),
        (2, 0, 0, 0, 1),
        *zero_count_rows,
        (9, 2, 3, 0, 0),
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_form_aggregates_eligible_matches_from_earlier_dates(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    dates = [None, *(date(2020, 1, day) for day in range(1, 7))]
    rows = [(n, min(n % 5, 2), dates[n % 7], n % 3, n % 2, n % 11) for n in range(200)]
    schema = "match_id long, player_id long, match_date date, "
    df = create_local_dataframe(
        spark, rows, schema + "ft_goals long, ft_assists long, ft_sog long"
    )
    form_df = players.with_form(df, counted=col("match_id") % 4 > 0)
    for (match_id, player_id, day, *_), actual in zip(
        rows, collect_sorted_rows(form_df["match_id", *players.FORM_COLUMNS])
    ):
        prior_rows = [
            r
            for r in rows
            if r[0] % 4 and r[1] == player_id and day and r[2] and r[2] < day
        ]
        assert actual == (
            match_id,
            len(prior_rows),
            *(sum(r[i] for r in prior_rows) for i in (3, 4, 5)),
        )
    assert form_df.count() == len(rows)


def test_holdout_second_half_does_not_leak_into_predictions(spark, tmp_path):
    matches = [(n, 1, 1, date(2022, 1, n + 1), "A", "B", 1, 0) for n in range(21)]
    events = [
        make_event(i, 1, "Pass", "A", i % 3, match_id=n)
        for n in range(21)
        for i in range(n + 3)
    ]

    def make_second_half_goals(match_ids, event_index):
        return [
            make_event(event_index, 2, "Shot", "A", 1, match_id=n, shot="Goal")
            for n in match_ids
        ]

    events += make_second_half_goals(range(0, 21, 2), 50)
    key_passes = [(n, 0, shot_index) for n in range(21) for shot_index in (50, 51)]
    before_df = run_market_pipeline(
        spark, tmp_path / "before", events, matches, key_passes
    ).predictions
    holdout_ids = {
        row.match_id for row in before_df.where("split = 'holdout'").collect()
    }
    events += make_second_half_goals(holdout_ids, 51)
    after_df = run_market_pipeline(
        spark, tmp_path / "after", events[::-1], matches, key_passes
    ).predictions
    key_cols = ["match_id", "player_id", "split"]
    assert_same_rows(
        after_df[*key_cols, *PREDICTION_COLUMNS],
        before_df[*key_cols, *PREDICTION_COLUMNS],
    )
    assert (
        after_df[*key_cols, "goals"].subtract(before_df[*key_cols, "goals"]).count()
        == len(holdout_ids)
        == 3
    )


@pytest.mark.parametrize("matches", [0, 1])
def test_empty_training_set_predicts_no_additional_events(spark, tmp_path, matches):
    events = [make_event(1, 1, "Shot", "A", 9, shot="Goal")]
    market = run_market_pipeline(spark, tmp_path, events, matches * [match(1)])
    assert collect_sorted_rows(
        market.predictions["split", *PREDICTION_COLUMNS]
    ) == matches * [("holdout", 1, 0, 7.5)]
    assert [row.roc_auc for row in market.errors.collect()] == 3 * matches * [None]


def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=900).round(1) * rng.choice([1e-6, 1, 1e9], 900)
    labels = rng.random(900) < np.where(scores > 0, 0.6, 0.3)
    rows = [("a", *pair) for pair in zip(scores.tolist(), labels.tolist())]
    rows += [
        ("a", None, True),
        ("a", math.nan, False),
        ("a", 1.0, None),
        (None, 1.0, True),
    ]
    df = create_local_dataframe(
        spark, rows, "model string, predicted double, came_true boolean"
    )
    auc_by_model = dict(evaluation.roc_auc(df, ["model"]).collect())
    assert auc_by_model == {
        "a": pytest.approx(reference_auc(scores, labels)),
        None: None,
    }
