"""Test queries on small synthetic inputs against hand-computed results."""

import json
import math
from datetime import UTC, datetime

import pytest

from matchcast.operators.frames import create_local_dataframe
from matchcast.queries import evaluation, feed, landing, preparation, scoring
from matchcast.schemas import (
    FEATURE_COLUMNS,
    ID_COLUMNS,
    SNAPSHOT_SCHEMA,
    TERM_SCHEMA,
    TEXT_COLUMNS,
)
from matchcast.sources.tables import ARCHIVE_TABLES
from tests.samples import (
    SINGLE_MATCH_EVENTS,
    create_landing_data,
    create_logged_outputs_df,
    match,
    create_match_data,
    make_simple_model_terms,
)
from tests.support import collect_by_key, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def create_archives(spark, **rows_by_granularity):
    """Create the three archive DataFrames from row dicts, with omitted columns set to null."""

    def create_archive(granularity):
        column_names = [
            name for name in FEATURE_COLUMNS[granularity] if name != "match_date"
        ]
        column_types = dict.fromkeys(ID_COLUMNS, "bigint") | dict.fromkeys(
            TEXT_COLUMNS, "string"
        )
        ddl = ", ".join(
            f"{name} {column_types.get(name, 'double')}" for name in column_names
        )
        indexed_rows = enumerate(rows_by_granularity.get(granularity, []))
        return create_local_dataframe(
            spark,
            [(row_id, *map(row.get, column_names)) for row_id, row in indexed_rows],
            f"row_id bigint, {ddl}",
        )

    return {
        table: create_archive(granularity)
        for granularity, table in ARCHIVE_TABLES.items()
    }


def test_split_overlap_counts_distinct_examples(spark, run):
    stage_examples = [
        ("cv", 1),
        ("cv", 1),
        ("cv", 2),
        ("holdout", 2),
        ("holdout", 3),
        ("exported", 1),
    ]
    rows = [
        {"stage": stage, "example_id": example_id}
        for stage, example_id in stage_examples
    ]
    outputs_df = create_logged_outputs_df(
        spark, *rows, {"model": "red_cards", "example_id": 1}
    )
    assert collect_sorted_rows(
        run(evaluation.split_overlap, model_outputs=outputs_df)
    ) == [
        ("corners", 2, 2, 1, False),
        ("red_cards", 0, 1, 0, True),
    ]


def test_naive_baseline_is_mean_of_latest_labels(spark, run):
    cv_rows = [
        {"stage": "cv", "example_id": e, "actual": a}
        for e, a in [(1, 50.0), (1, 4.0), (2, 8.0)]
    ]
    holdout_rows = [
        {"actual": a, "predicted": p} for a, p in [(9.0, 8.0), (5.0, 7.0), (None, 1.0)]
    ]
    result_df = run(
        evaluation.naive_baselines,
        model_outputs=create_logged_outputs_df(spark, *cv_rows, *holdout_rows),
    )
    assert collect_sorted_rows(result_df) == [
        ("corners", "mae", 2, 2, 6.0, 2.0, 1.5, True)
    ]


def test_top_features_are_ranked_by_mean_absolute_weight_and_limited_to_ten(spark, run):
    terms = [
        ("a", 0, 0, "intercept", 9.0),
        ("a", 0, 1, "x", 1.0),
        ("a", 1, 1, "x", -3.0),
    ]
    terms += [("a", 0, 2, "y", 2.5), *(("b", 0, n, f"f{n}", 1.0) for n in range(1, 13))]
    terms_df = create_local_dataframe(
        spark, [(*term[:4], 0.0, 1.0, term[4]) for term in terms], TERM_SCHEMA
    )
    result_df = run(evaluation.top_model_features, model_terms=terms_df)
    assert collect_sorted_rows(
        result_df.select("model", "importance_rank", "feature", "importance")
    ) == [
        ("a", 1, "y", 2.5),
        ("a", 2, "x", 2.0),
        *(("b", n, f"f{n}", 1.0) for n in range(1, 11)),
    ]


def test_target_means_include_imputed_values(spark, run):
    red_cards = [("World Cup", 1), ("World Cup", None), (None, 0), (None, 0)]
    rows = [
        {"competition_type": competition_type, "total_red_cards": cards}
        for competition_type, cards in red_cards
    ]
    profile_df = run(
        preparation.target_profile, **create_archives(spark, team_outcome=rows)
    )
    assert collect_sorted_rows(
        profile_df.where("target = 'total_red_cards'").drop("target")
    ) == [
        ("all", "ALL", 4, 0.25, True),
        ("type", "Other", 2, 0.0, True),
        ("type", "World Cup", 2, 0.5, False),
    ]


def test_live_feature_skew_uses_latest_halftime_snapshot_per_fixture(spark, run):
    def make_snapshot(snapshot_id, fixture_id, period, home_goals):
        payload = {
            "success": 1,
            "results": {"period": period, "scores": {"home": home_goals}},
        }
        return (
            snapshot_id,
            fixture_id,
            None,
            datetime(2024, 5, snapshot_id, tzinfo=UTC),
            json.dumps(payload),
        )

    snapshots = [
        make_snapshot(1, "a", "HT", 9),
        make_snapshot(2, "a", "HT", 2),
        make_snapshot(3, "a", "1H", 9),
        make_snapshot(4, "b", "45", 4),
    ]
    result_df = run(
        feed.live_feature_skew,
        feed_snapshots=create_local_dataframe(spark, snapshots, SNAPSHOT_SCHEMA),
        **create_archives(
            spark, team_outcome=[{"ht_goals_home": goals} for goals in (0, 4, None)]
        ),
    )
    assert collect_by_key(result_df, "feature")["ht_goals_home"][1:] == (
        2,
        3.0,
        2,
        2.0,
        2.0,
        0.5,
    )


def test_clean_feature_keys_keeps_first_loaded_row_per_key(spark, run):
    files = {
        "features/b_team_sog.csv": "match_id,total_goals\n1,9\n2,n/a\n",
        "features/a_team_sog.csv": "total_goals,match_id\n7,\n3,1.0\n",
        "features/a_player_sog.csv": "match_id,player_id,total_sog\n1,,4\n1,5,2\n",
    }
    assert collect_sorted_rows(
        run(landing.clean_feature_keys, landed_files=create_landing_data(spark, files))
    ) == [
        ("player_sog", "features/a_player_sog.csv", 2, 1, 5, 1, 2.0),
        ("team_sog", "features/a_team_sog.csv", 2, 1, None, 2, 3.0),
        ("team_sog", "features/b_team_sog.csv", 2, 2, None, 1, None),
    ]


def test_halftime_goals_prediction_for_single_match(spark, run):
    table_names = "match_events", "season_matches", "competition_seasons"
    tables = dict(
        zip(table_names, create_match_data(spark, SINGLE_MATCH_EVENTS, [match(1)]))
    )
    terms_df = create_local_dataframe(spark, make_simple_model_terms(), TERM_SCHEMA)
    (row,) = run(
        scoring.halftime_goals_from_events, model_terms=terms_df, **tables
    ).collect()
    # One first-half goal equals the feature mean, leaving the intercept (2.7) and World Cup term (1).
    assert (row.expected_goals, row.most_likely_range, row.total_goals) == (
        3.7,
        "4+",
        3,
    )
    assert row.over_25_probability == round(
        1 - math.exp(-3.7) * (1 + 3.7 + 3.7**2 / 2), 4
    )


def test_archived_rows_are_imputed_before_scoring(spark, run):
    halftime_goals = [(0, "World Cup"), (3, None), (None, None)]
    tables = create_archives(
        spark,
        team_sog=[
            {"ht_goals_home": goals, "competition_type": competition_type}
            for goals, competition_type in halftime_goals
        ],
        team_outcome=[{"ht_goals_diff": math.log(2), "ht_corners_home": 2}],
    )
    terms_df = create_local_dataframe(spark, make_simple_model_terms(), TERM_SCHEMA)
    scores_pdf = run(
        scoring.score_archived_rows, model_terms=terms_df, **tables
    ).toPandas()
    sorted_pdf = scores_pdf.sort_values(["row_id", "class_index"])
    predictions = sorted_pdf.groupby("model").prediction.agg(list)
    assert predictions["total_goals"] == pytest.approx([3.2, 3.7, 2.95])
    assert predictions["match_outcome"] == pytest.approx([4 / 7, 2 / 7, 1 / 7])
    assert predictions["corners"] == pytest.approx([math.exp(2)])
