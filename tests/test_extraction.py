"""Test feature extraction from match events against hand-computed values."""

import pytest
from pyspark.sql.functions import lit

from matchcast.functions.competitions import classify_competition
from matchcast.operators import extraction
from matchcast.operators.frames import create_local_dataframe
from matchcast.schemas import (
    CATALOGUE_SCHEMA,
    EVENT_DETAIL_COLUMNS,
    FEATURE_COLUMNS,
    home_away_columns,
)
from tests.samples import CUP, SINGLE_MATCH_EVENTS, make_event, match, create_match_data
from tests.support import collect_by_key, collect_sorted_rows


@pytest.fixture
def one_match(spark):
    return create_match_data(spark, SINGLE_MATCH_EVENTS, [match(1)])


def test_team_outcome_features_for_single_match(one_match):
    features_df = extraction.team_outcome(*one_match)
    (row,) = features_df.collect()
    expected = {
        "ht_goals": (1, 0),
        "ht_shots": (1, 2),
        "ht_sog": (1, 1),
        "ht_fouls": (0, 1),
        "ht_corners": (1, 0),
        "ht_yellow_cards": (0, 1),
        "ft_shots": (2, 3),
        "ft_sog": (2, 2),
        "ft_fouls": (0, 2),
        "ft_corners": (1, 0),
        "ft_yellow_cards": (0, 2),
    }
    assert len(features_df.columns) == 42
    assert {
        name: tuple(row[column] for column in home_away_columns(name))
        for name in expected
    } == expected
    assert (row.outcome, row.ht_shots_diff, row.ft_fouls_diff) == (0, -1, -2)
    assert (row.source_context, row.competition_type) == (CUP, "World Cup")


def test_totals_include_shots_by_any_team_and_count_second_yellow_as_yellow(one_match):
    row = extraction.team_outcome(*one_match).first()
    totals = (
        row.total_goals,
        row.total_corners,
        row.total_yellow_cards,
        row.total_red_cards,
    )
    assert totals == (2, 2, 2, 1)


def test_goal_targets_use_official_score(spark):
    events = [*SINGLE_MATCH_EVENTS, make_event(1, 1, "Pass", "A", match_id=2)]
    features_df = extraction.team_sog(
        *create_match_data(spark, events, [match(1), match(2, score=(0, 0))])
    )
    rows = collect_by_key(features_df, "match_id")
    assert tuple(features_df.columns) == FEATURE_COLUMNS["team_sog"]
    assert (rows[1].total_goals, rows[1].goals_home_frac) == (3, pytest.approx(2 / 3))
    assert (rows[2].total_goals, rows[2].goals_home_frac, rows[2].ft_shots_home) == (
        0,
        0.5,
        0,
    )


def test_player_features_for_single_match(one_match):
    columns = (
        "player_id",
        "player_name",
        "total_sog",
        "ht_passes",
        "ht_touches",
        "ht_dribbles",
    )
    assert collect_sorted_rows(extraction.player_sog(*one_match).select(*columns)) == [
        (10, "P10", 2, 1, 1, 1),
        (11, "", 0, 0, 0, 0),
        (20, "P20", 2, 0, 0, 0),
        (21, "P21", 0, 0, 0, 0),
    ]


def test_player_name_uses_earliest_event_with_code_point_tiebreak(spark):
    events = [
        make_event(i, 1, "Pass", "A", 7, name)
        for i, name in [(5, "A"), (2, "b"), (2, "Z ")]
    ]
    assert (
        extraction.player_sog(*create_match_data(spark, events, [match(1)]))
        .first()
        .player_name
        == "Z "
    )


def test_player_features_handle_null_keys_duplicates_and_name_variants(spark):
    events = [
        make_event(1, 1, "Pass", "A", 7, None),
        *[make_event(2, 1, "Pass", "A", 7, "seven")] * 2,
        make_event(3, 1, "Pass", "B", 7, "Seven"),
        make_event(4, 1, "Pass", "A", None, "Nobody"),
        make_event(5, 1, "Pass", "A", 7, "Seven", match_id=None),
        make_event(1, 1, "Pass", "A", 7, None, match_id=2),
        make_event(1, 1, "Pass", "A", 7, "Seven", match_id=3),
    ]
    matches = [match(1), match(2), match(2), match(3, score=(None, 0)), match(None)]
    features_df = extraction.player_sog(*create_match_data(spark, events, matches))
    assert collect_sorted_rows(
        features_df.select("match_id", "player_id", "player_name", "ht_passes")
    ) == [
        (1, 7, "seven", 4),
        (2, 7, "", 1),
        (2, 7, "", 1),
    ]
    assert extraction.player_sog(*create_match_data(spark, [], matches)).isEmpty()


def test_team_outcome_handles_malformed_and_duplicate_events(spark):
    events = [
        make_event(1, None, "Shot", "A", shot="Goal"),
        make_event(1, None, "Shot", "A", shot="Goal"),
        make_event(2, 1, "shot", "A", shot="Goal"),
        make_event(3, 1, "Shot", "A ", shot="Goal"),
        make_event(4, 1, "Shot", None, shot="Goal"),
        make_event(5, 1, "Carry", "A", shot="Goal", passed="Corner"),
        make_event(
            6, 1, None, "A", foul_card="Yellow Card", behaviour_card="Yellow Card"
        ),
    ]
    row = extraction.team_outcome(
        *create_match_data(spark, events, [match(1, away=None)])
    ).first()
    assert (row.ht_shots_home, row.ft_shots_home, row.ft_shots_away) == (0, 2, 0)
    assert (row.total_goals, row.total_corners, row.ht_yellow_cards_home) == (4, 0, 2)


def test_event_detail_columns_are_optional(one_match):
    events_df, *other_dfs = one_match
    row = extraction.team_outcome(
        events_df.drop(*EVENT_DETAIL_COLUMNS), *other_dfs
    ).first()
    assert (row.ft_shots_away, row.ft_sog_away, row.total_corners) == (3, 0, 0)
    assert extraction.extract_card_events(
        events_df.drop(*EVENT_DETAIL_COLUMNS)
    ).isEmpty()


def test_event_with_two_cards_produces_two_rows(spark):
    events = [
        make_event(
            1, 1, "Pass", "A", foul_card="Second Yellow", behaviour_card="red card"
        )
    ]
    cards_df = extraction.extract_card_events(create_match_data(spark, events, [])[0])
    assert collect_sorted_rows(cards_df.select("origin", "is_yellow", "is_red")) == [
        ("behaviour", False, False),
        ("foul", True, False),
    ]


def test_flags_are_never_null(spark):
    input_dfs = create_match_data(
        spark, [make_event(1, None, None, None)], [match(1, home=None, score=(None, 1))]
    )
    row = (
        extraction.flag_events(extraction.attach_match_context(*input_dfs))
        .first()
        .asDict()
    )
    assert {value for name, value in row.items() if name.startswith("is_")} == {False}


def test_each_match_is_extracted_or_rejected_with_first_failure_reason(spark):
    events_df, matches_df, competitions_df = create_match_data(
        spark,
        [
            make_event(1, 1, "Pass", "A", match_id=match_id)
            for match_id in (1, 2, 3, 9, 9)
        ],
        [match(1), match(2, 7, score=(None, 0)), match(3, score=(1, None)), match(4)],
    )
    rejected_df = extraction.rejected_matches(
        extraction.count_team_actions(events_df),
        extraction.enrich_matches(matches_df, competitions_df),
    )
    assert collect_sorted_rows(rejected_df) == [
        (2, "unknown_season", 1),
        (3, "missing_score", 1),
        (4, "no_events", 0),
        (9, "unlisted_match", 2),
    ]
    assert list(
        collect_by_key(
            extraction.team_sog(events_df, matches_df, competitions_df), "match_id"
        )
    ) == [1]


def test_derives_context_keys_and_competition_types(spark):
    expected_by_name = {
        "Global World Cup": ("global_world_cup", "World Cup"),
        "Women's World Cup": ("women_s_world_cup", "Continental"),
        "U20 World Cup": ("u20_world_cup", "Continental"),
        " Copa Ámbar ": ("copa_mbar", "Continental"),
        "CHAMPIONS LEAGUE": ("champions_league", "Domestic League"),
        "Tamlsby Shield": ("tamlsby_shield", "Domestic League"),
        "Кубок": ("", "Continental"),
    }
    catalogue = [
        (competition_id, 3, name, "2021/2022")
        for competition_id, name in enumerate(expected_by_name)
    ]
    contexts_df = extraction.get_competition_contexts(
        create_local_dataframe(spark, catalogue, CATALOGUE_SCHEMA)
    )
    assert collect_sorted_rows(contexts_df) == [
        (
            competition_id,
            3,
            f"comp{competition_id}_s3_{slug}_2021_2022",
            competition_type,
        )
        for competition_id, (slug, competition_type) in enumerate(
            expected_by_name.values()
        )
    ]


def test_league_markers_can_be_overridden(spark):
    competition_type = classify_competition(
        lit("Champions League"), league_markers=["liga"]
    )
    assert spark.range(1).select(competition_type).first()[0] == "Continental"
