"""Small hand-written test inputs. All teams, players and matches are fictional."""

import json
from datetime import date

from matchcast.operators.frames import create_local_dataframe
from matchcast.schemas import (
    CATALOGUE_SCHEMA,
    EVENT_SCHEMA,
    LANDED_FILE_SCHEMA,
    MATCH_SCHEMA,
    OUTPUT_SCHEMA,
)

MATCH_DAY = date(2022, 11, 20)
SEASONS = [(1, 1, "Island World Cup", "2022"), (2, 1, "Harbour League", "2021/2022")]
CUP = "comp1_s1_island_world_cup_2022"
LEAGUE = "comp2_s1_harbour_league_2021_2022"


def make_event(
    index, period, event_type, team, player_id=None, player=None, match_id=1, **details
):
    detail_fields = ("shot", "passed", "dribble", "foul_card", "behaviour_card")
    assert set(details) <= set(detail_fields)
    return (
        match_id,
        index,
        period,
        event_type,
        team,
        player_id,
        player,
        *map(details.get, detail_fields),
    )


# A beats B 2-1 with an own goal. Also covers a third team name and an extra-time period.
SINGLE_MATCH_EVENTS = [
    make_event(1, 1, "Pass", "A", 10, None, passed="Corner"),
    make_event(2, 1, "Shot", "A", 10, "P10", shot="Goal"),
    make_event(3, 1, "Shot", "B", 20, "P20", shot="Saved"),
    make_event(4, 1, "Shot", "B", 20, "P20", shot="Blocked"),
    make_event(5, 1, "Foul Committed", "B", 21, "P21", foul_card="Yellow Card"),
    make_event(6, 1, "Carry", "A", 10, "P10"),
    make_event(7, 1, "Dribble", "A", 10, "P10", dribble="Complete"),
    make_event(8, 1, "Dribble", "A", 10, "P10", dribble="Incomplete"),
    make_event(9, 2, "Foul Committed", "B", 21, "P21", foul_card="Second Yellow"),
    make_event(10, 2, "Bad Behaviour", "A", 11, None, behaviour_card="Red Card"),
    make_event(11, 2, "Shot", "B", 20, "P20", shot="Goal"),
    make_event(12, 2, "Own Goal For", "A"),
    make_event(13, 2, "Pass", "C", passed="Corner"),
    make_event(14, 3, "Shot", "A", 10, "P10", shot="Saved To Post"),
]


def match(match_id, competition_id=1, home="A", away="B", score=(2, 1)):
    return (match_id, competition_id, 1, MATCH_DAY, home, away, *score)


def create_match_data(spark, events, matches):
    """Return the events, matches and catalogue DataFrames."""
    return (
        create_local_dataframe(spark, events, EVENT_SCHEMA),
        create_local_dataframe(spark, matches, MATCH_SCHEMA),
        create_local_dataframe(spark, SEASONS, CATALOGUE_SCHEMA),
    )


def create_landing_data(spark, files):
    """Create a DataFrame of landed files from a path-to-content mapping, serializing lists as JSON."""
    rows = [
        (path, json.dumps(body) if isinstance(body, list) else body)
        for path, body in files.items()
    ]
    return create_local_dataframe(spark, rows, LANDED_FILE_SCHEMA)


def make_catalogue_document():
    keys = ("competition_id", "season_id", "competition_name", "season_name")
    return [dict(zip(keys, season)) for season in SEASONS]


def make_match_listing(match_id, competition_id=1, home_score=1):
    return {
        "match_id": match_id,
        "match_date": MATCH_DAY.isoformat(),
        "competition": {"competition_id": competition_id},
        "season": {"season_id": 1},
        "home_team": {"home_team_name": "A"},
        "away_team": {"away_team_name": "B"},
        "home_score": home_score,
        "away_score": 0,
    }


def make_goal_document(player_id=10):
    return [
        {
            "index": 1,
            "period": 1,
            "type": {"name": "Shot"},
            "team": {"name": "A"},
            "player": {"id": player_id, "name": "P"},
            "shot": {"outcome": {"name": "Goal"}},
        }
    ]


def make_simple_model_terms():
    """Return terms for linear models whose predictions are easy to compute by hand."""
    return [
        ("match_outcome", 0, 1, "ht_goals_diff", 0.0, 1.0, 1.0),
        ("match_outcome", 1, 0, "intercept", 0.0, 1.0, 0.0),
        ("match_outcome", 2, 1, "ht_goals_diff", 0.0, 1.0, -1.0),
        ("total_goals", 0, 0, "intercept", 0.0, 1.0, 2.7),
        ("total_goals", 0, 1, "ht_goals_home", 1.0, 0.5, 0.25),
        ("total_goals", 0, 2, "competition_type_World Cup", 0.0, 1.0, 1.0),
        ("goals_distribution", 0, 0, "intercept", 0.0, 1.0, 0.5),
        ("corners", 0, 1, "ht_corners_home", 0.0, 1.0, 1.0),
        ("yellow_cards", 0, 0, "intercept", 0.0, 1.0, 1.0),
        ("red_cards", 0, 0, "intercept", 0.0, 1.0, 0.0),
    ]


def create_logged_outputs_df(spark, *rows):
    """Create a DataFrame of logged outputs from one dict of field overrides per row."""
    columns = [field.split()[0] for field in OUTPUT_SCHEMA.split(", ")]
    records = (
        {"output_id": i, "example_id": i, "model": "corners", "stage": "holdout", **row}
        for i, row in enumerate(rows)
    )
    return create_local_dataframe(
        spark, [tuple(map(row.get, columns)) for row in records], OUTPUT_SCHEMA
    )
