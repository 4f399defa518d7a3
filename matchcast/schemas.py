"""Names and schemas of the tables that the library reads and writes.

``ht`` is the first half, ``ft`` the full match and ``sog`` shots on goal. A *context* identifies
one competition season. A *granularity* is one of the three feature tables.
"""

from __future__ import annotations

TEAM_OUTCOME = "team_outcome"
TEAM_SOG = "team_sog"
PLAYER_SOG = "player_sog"
GRANULARITIES = (TEAM_OUTCOME, TEAM_SOG, PLAYER_SOG)

TRAIN = "train"
HOLDOUT = "holdout"

SIDES = ("home", "away")
OUTCOME_CLASSES = ("HOME", "DRAW", "AWAY")
ID_COLUMNS = ("row_id", "match_id", "player_id")


def home_away_columns(*statistics: str) -> tuple[str, ...]:
    """Return the home and away column names for each statistic."""
    return tuple(f"{statistic}_{side}" for statistic in statistics for side in SIDES)


def _home_away_diff_columns(*statistics: str) -> tuple[str, ...]:
    return tuple(
        f"{statistic}_{suffix}"
        for statistic in statistics
        for suffix in (*SIDES, "diff")
    )


LIVE_STATISTICS = home_away_columns(
    "ht_goals", "ht_shots", "ht_sog", "ht_fouls", "ht_corners", "ht_yellow_cards"
)
HALFTIME_DIFFERENCES = (
    "ht_goals_diff",
    "ht_shots_diff",
    "ht_sog_diff",
    "ht_fouls_diff",
)

FEATURE_COLUMNS = {
    TEAM_OUTCOME: (
        "match_id",
        "match_date",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "outcome",
        *_home_away_diff_columns(
            "ht_goals",
            "ht_shots",
            "ft_shots",
            "ht_sog",
            "ft_sog",
            "ht_fouls",
            "ft_fouls",
        ),
        *home_away_columns(
            "ht_corners", "ft_corners", "ht_yellow_cards", "ft_yellow_cards"
        ),
        "total_goals",
        "total_corners",
        "total_yellow_cards",
        "total_red_cards",
        "source_context",
        "competition_type",
    ),
    TEAM_SOG: (
        "match_id",
        "match_date",
        *home_away_columns("ht_shots", "ht_sog", "ht_goals", "ft_shots", "ft_sog"),
        "total_goals",
        "goals_home_frac",
        "source_context",
        "competition_type",
    ),
    PLAYER_SOG: (
        "player_id",
        "player_name",
        "match_id",
        "match_date",
        "total_sog",
        "ht_passes",
        "ht_touches",
        "ht_dribbles",
        "source_context",
        "competition_type",
    ),
}
FEATURE_KEYS = {
    TEAM_OUTCOME: ("match_id",),
    TEAM_SOG: ("match_id",),
    PLAYER_SOG: ("match_id", "player_id"),
}
TEXT_COLUMNS = (
    "home_team",
    "away_team",
    "player_name",
    "source_context",
    "competition_type",
)

# Constant columns that are still present in legacy feature files.
DEPRECATED_COLUMNS = {TEAM_OUTCOME: ("ht_corners_diff",)}

EVENT_DETAIL_COLUMNS = (
    "shot_outcome",
    "pass_type",
    "dribble_outcome",
    "foul_committed_card",
    "bad_behaviour_card",
)

CATALOGUE_SCHEMA = "competition_id bigint, season_id bigint, competition_name string, season_name string"
MATCH_SCHEMA = (
    "match_id bigint, competition_id bigint, season_id bigint, match_date date, "
    "home_team string, away_team string, home_score bigint, away_score bigint"
)
EVENT_SCHEMA = (
    "match_id bigint, event_index bigint, period int, type string, team string, "
    "player_id bigint, player string, "
    + ", ".join(f"{name} string" for name in EVENT_DETAIL_COLUMNS)
)
KEY_PASS_SCHEMA = "match_id bigint, pass_index bigint, shot_index bigint"
LANDED_FILE_SCHEMA = "path string, body string"
SNAPSHOT_SCHEMA = "snapshot_id bigint, fi string, competition_type string, ts timestamp, payload string"
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, channel string, market string, match_id string, "
    "season string, live struct<competition_type string, "
    + ", ".join(f"{name} double" for name in LIVE_STATISTICS)
    + ">"
)
CLICK_SCHEMA = "session_id string, type string, clicked_at timestamp"
TERM_SCHEMA = (
    "model string, class_index int, feature_no int, feature string, "
    "feature_mean double, feature_scale double, weight double"
)
OUTPUT_SCHEMA = (
    "output_id bigint, model string, stage string, family string, candidate_no int, fold int, "
    "example_id bigint, actual double, predicted double, probabilities array<double>"
)
