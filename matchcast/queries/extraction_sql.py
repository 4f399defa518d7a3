"""DuckDB SQL for the extraction queries."""

from matchcast.schemas import FEATURE_COLUMNS


def catalogue_context_sql(catalogue: str) -> str:
    """Build a query that adds the context key and competition type to catalogue rows."""
    slug_template = "trim(regexp_replace(lower({}), '[^a-z0-9]+', '_', 'g'), '_')"
    return f"""
    SELECT *,
           'comp' || competition_id || '_s' || season_id || '_' || {slug_template.format("competition_name")}
               || '_' || {slug_template.format("season_name")} AS source_context,
           CASE WHEN contains(lower(competition_name), 'world cup')
                     AND NOT regexp_matches(lower(competition_name), 'women|u20') THEN 'World Cup'
                WHEN regexp_matches(lower(competition_name),
                     'league|liga|ligue|serie|premier|mls|indian|profesional|north american')
                THEN 'Domestic League'
                ELSE 'Continental' END AS competition_type
    FROM {catalogue}
    """


COMPETITION_CONTEXTS = f"""
SELECT competition_id, season_id, source_context, competition_type
FROM ({catalogue_context_sql("competition_seasons")})
"""

_IS_SHOT_ON_GOAL = (
    "type = 'Shot' AND shot_outcome IN ('Goal', 'Saved', 'Saved To Post')"
)
_ACTION_FILTERS = {
    "goals": ["type = 'Shot' AND shot_outcome = 'Goal'"],
    "shots": ["type = 'Shot'"],
    "sog": [_IS_SHOT_ON_GOAL],
    "fouls": ["type = 'Foul Committed'"],
    "corners": ["type = 'Pass' AND pass_type = 'Corner'"],
    "yellow_cards": [
        "foul_committed_card IN ('Yellow Card', 'Second Yellow')",
        "bad_behaviour_card IN ('Yellow Card', 'Second Yellow')",
    ],
    "red_cards": [
        "foul_committed_card = 'Red Card'",
        "bad_behaviour_card = 'Red Card'",
    ],
}

_VALID_MATCHES = f"""(
    SELECT * FROM season_matches JOIN ({COMPETITION_CONTEXTS}) USING (competition_id, season_id)
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)"""


def count_sql(column: str) -> str:
    """Build the aggregate expression for a count column, e.g. ``ht_sog_home`` or ``total_corners``."""
    prefix, suffix = column.split("_", 1)
    action, side = (suffix, None) if prefix == "total" else suffix.rsplit("_", 1)
    if side == "diff":
        return f"{count_sql(f'{prefix}_{action}_home')} - {count_sql(f'{prefix}_{action}_away')}"
    scope_filter = " AND period = 1" * (prefix == "ht") + (
        f" AND team = {side}_team" if side else ""
    )
    return (
        "("
        + " + ".join(
            f"count(*) FILTER ({predicate}{scope_filter})"
            for predicate in _ACTION_FILTERS[action]
        )
        + ")"
    )


def _count_columns_sql(granularity: str, *prefixes: str) -> str:
    columns = (
        name for name in FEATURE_COLUMNS[granularity] if name.startswith(prefixes)
    )
    return ", ".join(f"{count_sql(name)} AS {name}" for name in columns)


EVENTS_WITH_CONTEXT = f"""
SELECT match_id, event_index, player_id, match_date, source_context, competition_type,
       (team = home_team) IS TRUE AS is_home,
       (team = away_team) IS TRUE AS is_away,
       (period = 1) IS TRUE AS is_first_half,
       (type = 'Shot') IS TRUE AS is_shot,
       ({_IS_SHOT_ON_GOAL}) IS TRUE AS is_on_goal,
       (type = 'Shot' AND shot_outcome = 'Goal') IS TRUE AS is_goal,
       (type = 'Foul Committed') IS TRUE AS is_foul,
       (type = 'Pass' AND pass_type = 'Corner') IS TRUE AS is_corner,
       (player_id IS NOT NULL AND type = 'Pass') IS TRUE AS is_player_pass,
       (player_id IS NOT NULL AND type = 'Carry') IS TRUE AS is_player_touch,
       (player_id IS NOT NULL AND type = 'Dribble' AND dribble_outcome = 'Complete') IS TRUE
           AS is_player_dribble
FROM match_events
JOIN season_matches USING (match_id)
JOIN ({COMPETITION_CONTEXTS}) USING (competition_id, season_id)
"""

CARD_EVENTS = """
SELECT *, card IN ('Yellow Card', 'Second Yellow') AS is_yellow, card = 'Red Card' AS is_red
FROM (
    SELECT match_id, event_index, period, team, 'foul' AS origin, foul_committed_card AS card
    FROM match_events
    UNION ALL
    SELECT match_id, event_index, period, team, 'behaviour', bad_behaviour_card FROM match_events
)
WHERE card IS NOT NULL
"""

TEAM_OUTCOME_FEATURES = f"""
SELECT match_id, match_date, home_team, away_team, home_score, away_score,
       1 - sign(home_score - away_score)::BIGINT AS outcome,
       {_count_columns_sql("team_outcome", "ht_", "ft_", "total_")},
       source_context, competition_type
FROM match_events JOIN {_VALID_MATCHES} USING (match_id)
GROUP BY ALL
"""

TEAM_SOG_SELECT_LIST = f"""
    match_id, match_date, {_count_columns_sql("team_sog", "ht_", "ft_")},
    home_score + away_score AS total_goals,
    CASE WHEN home_score + away_score > 0 THEN home_score / (home_score + away_score)
         ELSE 0.5 END AS goals_home_frac,
    source_context, competition_type
"""

TEAM_SOG_FEATURES = f"""
SELECT {TEAM_SOG_SELECT_LIST}
FROM match_events JOIN {_VALID_MATCHES} USING (match_id)
GROUP BY ALL
"""

PLAYER_SOG_FEATURES = f"""
SELECT player_id,
       coalesce(first(player ORDER BY event_index, player) FILTER (player IS NOT NULL), '')
           AS player_name,
       match_id, match_date,
       count(*) FILTER ({_IS_SHOT_ON_GOAL}) AS total_sog,
       count(*) FILTER (period = 1 AND type = 'Pass') AS ht_passes,
       count(*) FILTER (period = 1 AND type = 'Carry') AS ht_touches,
       count(*) FILTER (period = 1 AND type = 'Dribble' AND dribble_outcome = 'Complete')
           AS ht_dribbles,
       source_context, competition_type
FROM match_events JOIN {_VALID_MATCHES} USING (match_id)
WHERE player_id IS NOT NULL
GROUP BY ALL
"""

REJECTED_MATCHES = """
SELECT match_id,
       CASE WHEN season_id IS NULL THEN 'unlisted_match'
            WHEN season_name IS NULL THEN 'unknown_season'
            WHEN home_score IS NULL OR away_score IS NULL THEN 'missing_score'
            WHEN counted IS NULL THEN 'no_events' END AS reason,
       coalesce(counted, 0) AS event_rows
FROM season_matches
LEFT JOIN competition_seasons USING (competition_id, season_id)
FULL JOIN (SELECT match_id, count(*) AS counted FROM match_events GROUP BY ALL) USING (match_id)
WHERE reason IS NOT NULL
"""

EXTRACTED_FEATURE_TOTALS = f"""
SELECT coalesce(source_context, 'ALL') AS source_context,
       count(shot) AS outcome_rows, count(official) AS sog_rows, count(player) AS player_rows,
       coalesce(sum(shot), 0)::BIGINT AS shot_goals,
       coalesce(sum(official), 0)::BIGINT AS official_goals,
       coalesce(sum(player), 0)::BIGINT AS player_shots_on_goal
FROM (
    SELECT source_context, total_goals AS shot FROM ({TEAM_OUTCOME_FEATURES})
    UNION ALL BY NAME SELECT source_context, total_goals AS official FROM ({TEAM_SOG_FEATURES})
    UNION ALL BY NAME SELECT source_context, total_sog AS player FROM ({PLAYER_SOG_FEATURES})
)
GROUP BY ROLLUP (source_context)
"""
