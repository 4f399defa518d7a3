"""DuckDB SQL for the training query outputs that do not depend on a fitted model."""

from matchcast.queries.extraction_sql import PLAYER_SOG_FEATURES

PLAYER_PERFORMANCES = f"""
WITH scored AS (FROM match_events WHERE type = 'Shot' AND shot_outcome = 'Goal'),
assisting AS (
    SELECT DISTINCT match_id, pass_index AS event_index, team
    FROM key_passes JOIN scored USING (match_id)
    WHERE shot_index = scored.event_index
)
SELECT match_id, player_id, total_sog,
       coalesce(goal_count, 0) AS goals, coalesce(assist_count, 0) AS assists,
       (2 + 5 * goals + 3 * assists + 0.5 * total_sog)::DOUBLE AS fantasy_score
FROM ({PLAYER_SOG_FEATURES})
LEFT JOIN (
    SELECT match_id, player_id, count(*) AS goal_count FROM scored GROUP BY ALL
) USING (match_id, player_id)
LEFT JOIN (
    SELECT match_id, player_id, count(*) AS assist_count
    FROM match_events JOIN assisting USING (match_id, event_index, team)
    WHERE type = 'Pass'
    GROUP BY ALL
) USING (match_id, player_id)
"""

PLAYERS_OF_OPEN_MATCHES = """
SELECT DISTINCT match_id, player_id
FROM match_events
JOIN season_matches USING (match_id)
JOIN competition_seasons USING (competition_id, season_id)
WHERE player_id IS NOT NULL AND (home_score IS NULL OR away_score IS NULL)
"""
