"""DuckDB SQL for the landing-zone queries."""

from matchcast.queries.extraction_sql import (
    TEAM_SOG_FEATURES,
    TEAM_SOG_SELECT_LIST,
    catalogue_context_sql,
    count_sql,
)
from matchcast.queries.preparation_sql import (
    IMPUTED_COMPETITION_TYPE,
    get_measure_columns,
)

_COMPETITION_PATH = r"source/competitions/[^/]+\.json"
_MATCH_PATH = r"source/matches/\d+/\d+\.json"
_EVENT_PATH = r"source/events/(\d+)\.json"
_FEATURE_PATH = r"features/([^/]+)_(team_outcome|team_sog|player_sog)\.csv"

_JSON_ELEMENTS = """CASE WHEN json_valid(body) THEN CASE
    WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
    THEN json_extract(body, '$[*]') END END
"""
_NONEMPTY_LINES = (
    r"list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '')"
)


def _explode_elements_sql(path_pattern: str) -> str:
    return f"""(
        SELECT path, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
        FROM (SELECT path, {_JSON_ELEMENTS} AS items FROM landed_files
              WHERE regexp_full_match(path, '{path_pattern}'))
    )"""


def _json_integer_sql(field: str) -> str:
    return f"""CASE WHEN json_type(item, '$.{field}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(item ->> '$.{field}' AS BIGINT) END"""


def _parse_date_sql(text_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text_expr}, '\d\d\d\d-\d\d-\d\d')
                     THEN try_cast({text_expr} AS DATE) END"""


def _csv_field_sql(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def _csv_number_sql(name: str) -> str:
    value = f"try_cast({_csv_field_sql(name)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END AS {name}"


def _csv_id_sql(name: str) -> str:
    value = f"try_cast({_csv_field_sql(name)} AS DECIMAL(38, 10))"
    return f"CASE WHEN {value} % 1 = 0 THEN try_cast({value} AS BIGINT) END AS {name}"


def _split_csv_line_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))"""


def _feature_records_sql(*numeric_columns: str) -> str:
    return f"""(
        SELECT regexp_extract(path, '{_FEATURE_PATH}', 2) AS granularity, path, line_no,
               {_csv_id_sql("match_id")}, {_csv_id_sql("player_id")}, {_parse_date_sql(_csv_field_sql("match_date"))} AS match_date,
               {_csv_field_sql("home_team")} AS home_team, {_csv_field_sql("player_name")} AS player_name,
               {", ".join(map(_csv_number_sql, numeric_columns))},
               if(list_contains(header, 'source_context'), {_csv_field_sql("source_context")},
                  regexp_extract(path, '{_FEATURE_PATH}', 1)) AS source_context,
               {_csv_field_sql("competition_type")} AS competition_type
        FROM (
            SELECT path, line_no, header, {_split_csv_line_sql("line")} AS cells
            FROM (
                SELECT path, {_split_csv_line_sql("lines[1]")} AS header,
                       generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
                FROM (SELECT path, {_NONEMPTY_LINES} AS lines FROM landed_files
                      WHERE regexp_full_match(path, '{_FEATURE_PATH}'))
            )
            WHERE line_no > 0
        )
    )"""


COMPETITION_RECORDS = f"""
SELECT path, item_no, {_json_integer_sql("competition_id")} AS competition_id,
       {_json_integer_sql("season_id")} AS season_id, item ->> 'competition_name' AS competition_name,
       item ->> 'season_name' AS season_name
FROM {_explode_elements_sql(_COMPETITION_PATH)}
"""

MATCH_RECORDS = f"""
SELECT path, item_no, {_json_integer_sql("match_id")} AS match_id,
       {_json_integer_sql("competition.competition_id")} AS competition_id,
       {_json_integer_sql("season.season_id")} AS season_id, {_parse_date_sql("item ->> 'match_date'")} AS match_date,
       item ->> '$.home_team.home_team_name' AS home_team,
       item ->> '$.away_team.away_team_name' AS away_team,
       {_json_integer_sql("home_score")} AS home_score, {_json_integer_sql("away_score")} AS away_score
FROM {_explode_elements_sql(_MATCH_PATH)}
"""

EVENT_RECORDS = f"""
SELECT regexp_extract(path, '{_EVENT_PATH}', 1)::BIGINT AS match_id, item_no,
       {_json_integer_sql("index")} AS event_index, ({_json_integer_sql("period")})::INT AS period,
       item ->> '$.type.name' AS type, item ->> '$.team.name' AS team,
       {_json_integer_sql("player.id")} AS player_id, item ->> '$.player.name' AS player,
       item ->> '$.shot.outcome.name' AS shot_outcome, item ->> '$.pass.type.name' AS pass_type,
       item ->> '$.dribble.outcome.name' AS dribble_outcome,
       item ->> '$.foul_committed.card.name' AS foul_committed_card,
       item ->> '$.bad_behaviour.card.name' AS bad_behaviour_card
FROM {_explode_elements_sql(_EVENT_PATH)}
"""

FILE_AUDIT = f"""
SELECT path, kind,
       CASE WHEN kind = 'other' THEN 'ignored' WHEN records IS NULL THEN 'unreadable'
            WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status,
       records
FROM (
    SELECT path,
           CASE WHEN regexp_full_match(path, '{_COMPETITION_PATH}') THEN 'competitions'
                WHEN regexp_full_match(path, '{_MATCH_PATH}') THEN 'matches'
                WHEN regexp_full_match(path, '{_EVENT_PATH}') THEN 'events'
                WHEN regexp_full_match(path, '{_FEATURE_PATH}')
                THEN regexp_extract(path, '{_FEATURE_PATH}', 2)
                ELSE 'other' END AS kind,
           CASE WHEN kind IN ('competitions', 'matches', 'events') THEN len({_JSON_ELEMENTS})
                WHEN kind <> 'other' AND body <> '' THEN greatest(len({_NONEMPTY_LINES}) - 1, 0)
           END AS records
    FROM landed_files
)
"""

FEATURE_RECORDS = "SELECT * FROM " + _feature_records_sql(
    "ht_shots_home",
    "ht_shots_away",
    "ft_shots_home",
    "ht_corners_diff",
    "total_goals",
    "goals_home_frac",
    "total_sog",
)

CLEAN_FEATURE_KEYS = f"""
SELECT granularity, path, line_no, match_id, player AS player_id,
       count(*) OVER same_key AS copies,
       if(granularity = 'player_sog', total_sog, total_goals) AS target
FROM (
    SELECT *, if(granularity = 'player_sog', player_id, NULL) AS player
    FROM {_feature_records_sql("total_goals", "total_sog")}
    WHERE match_id IS NOT NULL AND (granularity <> 'player_sog' OR player_id IS NOT NULL)
)
WINDOW same_key AS (PARTITION BY granularity, match_id, player)
QUALIFY row_number() OVER (same_key ORDER BY path, line_no) = 1
"""

_SOG_NUMERIC_SELECT_LIST = ", ".join(
    f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS {name}"
    for name in get_measure_columns("team_sog")
)
MERGED_FEATURE_SOURCES = f"""
SELECT match_id, origin, count(*) OVER (PARTITION BY match_id) AS copies, match_date,
       {_SOG_NUMERIC_SELECT_LIST}, source_context, competition_type
FROM (
    SELECT 1 AS precedence, 'archive' AS origin, * FROM sog_archive
    UNION ALL BY NAME
    SELECT 2 AS precedence, 'files' AS origin, * FROM {_feature_records_sql(*get_measure_columns("team_sog"))}
    WHERE granularity = 'team_sog'
    UNION ALL BY NAME
    SELECT 3 AS precedence, 'events' AS origin, * FROM ({TEAM_SOG_FEATURES})
)
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY precedence, row_id, path, line_no) = 1
"""

_CATALOGUE = catalogue_context_sql(
    f"(SELECT * FROM ({COMPETITION_RECORDS}) WHERE COLUMNS(*) IS NOT NULL)"
)

RESUMED_EXTRACTION = f"""
WITH seasons AS (
    SELECT DISTINCT source_context,
           'source/matches/' || competition_id || '/' || season_id || '.json' AS path
    FROM ({_CATALOGUE})
), finished AS (
    SELECT regexp_extract(path, '{_FEATURE_PATH}', 1) FROM landed_files
    WHERE regexp_full_match(path, '{_FEATURE_PATH}')
    GROUP BY 1 HAVING count(*) = 3
), listings AS (
    SELECT path, count(*) AS listed, count(*) FILTER (accepted) AS matches,
           sum(players) FILTER (accepted) AS player_rows
    FROM (
        SELECT path, players, home_score + away_score + players IS NOT NULL AS accepted
        FROM ({MATCH_RECORDS})
        LEFT JOIN (
            SELECT match_id, count(DISTINCT player_id) AS players FROM ({EVENT_RECORDS}) GROUP BY 1
        ) USING (match_id)
    )
    GROUP BY 1
)
SELECT source_context,
       CASE WHEN source_context IN (FROM finished) THEN 'skipped'
            WHEN {_JSON_ELEMENTS} IS NULL THEN 'no_match_list'
            WHEN matches > 0 THEN 'written' ELSE 'empty' END AS action,
       if(source_context IN (FROM finished), 0, coalesce(matches, 0)) AS match_rows,
       if(source_context IN (FROM finished), 0, coalesce(listed - matches, 0)) AS rejected_rows,
       if(source_context IN (FROM finished), 0, coalesce(player_rows, 0))::BIGINT AS player_rows
FROM seasons LEFT JOIN landed_files USING (path) LEFT JOIN listings USING (path)
"""

PREPARED_SPLIT_SUMMARY = f"""
WITH filled AS (
    SELECT granularity, {IMPUTED_COMPETITION_TYPE} AS competition_type,
           coalesce(target, median(target) OVER (PARTITION BY granularity)) AS target
    FROM (
        SELECT *, CASE granularity WHEN 'team_outcome' THEN total_corners
                                   WHEN 'team_sog' THEN total_goals ELSE total_sog END AS target
        FROM {_feature_records_sql("total_corners", "total_goals", "total_sog")}
    )
), strata AS (
    SELECT granularity, competition_type, count(*) AS k, sum(target) AS target_sum,
           sum(count(*)) OVER (PARTITION BY granularity) AS n
    FROM filled GROUP BY 1, 2
), quotas AS (
    SELECT *, h * k // n + (
        row_number() OVER (PARTITION BY granularity ORDER BY h * k % n DESC, competition_type)
        <= h - sum(h * k // n) OVER (PARTITION BY granularity)
    )::INT AS held_out
    FROM (SELECT *, (n + 9) // 10 AS h FROM strata)
)
SELECT granularity, competition_type, (k - held_out)::BIGINT AS train_rows,
       held_out::BIGINT AS holdout_rows, target_sum
FROM quotas
"""

INGESTED_FEATURES = f"""
SELECT {TEAM_SOG_SELECT_LIST},
       {count_sql("total_corners")} AS total_corners,
       {count_sql("total_yellow_cards")} AS total_yellow_cards,
       count(DISTINCT player_id) AS player_rows
FROM ({EVENT_RECORDS})
JOIN (
    SELECT * FROM ({MATCH_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY path, item_no) = 1
) USING (match_id)
JOIN (
    SELECT * FROM ({_CATALOGUE})
    QUALIFY row_number() OVER (PARTITION BY competition_id, season_id ORDER BY path, item_no) = 1
) USING (competition_id, season_id)
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY ALL
"""

MATCH_INGEST_STATES = f"""
SELECT match_id,
       CASE WHEN listed IS NULL THEN 'unlisted_match' WHEN catalogued IS NULL THEN 'unknown_season'
            WHEN NOT scored THEN 'missing_score' WHEN events IS NULL THEN 'no_events'
            ELSE 'ingested' END AS status,
       coalesce(events, 0) AS event_rows, features.* EXCLUDE (match_id)
FROM (
    SELECT match_id, competition_id, season_id, true AS listed,
           home_score IS NOT NULL AND away_score IS NOT NULL AS scored
    FROM ({MATCH_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY path, item_no) = 1
)
LEFT JOIN (
    SELECT DISTINCT competition_id, season_id, true AS catalogued FROM ({_CATALOGUE})
) USING (competition_id, season_id)
FULL JOIN (SELECT match_id, count(*) AS events FROM ({EVENT_RECORDS}) GROUP BY 1) USING (match_id)
LEFT JOIN ({INGESTED_FEATURES}) AS features USING (match_id)
WHERE match_id IS NOT NULL
"""
