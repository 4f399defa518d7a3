"""DuckDB SQL for the preparation queries."""

from collections.abc import Callable, Iterable

from matchcast.schemas import (
    DEPRECATED_COLUMNS,
    FEATURE_COLUMNS,
    HALFTIME_DIFFERENCES,
    ID_COLUMNS,
    TEXT_COLUMNS,
    home_away_columns,
)
from matchcast.sources.tables import ARCHIVE_TABLES

IMPUTED_COMPETITION_TYPE = """coalesce(competition_type, CASE source_context
    WHEN 'wc2022' THEN 'World Cup' WHEN 'ligue1_2021_2022' THEN 'Domestic League' ELSE 'Other' END)
"""
_WORLD_CUP_INTERACTION = """CASE WHEN regexp_matches(lower(source_context), 'wc|world_cup|comp43')
    THEN player_id ELSE 0 END AS player_id_x_world_cup
"""
_TARGET_COLUMNS = {
    "team_outcome": (
        "outcome",
        "total_corners",
        "total_yellow_cards",
        "total_red_cards",
    ),
    "team_sog": ("total_goals", "goals_home_frac"),
    "player_sog": ("total_sog",),
}


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def _finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def get_measure_columns(granularity: str, with_dead: bool = False) -> list[str]:
    """Return an archive's numeric non-id columns, including deprecated ones if ``with_dead`` is set."""
    columns = [
        *FEATURE_COLUMNS[granularity],
        *DEPRECATED_COLUMNS.get(granularity, ()) * with_dead,
    ]
    return [
        column
        for column in columns
        if column not in (*ID_COLUMNS, *TEXT_COLUMNS, "match_date")
    ]


def _median_imputation_sql(granularity: str) -> str:
    return ", ".join(
        f"coalesce({_finite_or_null_sql(column)}, median({_finite_or_null_sql(column)}) OVER ()) AS {column}"
        for column in get_measure_columns(granularity)
    )


def imputed_archive_sql(granularity: str) -> str:
    """Return a subquery that enriches an archive and imputes missing numeric values with medians."""
    interaction_sql = (
        f", {_WORLD_CUP_INTERACTION}" if granularity == "player_sog" else ""
    )
    return f"""(
        SELECT * REPLACE ({_median_imputation_sql(granularity)}, {IMPUTED_COMPETITION_TYPE} AS competition_type)
               {interaction_sql}
        FROM {ARCHIVE_TABLES[granularity]}
    )"""


def _scale_factor_sql(column: str, over_clause: str = "") -> str:
    return f"""CASE WHEN min({column}) {over_clause} = max({column}) {over_clause} THEN 1
                    ELSE stddev_pop({column}) {over_clause} END"""


def _union_per_column(build_query: Callable[[str, str, str], str]) -> str:
    return _union_all(
        build_query(granularity, table, column)
        for granularity, table in ARCHIVE_TABLES.items()
        for column in get_measure_columns(granularity, with_dead=True)
    )


IMPUTED_MATCH_ROWS = f"""
SELECT * EXCLUDE (ht_corners_diff) REPLACE ({_median_imputation_sql("team_outcome")}) FROM outcome_archive
"""

ENRICHED_PLAYER_ROWS = f"""
SELECT row_id, player_id, match_id, source_context, {IMPUTED_COMPETITION_TYPE} AS competition_type,
       {_WORLD_CUP_INTERACTION}
FROM player_archive
"""

PLAYER_HISTORY_AVERAGE = """
SELECT player_id, match_id, match_date,
       count(*) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_matches,
       avg(total_sog) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS avg_sog_before,
       avg(total_sog) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS avg_sog_last_5,
       avg(total_sog) FILTER (source_context IS NOT NULL)
           OVER (context ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_sog_same_context
FROM (
    SELECT * FROM player_archive
    QUALIFY row_id = min(row_id) OVER (PARTITION BY player_id, match_id)
)
WHERE match_date IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id),
       context AS (PARTITION BY player_id, source_context ORDER BY match_date, match_id)
"""

FOLD_ASSIGNMENT = """
WITH lined_up AS (
    SELECT row_id, first_row, row_number() OVER (ORDER BY first_row, row_id) - 1 AS place
    FROM (SELECT row_id, min(row_id) OVER (PARTITION BY outcome) AS first_row FROM outcome_archive)
), seats AS (
    SELECT (place % 5)::INT AS stratified_fold,
           row_number() OVER (ORDER BY first_row, place % 5) - 1 AS seat
    FROM lined_up
)
SELECT row_id, (ntile(5) OVER (ORDER BY row_id) - 1)::INT AS fold, stratified_fold
FROM lined_up JOIN seats ON place = seat
"""

SCALER_STATISTICS = _union_all(f"""
    SELECT '{granularity}' AS granularity, feature, avg(value) AS feature_mean,
           {_scale_factor_sql("value")} AS feature_scale
    FROM (SELECT COLUMNS('^(ht_|ft_|player_id_x)')::DOUBLE FROM {imputed_archive_sql(granularity)})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    WHERE feature <> 'ht_corners_diff'
    GROUP BY feature
    """ for granularity in ARCHIVE_TABLES)


def _feature_store_rows_sql(granularity: str, features: Iterable[str]) -> str:
    scaled_columns = (
        f"({c} - avg({c}) OVER ()) / {_scale_factor_sql(c, 'OVER ()')} AS {c}"
        for c in features
    )
    return f"""
    SELECT '{granularity}' AS granularity, match_id, row_id, competition_type, {", ".join(scaled_columns)}
    FROM {imputed_archive_sql(granularity)}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY match_id)
    """


_SOG_STORE_COLUMNS = home_away_columns("ht_shots", "ht_sog", "ht_goals")
_DISCIPLINE_STORE_COLUMNS = home_away_columns(
    "ht_fouls", "ht_corners", "ht_yellow_cards"
)
FEATURE_STORE = f"""
SELECT granularity, match_id, row_id, competition_type,
       {", ".join((*HALFTIME_DIFFERENCES, *_SOG_STORE_COLUMNS, *_DISCIPLINE_STORE_COLUMNS))}
FROM (
    {_feature_store_rows_sql("team_outcome", (*HALFTIME_DIFFERENCES, *home_away_columns("ht_shots"), *_DISCIPLINE_STORE_COLUMNS))}
    UNION ALL BY NAME {_feature_store_rows_sql("team_sog", _SOG_STORE_COLUMNS)}
)
"""

CONSTANT_COLUMNS = _union_per_column(lambda granularity, table, column: f"""
    SELECT '{granularity}' AS granularity, '{column}' AS column_name, count(value) AS present_rows,
           count(*) - count(value) AS missing_rows, min(value) AS min_value,
           max(value) AS max_value, (min(value) = max(value)) IS TRUE AS is_constant
    FROM (SELECT {_finite_or_null_sql(column)} AS value FROM {table})
    """)

TARGET_PROFILE = _union_all(
    f"""
    SELECT '{target}' AS target, if(grouping(competition_type) = 1, 'all', 'type') AS level,
           coalesce(competition_type, 'ALL') AS competition_type, count(*) AS row_count,
           avg({target}) AS target_mean,
           ('{target}' LIKE '%cards' AND avg({target}) < 0.3) IS TRUE AS is_rare
    FROM {imputed_archive_sql(granularity)}
    GROUP BY ROLLUP (competition_type)
    """
    for granularity, targets in _TARGET_COLUMNS.items()
    for target in targets
    if target != "outcome"
)

FEATURE_TARGET_CORRELATION = _union_all(
    f"""
    SELECT '{granularity}' AS granularity, '{feature}' AS feature, '{target}' AS target,
           count(*) AS pair_rows,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT {_finite_or_null_sql(feature)} AS x, {_finite_or_null_sql(target)} AS y FROM {table})
    WHERE x IS NOT NULL AND y IS NOT NULL
    """
    for granularity, table in ARCHIVE_TABLES.items()
    for feature in get_measure_columns(granularity, with_dead=True)
    if feature.startswith("ht_")
    for target in _TARGET_COLUMNS[granularity]
)

INGEST_SUMMARY = """
SELECT if(grouping(source_context) = 1, 'ALL', source_context) AS source_context,
       count(a) AS outcome_rows, count(b) AS sog_rows, count(c) AS player_rows,
       coalesce(sum(shot), 0)::BIGINT AS shot_goals,
       coalesce(sum(official), 0)::BIGINT AS official_goals,
       coalesce(sum(total_sog), 0)::BIGINT AS player_shots_on_goal
FROM (
    SELECT source_context, row_id AS a, total_goals AS shot FROM outcome_archive
    UNION ALL BY NAME SELECT source_context, row_id AS b, total_goals AS official FROM sog_archive
    UNION ALL BY NAME SELECT source_context, row_id AS c, total_sog FROM player_archive
)
GROUP BY ROLLUP (source_context)
"""
