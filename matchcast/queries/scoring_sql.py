"""DuckDB SQL for the scoring queries."""

from collections.abc import Iterable

from matchcast.queries.extraction_sql import TEAM_SOG_FEATURES
from matchcast.queries.feed_sql import SNAPSHOT_FEATURES
from matchcast.queries.markets_sql import (
    BTTS_PROBABILITY,
    ONE_TEAM_SCORES_PROBABILITY,
    binary_confidence_sql,
    over_probability_sql,
    goal_range_sql,
)
from matchcast.queries.preparation_sql import imputed_archive_sql, get_measure_columns
from matchcast.schemas import HALFTIME_DIFFERENCES, LIVE_STATISTICS

_LIVE_FEATURES = (*LIVE_STATISTICS, *HALFTIME_DIFFERENCES)
_ARCHIVE_MODELS = {
    "team_outcome": "('match_outcome', 'corners', 'yellow_cards', 'red_cards')",
    "team_sog": "('total_goals', 'goals_distribution')",
    "player_sog": "('player_sog')",
}
_DIFFERENCES_SELECT_LIST = ", ".join(
    f"{column[:-4]}home - {column[:-4]}away AS {column}"
    for column in HALFTIME_DIFFERENCES
)
_FAVOURITE_OUTCOME = """CASE greatest(home, draw, away)
    WHEN home THEN 'HOME' WHEN draw THEN 'DRAW' WHEN away THEN 'AWAY' END"""
_AVAILABLE_MARKETS = """(
    SELECT model FROM model_terms WHERE model IN ('match_outcome', 'total_goals', 'corners')
    UNION
    SELECT 'cards' FROM model_terms WHERE model IN ('yellow_cards', 'red_cards')
    HAVING count(DISTINCT model) = 2
)"""


def _scaled_feature_sql(features: Iterable[str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{feature}' THEN {feature}::DOUBLE" for feature in features
    )
    return f"""coalesce((CASE feature WHEN 'intercept' THEN 1 {when_clauses}
        WHEN 'competition_type_' || competition_type THEN 1
        ELSE if(starts_with(feature, 'competition_type_'), 0, NULL) END
        - feature_mean) / feature_scale, 0)"""


def _predictions_sql(
    source_sql: str, key_columns: str, features: Iterable[str], models: str = "(model)"
) -> str:
    return f"""(
        SELECT model, class_index, {key_columns},
               CASE WHEN model = 'match_outcome'
                    THEN exp(z) / sum(exp(z)) OVER (PARTITION BY model, {key_columns})
                    WHEN model IN ('corners', 'yellow_cards', 'red_cards') THEN exp(z)
                    ELSE z END AS prediction
        FROM (
            SELECT model, class_index, {key_columns}, sum(weight * {_scaled_feature_sql(features)}) AS z
            FROM {source_sql} JOIN model_terms ON model IN {models}
            GROUP BY ALL
        )
    )"""


def _pivot_predictions_sql(predictions_sql: str, key_columns: str) -> str:
    outputs_by_alias = {
        "home": ("match_outcome", 0),
        "draw": ("match_outcome", 1),
        "away": ("match_outcome", 2),
        "goals": ("total_goals", 0),
        "share": ("goals_distribution", 0),
        "corners": ("corners", 0),
        "yellows": ("yellow_cards", 0),
        "reds": ("red_cards", 0),
    }
    pivot_columns = ", ".join(
        f"max(prediction) FILTER (model = '{model}' AND class_index = {class_index}) AS {alias}"
        for alias, (model, class_index) in outputs_by_alias.items()
    )
    return f"(SELECT {key_columns}, {pivot_columns} FROM {predictions_sql} GROUP BY {key_columns})"


ARCHIVED_ROW_SCORES = "\nUNION ALL\n".join(
    _predictions_sql(
        imputed_archive_sql(granularity),
        "row_id, match_id",
        get_measure_columns(granularity)
        + ["player_id_x_world_cup"] * (granularity == "player_sog"),
        models,
    )
    for granularity, models in _ARCHIVE_MODELS.items()
)

_STORED_OUTPUTS = _pivot_predictions_sql(
    f"""(SELECT *, match_id AS stored_id FROM ({ARCHIVED_ROW_SCORES})
         QUALIFY row_id = min(row_id) OVER (PARTITION BY model, match_id))""",
    "stored_id",
)

HALFTIME_GOALS = f"""
SELECT match_id, competition_type, round(prediction, 4) AS expected_goals,
       round({over_probability_sql("prediction", 2.5)}, 4) AS over_25_probability,
       round(1 - {over_probability_sql("prediction", 2.5)}, 4) AS under_25_probability,
       {goal_range_sql("prediction")} AS most_likely_range,
       {binary_confidence_sql(over_probability_sql("prediction", 2.5))} AS confidence_score, total_goals
FROM ({TEAM_SOG_FEATURES})
LEFT JOIN {_predictions_sql(f"({TEAM_SOG_FEATURES})", "match_id", get_measure_columns("team_sog"),
                        "('total_goals')")} USING (match_id)
"""

_LIVE_DEFAULTS = ", ".join(
    f"if(isfinite(live.{column}), live.{column}, 0) AS {column}"
    for column in LIVE_STATISTICS
)
_LIVE_ROWS = f"""(
    SELECT request_id, market, {_LIVE_DEFAULTS}, {_DIFFERENCES_SELECT_LIST},
           coalesce(live.competition_type, 'Domestic League') AS competition_type
    FROM prediction_requests WHERE channel = 'live'
)"""

LIVE_FEATURE_MATRIX = f"""
SELECT request_id, model, list({_scaled_feature_sql(_LIVE_FEATURES)} ORDER BY feature_no) AS features
FROM {_LIVE_ROWS}
JOIN model_terms ON market = if(model IN ('yellow_cards', 'red_cards'), 'cards', model)
WHERE market IN ('match_outcome', 'total_goals', 'corners', 'cards')
  AND class_index = 0 AND feature <> 'intercept'
GROUP BY ALL
"""


def _responses_sql(requests_sql: str) -> str:
    def when_market_ok(market: str, expr: str) -> str:
        return f"if(status = 'ok' AND market = '{market}', {expr}, NULL)"

    market_lines = {
        "total_goals": ("goals", 2.5),
        "corners": ("corners", 9),
        "cards": ("yellows", 3),
    }
    expected_values = ", ".join(
        when_market_ok(market, mean) for market, (mean, _) in market_lines.items()
    )
    over_probabilities = ", ".join(
        when_market_ok(market, over_probability_sql(*mean_and_line))
        for market, mean_and_line in market_lines.items()
    )
    return f"""
    SELECT request_id, market, status,
           {when_market_ok("match_outcome", "round(home, 4)")} AS home_win_probability,
           {when_market_ok("match_outcome", "round(draw, 4)")} AS draw_probability,
           {when_market_ok("match_outcome", "round(away, 4)")} AS away_win_probability,
           {when_market_ok("match_outcome", _FAVOURITE_OUTCOME)} AS favorite_outcome,
           round(coalesce({expected_values}), 4) AS expected,
           {when_market_ok("cards", "round(reds, 4)")} AS expected_red_cards,
           round(chance, 4) AS over_probability, round(1 - chance, 4) AS under_probability,
           {when_market_ok("total_goals", goal_range_sql("goals"))} AS most_likely_range,
           coalesce({when_market_ok("match_outcome", "round(greatest(home, draw, away), 4)")},
                    {binary_confidence_sql("chance")}) AS confidence_score,
           if(status = 'ok', '1.0.0', NULL) AS model_version
    FROM (SELECT *, coalesce({over_probabilities}) AS chance FROM ({requests_sql}))
    """


LIVE_RESPONSES = _responses_sql(f"""
    SELECT *, if(market IN {_AVAILABLE_MARKETS}, 'ok', 'model_unavailable') AS status
    FROM {_LIVE_ROWS}
    LEFT JOIN {_pivot_predictions_sql(_predictions_sql(_LIVE_ROWS, "request_id", _LIVE_FEATURES), "request_id")}
        USING (request_id)
    """)

STORED_RESPONSES = _responses_sql(rf"""
    SELECT *, CASE WHEN match_id IS NULL THEN 'missing_id'
                   WHEN digits = '' THEN 'invalid_id'
                   WHEN (market IN {_AVAILABLE_MARKETS}) IS NOT TRUE THEN 'model_unavailable'
                   WHEN if(market = 'total_goals', goals, coalesce(home, corners, reds)) IS NULL
                   THEN 'not_found'
                   ELSE 'ok' END AS status
    FROM (
        SELECT *, regexp_extract(match_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS digits
        FROM prediction_requests WHERE channel = 'stored'
    )
    LEFT JOIN {_STORED_OUTPUTS} ON try_cast(digits AS BIGINT) = stored_id
    """)

GATEWAY_ANSWERS = rf"""
SELECT request_id, status,
       CASE status WHEN 'model' THEN '1.0.0' WHEN 'fallback' THEN 'stub-v1.0' END AS model_version,
       round(numbers[1], 4) AS confidence_score, round(numbers[2], 4) AS value_1,
       round(numbers[3], 4) AS value_2, round(numbers[4], 4) AS value_3
FROM (
    SELECT request_id,
           CASE market
               WHEN 'MATCH_OUTCOME' THEN [greatest(home, draw, away), home, draw, away]
               WHEN 'TOTAL_GOALS' THEN [{binary_confidence_sql(over_probability_sql("goals", 2.5))}, goals,
                                        {over_probability_sql("goals", 2.5)}, {over_probability_sql("goals", 3.5)}]
               WHEN 'BTTS' THEN [{binary_confidence_sql(BTTS_PROBABILITY)}, {BTTS_PROBABILITY}, {ONE_TEAM_SCORES_PROBABILITY}]
           END AS modelled,
           CASE WHEN placeholder IS NULL THEN 'unknown_market'
                WHEN regexp_full_match(match_id, '[A-Za-z0-9-]{{3,50}}') IS NOT TRUE
                THEN 'invalid_id'
                WHEN modelled[1] IS NOT NULL THEN 'model'
                ELSE 'fallback' END AS status,
           CASE status WHEN 'model' THEN modelled WHEN 'fallback' THEN placeholder END AS numbers
    FROM prediction_requests
    LEFT JOIN (
        VALUES ('MATCH_OUTCOME', [0.75, 0.75, 0.15, 0.10]::DOUBLE[]),
               ('TEAM_SOG', [0.70, 5.2, 3.8]),
               ('TOTAL_GOALS', [0.68, 2.6, 0.61, 0.32]),
               ('BTTS', [0.72, 0.58, 0.31]),
               ('CORNER_COUNT', [0.65, 10.4, 0.55]),
               ('PLAYER_PERFORMANCE', [0.60, 0.34, 0.22, 7.8])
    ) placeholders(market, placeholder) USING (market)
    LEFT JOIN {_STORED_OUTPUTS}
        ON try_cast(regexp_extract(match_id, '^-?\d+$') AS BIGINT) = stored_id
    WHERE channel = 'gateway'
)
"""

_FEED_ROWS = f"""(
    SELECT *, {_DIFFERENCES_SELECT_LIST} FROM ({SNAPSHOT_FEATURES})
    WHERE status = 'ok' AND (SELECT count(*) FROM {_AVAILABLE_MARKETS}) = 4
)"""
FEED_PREDICTIONS = f"""
SELECT snapshot_id, fi, if(status = 'ok' AND goals IS NULL, 'model_unavailable', status) AS status,
       round(home, 4) AS home_win_probability, round(draw, 4) AS draw_probability,
       round(away, 4) AS away_win_probability, {_FAVOURITE_OUTCOME} AS favorite_outcome,
       round(goals, 4) AS expected_goals, round({over_probability_sql("goals", 2.5)}, 4) AS over_25_probability,
       round(corners, 4) AS expected_corners,
       round({over_probability_sql("corners", 9)}, 4) AS over_9_probability,
       round(yellows, 4) AS expected_yellow_cards, round(reds, 4) AS expected_red_cards,
       round({over_probability_sql("yellows", 3)}, 4) AS over_3_yellow_probability
FROM feed_snapshots
JOIN ({SNAPSHOT_FEATURES}) USING (snapshot_id)
LEFT JOIN {_pivot_predictions_sql(_predictions_sql(_FEED_ROWS, "snapshot_id", _LIVE_FEATURES), "snapshot_id")}
    USING (snapshot_id)
"""
