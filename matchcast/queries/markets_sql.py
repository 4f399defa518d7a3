"""DuckDB SQL for the market queries."""

import math

HAS_THREE_FINITE_PROBABILITIES = """(len(probabilities) = 3 AND isfinite(probabilities[1])
    AND isfinite(probabilities[2]) AND isfinite(probabilities[3]))"""
PREDICTED_CLASS = "(list_position(probabilities, list_max(probabilities)) - 1)"


def over_probability_sql(mean: str, line: float) -> str:
    """Return SQL for the Poisson probability of exceeding ``line``; null if ``mean`` is null."""
    rate = f"if({mean} < 0.01, 0.01, if({mean} > 1e6, 1e6, {mean}))"
    terms = (f"pow({rate}, {k}) / {math.factorial(k)}" for k in range(int(line) + 1))
    return f"(1 - exp(-{rate}) * ({' + '.join(terms)}))"


def binary_confidence_sql(probability: str) -> str:
    return f"round(greatest({probability}, 1 - {probability}), 4)"


def goal_range_sql(goals: str) -> str:
    return f"""CASE WHEN {goals} < 1.5 THEN '0-1' WHEN {goals} < 3.5 THEN '2-3'
                    WHEN {goals} >= 3.5 THEN '4+' END"""


def _scoring_probability_sql(goal_share: str) -> str:
    return f"(1 - exp(-if(goals < 0.01, 0.01, goals) * {goal_share}))"


_CLAMPED_SHARE = "if(share < 0, 0, if(share > 1, 1, share))"
_HOME_SCORES = _scoring_probability_sql(_CLAMPED_SHARE)
_AWAY_SCORES = _scoring_probability_sql(f"(1 - {_CLAMPED_SHARE})")
BTTS_PROBABILITY = f"({_HOME_SCORES} * {_AWAY_SCORES})"
ONE_TEAM_SCORES_PROBABILITY = (
    f"({_HOME_SCORES} * (1 - {_AWAY_SCORES}) + {_AWAY_SCORES} * (1 - {_HOME_SCORES}))"
)

_CONFIDENCE_BAND = """CASE WHEN confidence_score >= 0.7 THEN 'high'
                WHEN confidence_score >= 0.5 THEN 'medium' ELSE 'low' END"""
_FINITE_OUTPUTS = (
    "(SELECT *, if(isfinite(predicted), predicted, NULL) AS mean FROM model_outputs)"
)
_LATEST_HOLDOUT_OUTPUTS = f"""(
    SELECT * FROM {_FINITE_OUTPUTS} WHERE stage = 'holdout'
    QUALIFY output_id = max(output_id) OVER (PARTITION BY model, example_id)
)"""


def _newest(model: str, alias: str) -> str:
    return f"""(SELECT example_id, mean AS {alias} FROM {_LATEST_HOLDOUT_OUTPUTS}
                WHERE model = '{model}' AND mean IS NOT NULL)"""


OUTCOME_MARKET = f"""
SELECT output_id,
       CASE WHEN shown IS NULL THEN 'malformed'
            WHEN round(abs(list_sum(shown) - 1), 6) > 0.001 THEN 'bad_sum' ELSE 'ok' END AS status,
       shown[1] AS home_win_probability, shown[2] AS draw_probability,
       shown[3] AS away_win_probability,
       if(status = 'ok', ['HOME', 'DRAW', 'AWAY'][{PREDICTED_CLASS} + 1], NULL) AS favorite_outcome,
       if(status = 'ok', list_max(shown), NULL) AS confidence_score
FROM (
    SELECT *,
           if({HAS_THREE_FINITE_PROBABILITIES}, list_transform(probabilities, lambda p: round(p, 4)), NULL) AS shown
    FROM model_outputs WHERE model = 'match_outcome'
)
"""

GOALS_MARKET = f"""
SELECT output_id, round(mean, 4) AS expected_goals,
       round({over_probability_sql("mean", 2.5)}, 4) AS over_25_probability,
       round(1 - {over_probability_sql("mean", 2.5)}, 4) AS under_25_probability,
       round({over_probability_sql("mean", 3.5)}, 4) AS over_35_probability,
       {goal_range_sql("mean")} AS most_likely_range,
       {binary_confidence_sql(over_probability_sql("mean", 2.5))} AS confidence_score
FROM {_FINITE_OUTPUTS} WHERE model = 'total_goals'
"""

CORNERS_MARKET = f"""
SELECT output_id, round(mean, 4) AS expected_corners,
       round({over_probability_sql("mean", 9)}, 4) AS over_9_probability,
       round(1 - {over_probability_sql("mean", 9)}, 4) AS under_9_probability,
       {binary_confidence_sql(over_probability_sql("mean", 9))} AS confidence_score
FROM {_FINITE_OUTPUTS} WHERE model = 'corners'
"""

CARDS_MARKET = f"""
SELECT example_id, round(yellows, 4) AS expected_yellow_cards, round(reds, 4) AS expected_red_cards,
       round({over_probability_sql("yellows", 3)}, 4) AS over_3_yellow_probability,
       round(1 - {over_probability_sql("yellows", 3)}, 4) AS under_3_yellow_probability,
       {binary_confidence_sql(over_probability_sql("yellows", 3))} AS confidence_score
FROM {_newest("yellow_cards", "yellows")} JOIN {_newest("red_cards", "reds")} USING (example_id)
"""

BTTS_MARKET = f"""
SELECT example_id, round({BTTS_PROBABILITY}, 4) AS btts_probability,
       round({ONE_TEAM_SCORES_PROBABILITY}, 4) AS one_team_only_probability,
       round(exp(-greatest(goals, 0.01)), 4) AS no_goal_probability,
       {binary_confidence_sql(BTTS_PROBABILITY)} AS confidence_score
FROM {_newest("total_goals", "goals")}
JOIN {_newest("goals_distribution", "share")} USING (example_id)
"""


def _fields(prediction_type: str, market_sql: str, unpivot_columns: str) -> str:
    return f"""
    SELECT example_id, '{prediction_type}' AS prediction_type, field, field_value, confidence_score
    FROM (SELECT example_id, confidence_score, {unpivot_columns} FROM {market_sql})
    UNPIVOT (field_value FOR field IN ({unpivot_columns}))
    WHERE confidence_score IS NOT NULL
    """


def _join_latest_outputs_sql(market_sql: str) -> str:
    return f"({market_sql}) JOIN {_LATEST_HOLDOUT_OUTPUTS} USING (output_id)"


# Excludes generated_at, which differs between runs.
PREDICTION_ENVELOPE_FIELDS = f"""
SELECT *, {_CONFIDENCE_BAND} AS confidence_band, '1.0.0' AS model_version
FROM (
    {_fields("MATCH_OUTCOME", _join_latest_outputs_sql(OUTCOME_MARKET),
             "home_win_probability, draw_probability, away_win_probability")}
    UNION ALL {_fields("TOTAL_GOALS", _join_latest_outputs_sql(GOALS_MARKET),
                       "expected_goals, over_25_probability, over_35_probability")}
    UNION ALL {_fields("CORNER_COUNT", _join_latest_outputs_sql(CORNERS_MARKET),
                       "expected_corners, over_9_probability")}
    UNION ALL {_fields("BTTS", f"({BTTS_MARKET})", "btts_probability, one_team_only_probability")}
)
"""

_OVER_UNDER_BETS = "".join(f"""
    UNION ALL
    SELECT model, actual, {binary_confidence_sql(over_probability_sql("mean", line))},
           (round({over_probability_sql("mean", line)}, 4) > round(1 - {over_probability_sql("mean", line)}, 4))
               = (actual > {line})
    FROM {_FINITE_OUTPUTS} WHERE stage = 'holdout' AND model = '{model}'
    """ for model, line in (("total_goals", 2.5), ("corners", 9), ("yellow_cards", 3)))
MARKET_BACKTEST = f"""
SELECT model, {_CONFIDENCE_BAND} AS band, count(*) AS row_count, count(*) FILTER (hit) AS hits,
       avg(hit::INT) AS hit_rate, avg(confidence_score) AS mean_confidence
FROM (
    SELECT model, actual, confidence_score, {PREDICTED_CLASS} = actual AS hit
    FROM model_outputs JOIN ({OUTCOME_MARKET}) USING (output_id) WHERE stage = 'holdout'
    {_OVER_UNDER_BETS}
)
WHERE isfinite(actual) AND confidence_score IS NOT NULL
GROUP BY ALL
"""
