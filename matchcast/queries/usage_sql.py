"""DuckDB SQL for the queries on the click log."""

CLICK_REPORT = """
SELECT type, count(*) AS click_count FROM prediction_clicks WHERE type IS NOT NULL GROUP BY type
"""

# Exact distinct counts, which click_session_reach approximates.
EXACT_SESSION_REACH = """
SELECT type, coalesce(day, 'ALL') AS click_day, count(*) AS click_count,
       count(DISTINCT session_id) AS sessions
FROM (SELECT *, strftime(clicked_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS day FROM prediction_clicks)
WHERE type IS NOT NULL
GROUP BY GROUPING SETS ((type, day), (type))
"""
