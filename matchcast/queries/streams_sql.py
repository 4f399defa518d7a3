"""DuckDB SQL for the final tables of streaming queries that have no batch equivalent."""

from matchcast.queries.scoring_sql import (
    FEED_PREDICTIONS,
    LIVE_RESPONSES,
    STORED_RESPONSES,
)

LATEST_PREDICTIONS = f"""
SELECT fi, snapshot_id, ts, * EXCLUDE (fi, snapshot_id, ts, status)
FROM ({FEED_PREDICTIONS}) JOIN (SELECT snapshot_id, ts FROM feed_snapshots) USING (snapshot_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY fi ORDER BY ts DESC, snapshot_id DESC) = 1
"""

ALL_RESPONSES = f"""
SELECT request_id, 'stored' AS channel, * EXCLUDE (request_id) FROM ({STORED_RESPONSES})
UNION ALL
SELECT request_id, 'live', * EXCLUDE (request_id) FROM ({LIVE_RESPONSES})
"""

ACTIVE_FIXTURES = f"""
SELECT fi, last_polled_at, ts, * EXCLUDE (fi, last_polled_at, ts)
FROM (SELECT fi, max(ts) AS last_polled_at FROM feed_snapshots GROUP BY fi)
LEFT JOIN ({LATEST_PREDICTIONS}) USING (fi)
QUALIFY last_polled_at >= list_min(max(last_polled_at, 2) OVER ()) - INTERVAL 30 MINUTE
"""
