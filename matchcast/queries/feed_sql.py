"""DuckDB SQL for the live feed queries."""

from matchcast.schemas import LIVE_STATISTICS


def _resolve_json_path_sql(document: str, primary_path: str, fallback_path: str) -> str:
    """Build SQL that returns ``primary_path`` if it exists in the document, else ``fallback_path``."""
    return f"if(json_exists({document}, '{primary_path}'), '{primary_path}', '{fallback_path}')"


def _json_text_sql(primary_path: str, fallback_path: str) -> str:
    path = _resolve_json_path_sql("results", primary_path, fallback_path)
    return rf"""if(json_type(results, {path}) = 'NULL', 'None',
                   regexp_replace(results ->> {path}, '^\s+|\s+$', '', 'g'))"""


def _json_number_sql(document: str, path: str) -> str:
    value = f"try_cast({document} ->> {path} AS DOUBLE)"
    return f"""CASE WHEN ({document} -> {path})::VARCHAR = 'true' THEN 1
                    WHEN isfinite({value}) THEN {value} ELSE 0 END"""


def _statistic_sql(column: str) -> str:
    statistic, side = column.removeprefix("ht_").rsplit("_", 1)
    if statistic == "goals":
        return _json_number_sql(
            "board", _resolve_json_path_sql("board", f"$.{side}", f"$.{side}_score")
        )
    keys = {"shots": ["on_target", "off_target"], "sog": ["on_target"]}.get(
        statistic, [statistic]
    )
    return " + ".join(_json_number_sql("block", f"'$.{side}.{key}'") for key in keys)


_GATED_SNAPSHOTS = f"""(
    SELECT * REPLACE (
               if(period IN ('2', '2H', 'FT', 'ET', 'P'), 'outside_window', status) AS status)
    FROM (
        SELECT *, if(status = 'ok', coalesce(nullif({_json_text_sql("$.timer.q", "$.timer.period")}, ''),
                                             {_json_text_sql("$.time_status", "$.period")}, 'UNKNOWN'),
                     NULL) AS period
        FROM (
            SELECT *, document -> '$.results' AS results,
                   CASE WHEN document IS NULL THEN 'unavailable'
                        WHEN json_type(document) <> 'OBJECT' THEN 'malformed'
                        WHEN coalesce((document -> '$.success')::VARCHAR, '')
                             NOT IN ('1', '1.0', 'true') THEN 'not_found'
                        WHEN coalesce(results::VARCHAR, 'null')
                             IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}') THEN 'not_found'
                        WHEN json_type(results) <> 'OBJECT' THEN 'malformed'
                        ELSE 'ok' END AS status
            FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM feed_snapshots)
        )
    )
)"""

SNAPSHOT_PERIOD_GATE = f"""
SELECT snapshot_id, status, period,
       status = 'ok' AND period NOT IN ('1', 'HT', '1H', '45', 'UNKNOWN') AS has_warning
FROM {_GATED_SNAPSHOTS}
"""

_STATISTICS_SELECT_LIST = ", ".join(
    f"if(status = 'ok', {_statistic_sql(name)}, NULL) AS {name}"
    for name in LIVE_STATISTICS
)
SNAPSHOT_FEATURES = f"""
SELECT snapshot_id, status, coalesce(competition_type, 'Domestic League') AS competition_type,
       {_STATISTICS_SELECT_LIST}
FROM (
    SELECT * REPLACE (
               if(status = 'ok' AND (json_type(block, '$.home') <> 'OBJECT'
                                     OR json_type(block, '$.away') <> 'OBJECT'),
                  'malformed', status) AS status)
    FROM (
        SELECT *, results -> {_resolve_json_path_sql("results", "$.scores", "$.score")} AS board,
               if(json_exists(results, '$.stats.home'), results -> '$.stats',
                  list_filter(json_extract(results, '$.*'), lambda member:
                      json_exists(member, '$.home') AND json_exists(member, '$.away'))[1]) AS block
        FROM {_GATED_SNAPSHOTS}
    )
)
"""

_FEATURE_SHIFTS = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS feature, *, (live_mean - train_mean) / nullif(train_std, 0) AS shift
    FROM (SELECT count({name}) AS live_rows, avg({name}) AS live_mean FROM at_break)
    POSITIONAL JOIN (
        SELECT count({name}) AS train_rows, avg({name}) AS train_mean,
               stddev_pop({name}) AS train_std
        FROM outcome_archive
    )
    """ for name in LIVE_STATISTICS)
LIVE_FEATURE_SKEW = f"""
WITH at_break AS MATERIALIZED (
    SELECT features.*
    FROM ({SNAPSHOT_FEATURES}) features
    JOIN ({SNAPSHOT_PERIOD_GATE}) USING (snapshot_id)
    JOIN feed_snapshots USING (snapshot_id)
    WHERE features.status = 'ok' AND period IN ('HT', '45')
    QUALIFY row_number() OVER (PARTITION BY fi ORDER BY ts DESC, snapshot_id DESC) = 1
)
{_FEATURE_SHIFTS}
"""
