"""Tests for feed payload parsing. All payloads, including the malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime

from matchcast.operators import feed
from matchcast.operators.frames import create_local_dataframe
from matchcast.queries import feed_sql
from matchcast.queries.feed import snapshot_features, snapshot_period_gate
from matchcast.schemas import LIVE_STATISTICS, SNAPSHOT_SCHEMA
from matchcast.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, run_sql


def snapshots(spark, payloads):
    rows = [
        (n, "f", None, datetime(2024, 5, 1, tzinfo=UTC), p)
        for n, p in enumerate(payloads)
    ]
    return create_local_dataframe(spark, rows, SNAPSHOT_SCHEMA)


def collect_payload_features(spark, payloads):
    return sorted(feed.extract_snapshot_features(snapshots(spark, payloads)).collect())


def collect_result_features(spark, results):
    return collect_payload_features(
        spark, [json.dumps({"success": 1, "results": result}) for result in results]
    )


def nonzero(row):
    return {
        name.removeprefix("ht_"): row[name]
        for name in LIVE_STATISTICS
        if row[name] != 0
    }


def test_envelope_statuses_with_default_session_config(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    cases = {
        None: "unavailable",
        "": "unavailable",
        "<html>": "unavailable",
        '{"success":1,"resu': "unavailable",
        '{"success":1,"results":{"a":1}} trailing': "unavailable",
        '{"success":1,"results":{"a":1}},{}': "unavailable",
        '{"success":1,"results":{"a":1}},"end of payload"': "unavailable",
        '{"success":1,"results":{"a":1}},"end of payload"]': "unavailable",
        '{"success":0,"success":1,"results":{"a":1}}': "ok",
        "null": "malformed",
        '[{"success":1}]': "malformed",
        '{"success":0,"results":{"a":1}}': "not_found",
        '{"success":"1","results":{"a":1}}': "not_found",
        '{"results":{"a":1}}': "not_found",
        '{"success":1}': "not_found",
        **{
            f'{{"success":1,"results":{falsy_value}}}': "not_found"
            for falsy_value in ("null", "false", "0", "0.0", '""', "[ ]", "{ }")
        },
        '{"success":1,"results":[{"a":1}]}': "malformed",
        '{"success":1,"results":"{\\"a\\":1}"}': "malformed",
        '{"success":true,"results":{"a":1}}': "ok",
        ' {"results": {"a": null},\n "success": 1.0} ': "ok",
    }
    rows = collect_payload_features(spark, cases)
    assert dict(zip(cases, (row.status for row in rows))) == cases
    rejected_rows = [row for row in rows if row.status != "ok"]
    assert {(r.period, r.has_warning, r.ht_goals_home) for r in rejected_rows} == {
        (None, False, None)
    }


def test_parses_and_validates_period(spark):
    cases = [
        ({"timer": {"q": " HT\t"}}, "HT", "ok", False),
        ({"timer": {"q": 2}}, "2", "outside_window", False),
        ({"timer": {"period": "1H"}}, "1H", "ok", False),
        (
            {"timer": {"q": " ", "period": "HT"}, "time_status": "FT"},
            "FT",
            "outside_window",
            False,
        ),
        ({"timer": {"q": None}, "time_status": "FT"}, "None", "ok", True),
        ({"timer": {"q": "ft"}}, "ft", "ok", True),
        ({"timer": "running", "period": 45}, "45", "ok", False),
        ({"timer": {}, "time_status": "", "period": "FT"}, "", "ok", True),
        ({"other": 1}, "UNKNOWN", "ok", False),
    ]
    rows = collect_result_features(spark, [results for results, *_ in cases])
    assert [(r.period, r.status, r.has_warning) for r in rows] == [
        case[1:] for case in cases
    ]


def test_extracts_statistics_from_each_payload_layout(spark):
    cases = [
        (
            {
                "scores": {"home": "1", "away": "0"},
                "stats": {
                    "home": {"on_target": "3", "off_target": 3},
                    "away": {"fouls": "x"},
                },
            },
            {"goals_home": 1, "shots_home": 6, "sog_home": 3},
        ),
        (
            {
                "score": {"home_score": 2},
                "list": [{"home": {}, "away": {}}],
                "z": {"home": {"corners": 4}, "away": {}},
                "a": {"home": {"corners": 9}, "away": {}},
            },
            {"goals_home": 2, "corners_home": 4},
        ),
        ({"stats": {"home": {"yellow_cards": 1}}}, {"yellow_cards_home": 1}),
        ({"stats": {"away": {"yellow_cards": 1}}}, {}),
        ({"scores": None, "score": {"home": 3}}, {}),
        (
            {"scores": {"home": None, "home_score": 3, "away_score": 1}},
            {"goals_away": 1},
        ),
    ]
    rows = collect_result_features(spark, [results for results, _ in cases])
    assert list(map(nonzero, rows)) == [expected for _, expected in cases]
    assert {row.competition_type for row in rows} == {"Domestic League"}


def test_non_object_team_stats_are_malformed(spark):
    scores_before_stats = {
        "scores": {"home": 1, "away": 0},
        "z": {"home": {}, "away": {}},
    }
    cases = [
        {"stats": {"home": None}},
        {"stats": {"home": {}, "away": []}},
        scores_before_stats,
    ]
    full_time_result = {"period": "FT", "stats": {"home": None}}
    statuses = [
        row.status for row in collect_result_features(spark, [*cases, full_time_result])
    ]
    assert statuses == ["malformed"] * 3 + ["outside_window"]


def test_coerces_numeric_values_and_defaults_invalid_to_zero(spark):
    valid_cases = [
        (" 4 ", 4),
        ("-1", -1),
        ("1e1", 10),
        ("+.5", 0.5),
        (2.5, 2.5),
        (True, 1),
    ]
    invalid_values = [
        "3,0",
        "",
        "5d",
        "NaN",
        "Infinity",
        "1e999",
        "true",
        False,
        None,
        [2],
        {"n": 2},
    ]
    cases = valid_cases + [(value, 0) for value in invalid_values]
    rows = collect_result_features(
        spark, [{"stats": {"home": {"fouls": v}}} for v, _ in cases]
    )
    assert [row.ht_fouls_home for row in rows] == [expected for _, expected in cases]


def test_random_payloads_match_reference_sql(spark, tmp_path):
    rng = random.Random(5)
    leaves = [None, 0, 2, 45, 2.5, "", " ", "3", " 4 ", "x", "HT", "FT", "é", [], {}]
    keys_by_depth = [
        ["timer", "time_status", "period", "scores", "score", "stats", "z", "a"],
        ["q", "period", "home", "away", "home_score", "away_score"],
        ["on_target", "off_target", "fouls", "corners", "yellow_cards"],
    ]

    def generate_value(depth):
        if depth == len(keys_by_depth) or rng.random() < 0.2:
            return rng.choice(leaves)
        keys = rng.sample(keys_by_depth[depth], rng.randint(1, 5))
        text_keys = {"q", "period", "time_status"}
        return {
            k: rng.choice(leaves) if k in text_keys else generate_value(depth + 1)
            for k in keys
        }

    edge_cases = ["[" * 900 + "]" * 900, "9" * 400, "1e999", "-0.0", "0." + "1" * 60]
    payloads = [
        json.dumps({"success": 1, "results": generate_value(0)}) for _ in range(1500)
    ]
    payloads += [
        '{"success":1,"results":{"stats":{"home":{"fouls":%s}}}}' % value
        for value in edge_cases
    ]
    snapshots(spark, payloads).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    for query, sql in [
        (snapshot_period_gate, feed_sql.SNAPSHOT_PERIOD_GATE),
        (snapshot_features, feed_sql.SNAPSHOT_FEATURES),
    ]:
        assert_same_rows(query(spark, str(tmp_path)), run_sql(sql, str(tmp_path)))


def test_status_filter_does_not_reparse_json(spark, tiny_tables):
    features_df = feed.extract_snapshot_features(
        read_table(spark, tiny_tables, "feed_snapshots")
    )
    assert get_physical_plan(features_df.filter(feed.is_ok())).count("parseJson") == 1
