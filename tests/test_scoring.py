"""Tests for request, gateway and feed scoring, using models simple enough to verify by hand."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, struct

from matchcast.models.linear import load_linear_models
from matchcast.operators import gateway, requests, scoring
from matchcast.operators.frames import create_local_dataframe
from matchcast.queries.scoring import read_deployed_models, build_raw_feature_store
from matchcast.schemas import (
    LIVE_STATISTICS,
    REQUEST_SCHEMA,
    SNAPSHOT_SCHEMA,
    TERM_SCHEMA,
)
from matchcast.sources.tables import read_archive
from tests.samples import make_simple_model_terms
from tests.support import assert_same_rows, collect_sorted_rows

NOW = datetime(2024, 5, 1, tzinfo=UTC)


def load_models_without(spark, *excluded_models):
    terms = [
        term for term in make_simple_model_terms() if term[0] not in excluded_models
    ]
    return load_linear_models(create_local_dataframe(spark, terms, TERM_SCHEMA))


def create_requests_df(spark, channel, request_pairs):
    """Build a requests DataFrame from (market, match ID) or (market, live statistics) pairs."""
    rows = [
        (
            (request_id, NOW, channel, market, None, None, payload)
            if channel == "live"
            else (request_id, NOW, channel, market, payload, "ignored", None)
        )
        for request_id, (market, payload) in enumerate(request_pairs)
    ]
    return create_local_dataframe(spark, rows, REQUEST_SCHEMA)


@pytest.fixture
def store(spark):
    return create_local_dataframe(
        spark,
        [
            ("team_sog", 123, "Other", 1.0, None),
            ("team_outcome", 123, "Other", None, 0.0),
            ("team_outcome", -456, "Other", None, -2.0),
        ],
        "granularity string, match_id bigint, competition_type string, "
        "ht_goals_home double, ht_goals_diff double",
    )


def test_stored_requests_get_first_applicable_status(spark, store):
    cases = [
        ("nonsense", None, "missing_id"),
        ("nonsense", "abc", "invalid_id"),
        ("total_goals", "", "invalid_id"),
        ("total_goals", "123.0", "invalid_id"),
        ("total_goals", "１２３", "invalid_id"),
        ("nonsense", "999", "model_unavailable"),
        (None, "123", "model_unavailable"),
        ("cards", "123", "model_unavailable"),
        ("total_goals", "-456", "not_found"),
        ("total_goals", "9" * 40, "not_found"),
        ("match_outcome", "-456", "ok"),
        ("total_goals", "\x0b +" + "0" * 30 + "123\n", "ok"),
    ]
    requests_df = create_requests_df(spark, "stored", [case[:2] for case in cases])
    responses = requests.answer_stored_requests(
        requests_df, store, load_models_without(spark, "red_cards")
    )
    *rejected, outcome, goals = rows = sorted(responses.collect())
    assert [row.status for row in rows] == [status for *_, status in cases]
    assert {value for row in rejected for value in row[4:]} == {None}
    assert (outcome.favorite_outcome, outcome.confidence_score) == ("AWAY", 0.8668)
    assert (goals.expected, goals.over_probability, goals.most_likely_range) == (
        2.7,
        0.5064,
        "2-3",
    )
    assert (goals.model_version, goals.favorite_outcome, outcome.expected) == (
        "1.0.0",
        None,
        None,
    )


def test_live_requests_apply_defaults_and_handle_extreme_values(spark):
    request_pairs = [
        ("total_goals", None),
        ("total_goals", {"ht_goals_home": math.nan, "competition_type": "world cup"}),
        ("total_goals", {"ht_goals_home": 3.0, "competition_type": "World Cup"}),
        ("cards", {}),
        ("corners", {"ht_corners_home": 1e9}),
        ("match_outcome", {"ht_goals_home": 1e9}),
    ]
    responses = requests.answer_live_requests(
        create_requests_df(spark, "live", request_pairs), load_models_without(spark)
    )
    rows = sorted(responses.collect())
    assert {row.status for row in rows} == {"ok"}
    assert [row.expected for row in rows] == [2.2, 2.2, 4.7, 2.7183, None, None]
    assert (rows[3].expected_red_cards, rows[5].home_win_probability) == (1.0, 1.0)


def test_feature_matrix_follows_training_order(spark):
    terms = [
        *make_simple_model_terms(),
        ("total_goals", 0, 3, "not_in_requests", 5.0, 2.0, 1.0),
    ]
    request_pairs = [
        ("total_goals", {"ht_goals_home": 2.0}),
        ("cards", None),
        ("other", None),
    ]
    matrix = requests.live_feature_matrix(
        create_requests_df(spark, "live", request_pairs),
        load_linear_models(create_local_dataframe(spark, terms[::-1], TERM_SCHEMA)),
    )
    assert collect_sorted_rows(matrix) == [
        (0, "total_goals", [2.0, 0.0, 0.0]),
        (1, "red_cards", []),
        (1, "yellow_cards", []),
    ]


def test_gateway_returns_complete_responses(spark, store):
    cases = [
        ("btts", "123", ("unknown_market", None, None, None, None, None)),
        ("BTTS", "12", ("invalid_id", None, None, None, None, None)),
        ("BTTS", "123\n", ("invalid_id", None, None, None, None, None)),
        ("BTTS", None, ("invalid_id", None, None, None, None, None)),
        ("BTTS", "123", ("fallback", "stub-v1.0", 0.72, 0.58, 0.31, None)),
        ("TOTAL_GOALS", "match-123", ("fallback", "stub-v1.0", 0.68, 2.6, 0.61, 0.32)),
        ("CORNER_COUNT", "123", ("fallback", "stub-v1.0", 0.65, 10.4, 0.55, None)),
        ("TOTAL_GOALS", "123", ("model", "1.0.0", 0.5064, 2.7, 0.5064, 0.2859)),
        ("MATCH_OUTCOME", "-456", ("model", "1.0.0", 0.8668, 0.0159, 0.1173, 0.8668)),
    ]
    requests_df = create_requests_df(spark, "gateway", [case[:2] for case in cases])
    models = load_models_without(spark, "goals_distribution")
    responses = gateway.answer_gateway_requests(requests_df, store, models)
    assert [row[1:] for row in collect_sorted_rows(responses)] == [
        expected for *_, expected in cases
    ]

    corners = gateway.answer_gateway_requests(
        requests_df, store, models, modelled_types=["CORNER_COUNT"]
    )
    assert [
        row[0] for row in collect_sorted_rows(corners.filter("status = 'model'"))
    ] == [6]


def test_scoring_without_models_does_not_raise(spark, store):
    live_df = create_requests_df(spark, "live", [("corners", None)])
    snapshot = (1, "f", None, NOW, '{"success":1,"results":{"a":1}}')
    scored = scoring.score_snapshots(
        create_local_dataframe(spark, [snapshot], SNAPSHOT_SCHEMA), {}
    )
    assert (
        requests.answer_requests(live_df, store, {}).first().status
        == "model_unavailable"
    )
    assert collect_sorted_rows(scored.select("status", "expected_goals")) == [
        ("model_unavailable", None)
    ]
    assert requests.live_feature_matrix(live_df, {}).isEmpty()
    assert scoring.score_rows(store, [], ["match_id"]).isEmpty()


def test_stored_and_live_requests_give_same_response_for_same_match(spark, tiny_tables):
    archive = read_archive(spark, tiny_tables, "team_outcome")
    unique_matches = archive.groupBy("match_id").count().filter("count = 1")
    complete_df = (
        archive.drop("ht_corners_diff").dropna().join(unique_matches, "match_id")
    )
    requests_df = complete_df.select(
        col("row_id").alias("request_id"),
        explode(lit(["match_outcome", "corners", "cards"])).alias("market"),
        col("match_id").cast("string"),
        struct("competition_type", *LIVE_STATISTICS).alias("live"),
    ).withColumn("channel", explode(lit(["stored", "live"])))
    responses = requests.answer_requests(
        requests_df,
        build_raw_feature_store(spark, tiny_tables),
        read_deployed_models(spark, tiny_tables),
    )
    stored, live = (
        responses.filter(col("channel") == c).drop("channel")
        for c in ("stored", "live")
    )
    assert stored.filter("status = 'ok'").count() > 100
    assert_same_rows(stored, live)
