"""Tests for building betting markets from model outputs."""

import math

import pytest
from pyspark.sql.functions import lit

from matchcast.functions import markets as formulas
from matchcast.operators import markets
from matchcast.queries.markets import prediction_phrases
from tests.samples import create_logged_outputs_df
from tests.support import collect_by_key, collect_sorted_rows


def evaluate(spark, expressions):
    return list(spark.range(1).select(*expressions).first())


def test_over_probabilities_match_known_values(spark):
    # Each case is (expected count, betting line, over probability).
    cases = [
        (2.4532, 2.5, 0.4441),
        (7.3398, 9, 0.2056),
        (4.0391, 3, 0.5741),
        (2.5961, 2.5, 0.4806),
        (10.8014, 9, 0.6376),
        (5.3087, 3, 0.7757),
        (2.7, 2.5, 0.5064),
        (2.7, 9, 0.0005),
    ]
    count_markets = (formulas.count_market(lit(mean), line) for mean, line, _ in cases)
    over_cols = (market["over_probability"] for market in count_markets)
    assert evaluate(spark, over_cols) == [expected for *_, expected in cases]


@pytest.mark.parametrize(("mean", "line"), [(28.0, 30.5), (0.7, 0.5)])
def test_scalar_and_column_lines_match_poisson_cdf(spark, mean, line):
    under_probability = sum(
        math.exp(-mean) * mean**k / math.factorial(k) for k in range(math.ceil(line))
    )
    over_cols = [
        formulas.poisson_over_probability(lit(mean), line_arg)
        for line_arg in (line, lit(line))
    ]
    assert evaluate(spark, over_cols) == pytest.approx([1 - under_probability] * 2)


def test_goal_range_and_confidence_band_boundaries(spark):
    ranges = (
        formulas.most_likely_goal_range(lit(goals))
        for goals in (1.4999, 1.5, 3.4999, 3.5)
    )
    bands = (
        formulas.confidence_band(lit(value)) for value in (0.4999, 0.5, 0.6999, 0.7)
    )
    assert evaluate(spark, ranges) == ["0-1", "2-3", "2-3", "4+"]
    assert evaluate(spark, bands) == ["low", "medium", "medium", "high"]


def test_goals_market_handles_extreme_and_invalid_predictions(spark):
    values = (-0.3, 1e300, None, math.nan, math.inf)
    outputs_df = create_logged_outputs_df(
        spark, *({"model": "total_goals", "predicted": v} for v in values)
    )
    rows = [
        row[1:] for row in collect_sorted_rows(markets.build_goals_market(outputs_df))
    ]
    assert rows[0] == (-0.3, 0.0, 1.0, 0.0, "0-1", 1.0)
    assert rows[1] == (1e300, 1.0, 0.0, 1.0, "4+", 1.0)
    assert set(rows[2:]) == {(None,) * 6}


def test_outcome_market_statuses(spark):
    cases = [
        ([0.4, 0.4, 0.2], "ok", "HOME"),
        ([0.40001, 0.40002, 0.19997], "ok", "DRAW"),
        ([0.3, 0.3, 0.401], "ok", "AWAY"),
        ([0.3, 0.3, 0.4011], "bad_sum", None),
        ([0.5, 0.5], "malformed", None),
        ([0.5, 0.5, 0.0, 0.0], "malformed", None),
        ([0.5, None, 0.5], "malformed", None),
        ([0.5, math.nan, 0.5], "malformed", None),
        (None, "malformed", None),
    ]
    rows = (
        {"model": "match_outcome", "probabilities": probabilities}
        for probabilities, *_ in cases
    )
    market = (
        markets.build_outcome_market(create_logged_outputs_df(spark, *rows))
        .sort("output_id")
        .collect()
    )
    assert [(row.status, row.favorite_outcome) for row in market] == [
        c[1:] for c in cases
    ]
    assert (market[3].away_win_probability, market[3].confidence_score) == (
        0.4011,
        None,
    )
    assert market[4].home_win_probability is None


def test_cards_market_does_not_fall_back_to_older_outputs(spark):
    outputs_df = create_logged_outputs_df(
        spark,
        *(
            {"model": "yellow_cards", "example_id": n, "predicted": 2.7}
            for n in (1, 2, 3)
        ),
        *({"model": "red_cards", "example_id": n, "predicted": 0.5} for n in (1, 2)),
        {"model": "red_cards", "example_id": 1, "predicted": -0.1},
        {"model": "red_cards", "example_id": 2},
    )
    assert collect_sorted_rows(markets.build_cards_market(outputs_df)) == [
        (1, 2.7, -0.1, 0.2859, 0.7141, 0.7141)
    ]


def test_btts_clips_goal_share_and_probabilities_sum_to_one(spark):
    outputs_df = create_logged_outputs_df(
        spark,
        *({"model": "total_goals", "example_id": n, "predicted": 2.0} for n in (1, 2)),
        {"model": "goals_distribution", "example_id": 1, "predicted": 0.5},
        {"model": "goals_distribution", "example_id": 2, "predicted": 1.2},
    )
    assert collect_sorted_rows(markets.build_btts_market(outputs_df)) == [
        (1, 0.3996, 0.4651, 0.1353, 0.6004),
        (2, 0.0, 0.8647, 0.1353, 1.0),
    ]


def test_envelopes_nest_fields_and_use_goal_specific_phrases(spark):
    outputs_df = create_logged_outputs_df(
        spark,
        {"model": "total_goals", "example_id": 1, "predicted": 0.5},
        {"model": "corners", "example_id": 1, "predicted": 2.7},
    )
    rows = collect_by_key(
        markets.with_phrases(markets.build_prediction_envelopes(outputs_df)),
        "prediction_type",
    )
    assert rows["CORNER_COUNT"].data == {
        "expected_corners": 2.7,
        "over_9_probability": 0.0005,
    }
    assert {
        prediction_type: (row.confidence_band, row.phrase)
        for prediction_type, row in rows.items()
    } == {
        "CORNER_COUNT": ("high", markets.CONFIDENCE_PHRASES["high"]),
        "TOTAL_GOALS": ("high", markets.GOALS_PHRASES["low"]),
    }


def test_every_sample_prediction_has_a_phrase(spark, tiny_tables):
    rows = collect_by_key(
        prediction_phrases(spark, tiny_tables), "example_id", "prediction_type"
    )
    phrases = {*markets.CONFIDENCE_PHRASES.values(), *markets.GOALS_PHRASES.values()}
    assert {row.phrase for row in rows.values()} == phrases


def test_backtest_treats_count_equal_to_line_as_under(spark):
    rows = ({"predicted": 2.7, "actual": actual} for actual in (9.0, 10.0, 3.0, None))
    (result,) = markets.backtest_markets(
        create_logged_outputs_df(spark, *rows, {"actual": 1.0})
    ).collect()
    assert (result.band, result.row_count, result.hits) == ("high", 3, 2)
