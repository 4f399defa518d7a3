"""Derive betting markets from raw model outputs.

A market maps output column names to expressions. Counts are modelled as Poisson and values are
rounded only in the final step. A null or non-finite model output makes the whole market null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    exp,
    expm1,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    when,
)

from matchcast.functions.numeric import (
    ROUNDING_SCALE,
    finite_or_null,
    round_to_four_decimals,
    is_finite,
    round_probability,
    to_fixed_point,
)
from matchcast.schemas import OUTCOME_CLASSES

Market = dict[str, Column]

# Over/under betting lines.
GOALS_LINE = 2.5
HIGH_GOALS_LINE = 3.5
CORNERS_LINE = 9
YELLOW_CARDS_LINE = 3

MIN_RATE = 0.01
# High enough that every over probability is 1, low enough that its powers do not overflow.
_MAX_RATE = 10_000.0

PROBABILITY_SUM_TOLERANCE = 0.001

# Inclusive lower bounds of the confidence bands.
HIGH_CONFIDENCE = 0.70
MEDIUM_CONFIDENCE = 0.50


def _clip(value: Column, low: float, high: float) -> Column:
    clipped = least(greatest(value, lit(low)), lit(high))
    return when(F.abs(value) < math.inf, clipped)


def _two_way_confidence(probability: Column) -> Column:
    """Return the probability of the more likely side of a two-way market."""
    return 0.5 + F.abs(probability - 0.5)


def poisson_over_probability(expected: Column, line: float | Column) -> Column:
    """Return the probability that a Poisson count with mean ``expected`` exceeds the line.

    The mean is clipped to at least ``MIN_RATE``. The line must be non-negative. For a constant
    line, the series is unrolled into plain arithmetic.
    """
    rate = _clip(expected, MIN_RATE, _MAX_RATE)

    def add_term(acc: Column, k: int | Column) -> Column:
        return 1.0 + acc * rate * (1 / k)

    if isinstance(line, Column):
        series = aggregate(sequence(floor(line) + 1, lit(1)), lit(0.0), add_term)
    else:
        series = reduce(add_term, range(math.floor(line), 0, -1), lit(1.0))
    return 1.0 - exp(-rate) * series


def most_likely_goal_range(expected: Column) -> Column:
    """Return the most likely range of total goals."""
    goal_range = when(expected < 1.5, "0-1").when(expected < 3.5, "2-3").otherwise("4+")
    return when(is_finite(expected), goal_range)


def confidence_band(confidence: Column) -> Column:
    return (
        when(confidence >= HIGH_CONFIDENCE, "high")
        .when(confidence >= MEDIUM_CONFIDENCE, "medium")
        .when(confidence.isNotNull(), "low")
    )


def has_complete_probabilities(probabilities: Column) -> Column:
    """Check whether an array contains exactly one finite value per outcome class."""
    home, draw, away = (
        is_finite(get(probabilities, k)) for k in range(len(OUTCOME_CLASSES))
    )
    return (size(probabilities) == len(OUTCOME_CLASSES)) & home & draw & away


def class_probabilities(probabilities: Column) -> list[Column]:
    """Split an array into home, draw and away; all null unless ``has_complete_probabilities``."""
    validated = when(has_complete_probabilities(probabilities), probabilities)
    return [get(validated, index) for index in range(len(OUTCOME_CLASSES))]


def predicted_class(probabilities: Column | Sequence[Column]) -> Column:
    """Return the argmax class index (0, 1 or 2), breaking ties by lowest index."""
    prob_array = (
        probabilities if isinstance(probabilities, Column) else array(*probabilities)
    )
    return (array_position(prob_array, array_max(prob_array)) - 1).cast("int")


def class_name(class_index: Column) -> Column:
    return get(lit(list(OUTCOME_CLASSES)), class_index)


def sums_to_one(
    probabilities: Sequence[Column], tolerance: float = PROBABILITY_SUM_TOLERANCE
) -> Column:
    """Check whether the probabilities, rounded as in the output, sum to 1 within the tolerance."""
    total = sum(to_fixed_point(probability) for probability in probabilities)
    return F.abs(total - ROUNDING_SCALE) <= round(tolerance * ROUNDING_SCALE)


def outcome_market(probabilities: Sequence[Column]) -> Market:
    """Build the home/draw/away market.

    Probabilities that do not sum to 1 are still returned, with a null favourite and confidence.
    """
    home, draw, away = probabilities
    is_valid = sums_to_one(probabilities)
    return {
        "home_win_probability": round_to_four_decimals(home),
        "draw_probability": round_to_four_decimals(draw),
        "away_win_probability": round_to_four_decimals(away),
        "favorite_outcome": when(is_valid, class_name(predicted_class(probabilities))),
        "confidence_score": when(
            is_valid, round_to_four_decimals(greatest(home, draw, away))
        ),
    }


def over_under_market(over_probability: Column) -> Market:
    """Build an over/under market from the unrounded probability of exceeding the line."""
    return {
        "over_probability": round_probability(over_probability),
        "under_probability": round_probability(1.0 - over_probability),
        "confidence_score": round_probability(_two_way_confidence(over_probability)),
    }


def count_market(expected: Column, line: float) -> Market:
    """Build an over/under market for any count. A count equal to the line is treated as under."""
    return {
        "expected": round_to_four_decimals(finite_or_null(expected)),
        **over_under_market(poisson_over_probability(expected, line)),
    }


def goals_market(expected: Column) -> Market:
    market = count_market(expected, GOALS_LINE)
    return {
        "expected_goals": market["expected"],
        "over_25_probability": market["over_probability"],
        "under_25_probability": market["under_probability"],
        "over_35_probability": round_to_four_decimals(
            poisson_over_probability(expected, HIGH_GOALS_LINE)
        ),
        "most_likely_range": most_likely_goal_range(expected),
        "confidence_score": market["confidence_score"],
    }


def corners_market(expected: Column) -> Market:
    """Build the corners market. Over 9 means ten or more, so it also covers the 9.5 line."""
    market = count_market(expected, CORNERS_LINE)
    return {
        "expected_corners": market["expected"],
        "over_9_probability": market["over_probability"],
        "under_9_probability": market["under_probability"],
        "confidence_score": market["confidence_score"],
    }


def cards_market(expected_yellows: Column, expected_reds: Column) -> Market:
    """Build the cards market.

    Both model outputs are required, although the over/under probabilities and the confidence
    depend only on yellow cards.
    """
    market = count_market(
        when(is_finite(expected_reds), expected_yellows), YELLOW_CARDS_LINE
    )
    return {
        "expected_yellow_cards": market["expected"],
        "expected_red_cards": when(
            is_finite(expected_yellows),
            round_to_four_decimals(finite_or_null(expected_reds)),
        ),
        "over_3_yellow_probability": market["over_probability"],
        "under_3_yellow_probability": market["under_probability"],
        "confidence_score": market["confidence_score"],
    }


def btts_market(expected_goals: Column, home_share: Column) -> Market:
    """Build the both-teams-to-score market, modelling goals as two independent Poisson counts."""
    goal_rate = _clip(expected_goals, MIN_RATE, math.inf)
    share = _clip(home_share, 0.0, 1.0)
    btts_prob = expm1(-goal_rate * share) * expm1(-goal_rate * (1.0 - share))
    no_goal_prob = exp(-goal_rate)
    return {
        "btts_probability": round_probability(btts_prob),
        "one_team_only_probability": round_probability(1.0 - btts_prob - no_goal_prob),
        "no_goal_probability": round_probability(no_goal_prob),
        "confidence_score": round_probability(_two_way_confidence(btts_prob)),
    }


def select_market_columns(
    market: Market, names: Sequence[str] | None = None
) -> list[Column]:
    """Return a market's expressions, or the named subset, as aliased columns for ``select``."""
    return [market[name].alias(name) for name in names or market]
