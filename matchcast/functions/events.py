"""Predicates for classifying match events.

Comparisons are case- and whitespace-sensitive. Null inputs evaluate to false, so no flag is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Event field values used in the definitions of the statistics.
ON_TARGET_OUTCOMES = ("Goal", "Saved", "Saved To Post")
YELLOW_CARDS = ("Yellow Card", "Second Yellow")
RED_CARD = "Red Card"

CARD_COLUMNS = {"foul": "foul_committed_card", "behaviour": "bad_behaviour_card"}


def _is_in(column: str, *values: str | int) -> Column:
    return coalesce(col(column).isin(*values), lit(False))


def is_first_half() -> Column:
    return _is_in("period", 1)


def is_side(side: str) -> Column:
    """Check whether the event belongs to the ``home`` or ``away`` team; it may match neither."""
    return coalesce(col("team") == col(f"{side}_team"), lit(False))


def is_shot() -> Column:
    return _is_in("type", "Shot")


def is_shot_on_target() -> Column:
    return is_shot() & _is_in("shot_outcome", *ON_TARGET_OUTCOMES)


def is_goal() -> Column:
    return is_shot() & _is_in("shot_outcome", "Goal")


def is_foul() -> Column:
    return _is_in("type", "Foul Committed")


def is_pass() -> Column:
    return _is_in("type", "Pass")


def is_corner() -> Column:
    return is_pass() & _is_in("pass_type", "Corner")


def is_touch() -> Column:
    return _is_in("type", "Carry")


def is_completed_dribble() -> Column:
    return _is_in("type", "Dribble") & _is_in("dribble_outcome", "Complete")


def is_yellow(card_column: str) -> Column:
    """Check for a yellow card. A second yellow counts as a yellow, never as a red."""
    return _is_in(card_column, *YELLOW_CARDS)


def is_red(card_column: str) -> Column:
    return _is_in(card_column, RED_CARD)


def yellow_cards() -> Column:
    """Count the yellow cards in an event, at most one per card column."""
    return sum(is_yellow(column).cast("int") for column in CARD_COLUMNS.values())


def red_cards() -> Column:
    """Count the red cards in an event, at most one per card column."""
    return sum(is_red(column).cast("int") for column in CARD_COLUMNS.values())
