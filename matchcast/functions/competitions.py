"""Context keys and competition types."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    format_string,
    lit,
    lower,
    regexp_replace,
    when,
)

WORLD_CUP = "World Cup"
DOMESTIC_LEAGUE = "Domestic League"
CONTINENTAL = "Continental"
OTHER = "Other"

# Substrings matched against the lowercased competition name to determine its type.
WORLD_CUP_EXCEPTIONS = ("women", "u20")
LEAGUE_MARKERS = (
    "league",
    "liga",
    "ligue",
    "serie",
    "premier",
    "mls",
    "indian",
    "profesional",
    "north american",
)

# Competition type by context, for feature files that predate the competition_type column.
LEGACY_CONTEXT_TYPES = {"wc2022": WORLD_CUP, "ligue1_2021_2022": DOMESTIC_LEAGUE}

# Contexts that count as a World Cup for the player interaction feature.
WORLD_CUP_CONTEXT_PATTERN = "(?i)wc|world_cup|comp43"


def slugify(text: Column) -> Column:
    """Convert text to a slug of lowercase ASCII letters and digits separated by underscores."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def context_key(
    competition_id: Column,
    season_id: Column,
    competition_name: Column,
    season_name: Column,
) -> Column:
    """Build a filename-safe key for a competition season."""
    return format_string(
        "comp%d_s%d_%s_%s",
        competition_id,
        season_id,
        slugify(competition_name),
        slugify(season_name),
    )


def classify_competition(
    name: Column, league_markers: Sequence[str] = LEAGUE_MARKERS
) -> Column:
    """Derive the competition type from substrings of its name.

    The default markers classify a champions league as a domestic league. The deployed models were
    trained that way, so changing the markers requires retraining.
    """
    lower_name = lower(name)

    def contains_any(substrings: Sequence[str]) -> Column:
        return reduce(or_, map(lower_name.contains, substrings), lit(False))

    return (
        when(
            lower_name.contains("world cup") & ~contains_any(WORLD_CUP_EXCEPTIONS),
            WORLD_CUP,
        )
        .when(contains_any(league_markers), DOMESTIC_LEAGUE)
        .otherwise(CONTINENTAL)
    )


def legacy_competition_type(context: Column) -> Column:
    """Infer the competition type of a legacy feature row from its context key."""
    cases = (
        when(context == key, comp_type)
        for key, comp_type in LEGACY_CONTEXT_TYPES.items()
    )
    return coalesce(*cases, lit(OTHER))


def is_world_cup_context(context: Column) -> Column:
    """Check whether a context matches the World Cup pattern, including women's and youth cups."""
    return coalesce(context.rlike(WORLD_CUP_CONTEXT_PATTERN), lit(False))
