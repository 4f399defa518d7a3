"""Per-match player statistics, pre-match form and the player performance market.

As in the feature tables, all match periods are included and duplicate events are not removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    exp,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from matchcast.functions import events as event
from matchcast.functions.numeric import round_to_four_decimals
from matchcast.operators.extraction import (
    enrich_matches,
    has_scores,
    with_event_details,
)
from matchcast.operators.frames import union_sources
from matchcast.operators.joins import skew_aware_join, approximate_semi_join
from matchcast.sources.workspace import materialize

APPEARANCE_POINTS = 2.0
FANTASY_POINTS = {"goals": 5.0, "assists": 3.0, "sog": 0.5}

FIRST_HALF_INVOLVEMENT = (
    "ht_goals",
    "ht_assists",
    "ht_sog",
    "ht_shots",
    "ht_passes",
    "ht_touches",
    "ht_dribbles",
)
MATCH_TOTALS = tuple(f"ft_{action}" for action in FANTASY_POINTS)
FORM_COLUMNS = ("earlier_matches", *(f"earlier_{action}" for action in FANTASY_POINTS))

# Keeps prices finite when first-half statistics are far outside the training range.
MAX_EXPECTED_COUNT = 100.0

_PLAYER_MATCH_KEY = ["match_id", "player_id"]
_PLAYER_DAY_KEY = ["player_id", "match_date"]


def assists(events: DataFrame, key_passes: DataFrame) -> DataFrame:
    """Return ``ft_assists`` and ``ht_assists`` for each player and match with an assist.

    An assist is a key pass linked to a goal by the same team; extra links for the same pass are
    ignored. It counts for the first half only if both the pass and the goal are in that half.
    Few passes are assists, so an approximate semi-join prefilters them before any shuffle.
    """
    team_events = with_event_details(events).dropna(subset="team")
    pass_hash = xxhash64(
        col("match_id").cast("bigint"), col("pass_index").cast("bigint")
    )
    goals = (
        team_events.filter(event.is_goal())
        .groupBy("match_id", col("event_index").alias("shot_index"), "team")
        .agg(bool_or(event.is_first_half()).alias("early_goal"))
    )
    pass_shot_links = key_passes.select(
        "match_id", "pass_index", "shot_index"
    ).distinct()
    assist_keys = materialize(
        pass_shot_links.join(goals, ["match_id", "shot_index"])
        .groupBy("match_id", "pass_index", "team")
        .agg(bool_or("early_goal").alias("early_goal"))
    )
    passes = team_events.filter(
        event.is_pass() & col("player_id").isNotNull()
    ).withColumns(
        {"pass_index": col("event_index"), "early_pass": event.is_first_half()}
    )
    candidate_passes = approximate_semi_join(
        *(df.withColumn("place", pass_hash) for df in (passes, assist_keys)), "place"
    )
    is_first_half_assist = (col("early_pass") & col("early_goal")).cast("int")
    return (
        candidate_passes.groupBy(*_PLAYER_MATCH_KEY, "pass_index", "team", "early_pass")
        .count()
        .join(assist_keys, ["match_id", "pass_index", "team"])
        .groupBy(*_PLAYER_MATCH_KEY)
        .agg(
            F.sum("count").alias("ft_assists"),
            F.sum(col("count") * is_first_half_assist).alias("ht_assists"),
        )
    )


def compute_player_involvement(
    events: DataFrame,
    matches: DataFrame,
    competitions: DataFrame,
    key_passes: DataFrame,
) -> DataFrame:
    """Compute ``FIRST_HALF_INVOLVEMENT`` and ``MATCH_TOTALS`` per player and catalogued match.

    ``is_finished`` is true once a match has both official scores. Until then its totals may grow.
    """
    actions = {
        "goals": event.is_goal(),
        "sog": event.is_shot_on_target(),
        "shots": event.is_shot(),
        "passes": event.is_pass(),
        "touches": event.is_touch(),
        "dribbles": event.is_completed_dribble(),
    }
    event_flags = {
        **{
            f"ht_{name}": action & event.is_first_half()
            for name, action in actions.items()
        },
        **{f"ft_{name}": actions[name] for name in ("goals", "sog")},
    }
    player_events = (
        with_event_details(events)
        .dropna(subset="player_id")
        .select(
            *_PLAYER_MATCH_KEY,
            *(flag.cast("bigint").alias(name) for name, flag in event_flags.items()),
        )
    )
    count_columns = (*FIRST_HALF_INVOLVEMENT, *MATCH_TOTALS)
    enriched_matches = enrich_matches(matches, competitions).dropna(
        subset="source_context"
    )
    match_columns = (
        "match_date",
        "competition_type",
        has_scores().alias("is_finished"),
    )
    return (
        union_sources([player_events, assists(events, key_passes)])
        .groupBy(*_PLAYER_MATCH_KEY)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .join(enriched_matches.select("match_id", *match_columns), "match_id")
    )


def with_form(involvement: DataFrame, counted: Column) -> DataFrame:
    """Add ``FORM_COLUMNS``: each player's totals over earlier dates' rows matching ``counted``.

    Matches on the same date are unordered, so they are excluded from each other's form. An undated
    match gets zero form and contributes to no other match. Rows are aggregated by date first, so
    each window partition holds at most one row per day.
    """
    form_inputs = dict(zip(FORM_COLUMNS, [lit(1), *map(col, MATCH_TOTALS)]))
    player_window = Window.partitionBy("player_id").orderBy("match_date")
    prior_days_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = (
        F.sum(F.sum(when(counted, value))).over(prior_days_window).alias(name)
        for name, value in form_inputs.items()
    )
    daily_form = materialize(
        involvement.dropna(subset="match_date")
        .groupBy(*_PLAYER_DAY_KEY)
        .agg(*running_totals)
    )
    return skew_aware_join(
        involvement, daily_form, _PLAYER_DAY_KEY, spread_by="match_id"
    ).fillna(0, list(FORM_COLUMNS))


def fantasy_score(counts: dict[str, Column]) -> Column:
    """Return the appearance points plus the action counts weighted by ``FANTASY_POINTS``."""
    return APPEARANCE_POINTS + sum(
        FANTASY_POINTS[name] * count for name, count in counts.items()
    )


def build_performance_market(
    first_half_stats: DataFrame, remaining_means: dict[str, Column]
) -> DataFrame:
    """Add ``score_probability``, ``assist_probability`` and ``expected_fantasy_score``.

    First-half counts are observed. Counts for the rest of the match are modelled as Poisson, with
    each action's mean taken from ``remaining_means``.
    """
    capped_means = {
        action: least(remaining_means[action], lit(MAX_EXPECTED_COUNT))
        for action in FANTASY_POINTS
    }

    def probability_of_at_least_one(action: str) -> Column:
        return when(col(f"ht_{action}") > 0, 1.0).otherwise(
            1 - exp(-capped_means[action])
        )

    expected_totals = {
        action: col(f"ht_{action}") + mean for action, mean in capped_means.items()
    }
    return first_half_stats.withColumns(
        {
            "score_probability": round_to_four_decimals(
                probability_of_at_least_one("goals")
            ),
            "assist_probability": round_to_four_decimals(
                probability_of_at_least_one("assists")
            ),
            "expected_fantasy_score": round_to_four_decimals(
                fantasy_score(expected_totals)
            ),
        }
    )
