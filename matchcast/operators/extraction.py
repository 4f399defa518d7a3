"""Extract the three feature tables from match events.

Events are pre-aggregated before any join. Only the counts are shuffled and joined to the
matches, so neither a very large match nor a hot team key overloads a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from matchcast.functions import events as event
from matchcast.functions.competitions import classify_competition, context_key
from matchcast.operators.frames import with_missing_columns
from matchcast.operators.joins import broadcast_if_small, skew_aware_join
from matchcast.schemas import (
    EVENT_DETAIL_COLUMNS,
    FEATURE_COLUMNS,
    PLAYER_SOG,
    SIDES,
    TEAM_OUTCOME,
    TEAM_SOG,
    home_away_columns,
)

SEASON_KEY = ["competition_id", "season_id"]
MATCH_COLUMNS = (
    "match_id",
    "match_date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "source_context",
    "competition_type",
)

_PER_SIDE_STATISTICS = (
    "ht_goals",
    *(
        f"{span}_{action}"
        for action in ("shots", "sog", "fouls", "corners", "yellow_cards")
        for span in ("ht", "ft")
    ),
)
_TOTALLED_ACTIONS = ("goals", "corners", "yellow_cards", "red_cards")
_PLAYER_COUNTS = ("total_sog", "ht_passes", "ht_touches", "ht_dribbles")
MATCH_COUNTS = (
    *home_away_columns(*_PER_SIDE_STATISTICS),
    *(f"total_{name}" for name in _TOTALLED_ACTIONS),
)


def with_event_details(events: DataFrame) -> DataFrame:
    """Add any of the five detail columns that are missing, since a source may omit unused ones."""
    return with_missing_columns(events, dict.fromkeys(EVENT_DETAIL_COLUMNS, "string"))


def with_context(competitions: DataFrame) -> DataFrame:
    """Add ``source_context`` and ``competition_type`` to the competition catalogue."""
    name = col("competition_name")
    key = context_key(col("competition_id"), col("season_id"), name, col("season_name"))
    return competitions.withColumns(
        {"source_context": key, "competition_type": classify_competition(name)}
    )


def get_competition_contexts(competitions: DataFrame) -> DataFrame:
    """Return the context key and competition type of each season in the catalogue."""
    return with_context(competitions).select(
        *SEASON_KEY, "source_context", "competition_type"
    )


def enrich_matches(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Add the context and competition type to each match; both are null for an unknown season."""
    contexts = broadcast_if_small(get_competition_contexts(competitions))
    return matches.join(contexts, SEASON_KEY, "left").select(*MATCH_COLUMNS)


def has_scores() -> Column:
    """Return whether both official scores of a match are non-null."""
    return col("home_score").isNotNull() & col("away_score").isNotNull()


def filter_valid_matches(enriched_matches: DataFrame) -> DataFrame:
    """Keep the enriched matches that have a known season and both scores."""
    return enriched_matches.filter(col("source_context").isNotNull() & has_scores())


def attach_match_context(
    events: DataFrame, matches: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Inner join events to their match's date, teams, context and competition type."""
    match_info = matches.select(
        "match_id", *SEASON_KEY, "match_date", "home_team", "away_team"
    )
    joined = skew_aware_join(
        events, match_info, ["match_id"], spread_by="event_index", how="inner"
    )
    return joined.join(
        broadcast_if_small(get_competition_contexts(competitions)), SEASON_KEY
    )


def flag_events(events_with_teams: DataFrame) -> DataFrame:
    """Add boolean flags for each event's side, half and action type."""
    has_player = col("player_id").isNotNull()
    return with_event_details(events_with_teams).withColumns(
        {
            "is_home": event.is_side("home"),
            "is_away": event.is_side("away"),
            "is_first_half": event.is_first_half(),
            "is_shot": event.is_shot(),
            "is_on_goal": event.is_shot_on_target(),
            "is_goal": event.is_goal(),
            "is_foul": event.is_foul(),
            "is_corner": event.is_corner(),
            "is_player_pass": has_player & event.is_pass(),
            "is_player_touch": has_player & event.is_touch(),
            "is_player_dribble": has_player & event.is_completed_dribble(),
        }
    )


def extract_card_events(events: DataFrame) -> DataFrame:
    """Return one row per card shown. An event with both card columns set yields two rows."""
    cards = [
        struct(lit(origin).alias("origin"), col(name).alias("card"))
        for origin, name in event.CARD_COLUMNS.items()
    ]
    foul_card, behaviour_card = map(col, event.CARD_COLUMNS.values())
    return (
        with_event_details(events)
        .filter(foul_card.isNotNull() | behaviour_card.isNotNull())
        .select("match_id", "event_index", "period", "team", inline(array(*cards)))
        .filter(col("card").isNotNull())
        .withColumns(
            {"is_yellow": event.is_yellow("card"), "is_red": event.is_red("card")}
        )
    )


def count_team_actions(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count first-half actions, full-match actions and ``event_rows`` per match and team name.

    Full-match counts cover every period, including extra time and shoot-outs.
    """
    actions = {
        "goals": event.is_goal(),
        "shots": event.is_shot(),
        "sog": event.is_shot_on_target(),
        "fouls": event.is_foul(),
        "corners": event.is_corner(),
        "yellow_cards": event.yellow_cards(),
        "red_cards": event.red_cards(),
    }
    per_event_counts = with_event_details(events).select(
        "match_id",
        "team",
        *extra_keys,
        event.is_first_half().cast("int").alias("first_half"),
        *(action.cast("int").alias(name) for name, action in actions.items()),
    )
    return per_event_counts.groupBy("match_id", "team", *extra_keys).agg(
        count("*").alias("event_rows"),
        *(F.sum(col(name) * col("first_half")).alias(f"ht_{name}") for name in actions),
        *(F.sum(name).alias(f"ft_{name}") for name in actions),
    )


def count_match_actions(
    team_actions: DataFrame, enriched_matches: DataFrame
) -> DataFrame:
    """Return the metadata and additive ``MATCH_COUNTS`` of each valid match that has events.

    Totals include events with an unmatched or null team name, so they can exceed home plus away.
    """
    side_flags = {side: event.is_side(side).cast("int") for side in SIDES}
    side_sums = [
        F.sum(col(statistic) * side_flags[side]).alias(f"{statistic}_{side}")
        for statistic in _PER_SIDE_STATISTICS
        for side in SIDES
    ]
    totals = [F.sum(f"ft_{name}").alias(f"total_{name}") for name in _TOTALLED_ACTIONS]
    joined = team_actions.join(filter_valid_matches(enriched_matches), "match_id")
    return joined.groupBy(*enriched_matches.columns).agg(*side_sums, *totals)


def add_side_differences(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each named ``<statistic>_diff`` column as home minus away."""
    sides = {name: home_away_columns(name.removesuffix("_diff")) for name in names}
    return df.withColumns(
        {name: col(home) - col(away) for name, (home, away) in sides.items()}
    )


def build_team_outcome_table(match_actions: DataFrame) -> DataFrame:
    """Build ``team_outcome``. Its ``total_goals`` counts scoring shots, not the official score."""
    columns = FEATURE_COLUMNS[TEAM_OUTCOME]
    home = col("home_score")
    away = col("away_score")
    outcome = when(home > away, 0).when(home == away, 1).otherwise(2).cast("bigint")
    diff_columns = [name for name in columns if name.endswith("_diff")]
    return add_side_differences(match_actions, diff_columns).withColumn(
        "outcome", outcome
    )[columns]


def build_team_sog_table(match_actions: DataFrame) -> DataFrame:
    """Build ``team_sog``. Its ``total_goals`` is the official score, including own goals."""
    goals = col("home_score") + col("away_score")
    home_share = when(goals > 0, col("home_score") / goals).otherwise(0.5)
    targets = {"total_goals": goals, "goals_home_frac": home_share}
    return match_actions.withColumns(targets).select(*FEATURE_COLUMNS[TEAM_SOG])


def count_player_actions(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count the player table's actions per match, player ID and player name variant."""
    first_half = event.is_first_half()
    actions = {
        "total_sog": event.is_shot_on_target(),
        "ht_passes": first_half & event.is_pass(),
        "ht_touches": first_half & event.is_touch(),
        "ht_dribbles": first_half & event.is_completed_dribble(),
    }
    # Grouping by the name at this stage lets Spark use a hash aggregate instead of a sort aggregate.
    return (
        with_event_details(events)
        .filter(col("player_id").isNotNull())
        .groupBy("match_id", "player_id", "player", *extra_keys)
        .agg(
            F.min("event_index").alias("first_seen"),
            *(count_if(action).alias(name) for name, action in actions.items()),
        )
    )


def build_player_sog_table(
    player_actions: DataFrame, enriched_matches: DataFrame
) -> DataFrame:
    """Build ``player_sog``, with one row per valid match and player with an event in that match.

    The player name is the first non-null name in the match's events.
    """
    earliest_name = F.min(
        when(col("player").isNotNull(), struct("first_seen", "player"))
    )
    # The aggregation and the join share one shuffle. Pre-aggregation leaves few rows per match.
    by_match = player_actions.repartition("match_id")
    per_player = by_match.groupBy("match_id", "player_id").agg(
        coalesce(earliest_name["player"], lit("")).alias("player_name"),
        *(F.sum(name).alias(name) for name in _PLAYER_COUNTS),
    )
    return per_player.join(filter_valid_matches(enriched_matches), "match_id")[
        FEATURE_COLUMNS[PLAYER_SOG]
    ]


def team_outcome(
    events: DataFrame, matches: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Compute each match's shots, fouls, corners and cards by side and half, totals and result."""
    enriched_matches = enrich_matches(matches, competitions)
    return build_team_outcome_table(
        count_match_actions(count_team_actions(events), enriched_matches)
    )


def team_sog(
    events: DataFrame, matches: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Compute each match's shots and goals by side, official goal total and home goal share."""
    enriched_matches = enrich_matches(matches, competitions)
    return build_team_sog_table(
        count_match_actions(count_team_actions(events), enriched_matches)
    )


def player_sog(
    events: DataFrame, matches: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Compute shots on goal and first-half passes, touches and dribbles per player and match."""
    return build_player_sog_table(
        count_player_actions(events), enrich_matches(matches, competitions)
    )


def rejected_matches(event_counts: DataFrame, enriched_matches: DataFrame) -> DataFrame:
    """Return the matches excluded from all feature tables, with the first rejection reason."""
    return validate_matches(event_counts, enriched_matches).filter(
        col("reason").isNotNull()
    )


def validate_matches(event_counts: DataFrame, enriched_matches: DataFrame) -> DataFrame:
    """Return ``event_rows`` and the rejection ``reason``, if any, for each match in either input."""
    events = event_counts.groupBy("match_id").agg(
        F.sum("event_rows").alias("event_rows")
    )
    reason = (
        when(col("match_id").isNull(), "missing_id")
        .when(col("listed").isNull(), "unlisted_match")
        .when(col("source_context").isNull(), "unknown_season")
        .when(~has_scores(), "missing_score")
        .when(col("event_rows").isNull(), "no_events")
    )
    return (
        enriched_matches.withColumn("listed", lit(True))
        .join(events, "match_id", "full")
        .select(
            "match_id",
            reason.alias("reason"),
            coalesce("event_rows", lit(0)).alias("event_rows"),
        )
    )
