"""Parse live-feed payloads into the twelve first-half statistics.

Every step is a projection, so it supports both batch and streaming input. An invalid payload never
fails the job: its row keeps the ``status`` set by the first step that rejected it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from matchcast.functions import payloads
from matchcast.functions.competitions import DOMESTIC_LEAGUE
from matchcast.functions.text import parse_number_or_default
from matchcast.operators.frames import (
    last_per_key,
    repartition_if_small,
    with_expensive_columns,
)
from matchcast.schemas import LIVE_STATISTICS, SIDES

OK = "ok"

# Feed period codes. Codes that are neither first-half nor later are accepted with a warning.
FIRST_HALF_PERIODS = ("1", "HT", "1H", "45")
LATER_PERIODS = ("2", "2H", "FT", "ET", "P")
HALFTIME_PERIODS = ("HT", "45")


def is_ok() -> Column:
    return col("status") == OK


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each payload, adding ``status`` and, for valid rows, ``results``.

    A payload with duplicate keys is valid JSON, and the last value is used. Spark only supports
    this through a session config, so it is set here to cover externally created sessions too.
    """
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    parsed = col("parsed")
    envelope = col("envelope")
    status = (
        when(~payloads.is_valid_json(parsed, col("payload")), "unavailable")
        .when(envelope.isNull(), "malformed")
        .when(payloads.is_failed_response(parsed, envelope), "not_found")
        .when(envelope["results"].isNull(), "malformed")
        .otherwise(OK)
    )
    df = with_expensive_columns(
        repartition_if_small(snapshots), parsed=payloads.parse_payload(col("payload"))
    )
    df = with_expensive_columns(df, envelope=payloads.extract_envelope(parsed))
    df = with_expensive_columns(df, status=status)
    results = when(is_ok(), envelope["results"])
    return df.withColumn("results", results).drop("parsed", "envelope")


def apply_halftime_cutoff(parsed_snapshots: DataFrame) -> DataFrame:
    """Add ``period`` and ``has_warning``, and mark snapshots taken after half-time as rejected.

    The models are trained on first-half data only, so later statistics would skew predictions.
    """
    period = col("period")
    status = when(period.isin(*LATER_PERIODS), "outside_window").otherwise(
        col("status")
    )
    is_expected_period = period.isin(*FIRST_HALF_PERIODS, payloads.UNKNOWN_PERIOD)
    return (
        with_expensive_columns(
            parsed_snapshots, period=when(is_ok(), payloads.period(col("results")))
        )
        .withColumn("status", status)
        .withColumn("has_warning", is_ok() & ~is_expected_period)
    )


def map_statistics(snapshots: DataFrame) -> DataFrame:
    """Add the twelve statistics to accepted snapshots, defaulting missing values to 0.

    The feed has no shot total, so shots are the sum of on-target and off-target shots, and goals
    come from the scoreboard. Training counts events instead; ``compute_feature_drift`` measures
    the difference.
    """
    results, block = col("results"), col("block")
    df = with_expensive_columns(
        snapshots,
        block=when(is_ok(), payloads.extract_statistics_block(results, col("payload"))),
        scoreboard=when(is_ok(), payloads.extract_scoreboard(results)),
    )
    df = with_expensive_columns(
        df, **{side: payloads.extract_team_statistics(block[side]) for side in SIDES}
    )
    home_malformed, away_malformed = (
        block[side].isNotNull() & col(side).isNull() for side in SIDES
    )
    df = df.withColumns(
        {
            "status": when(home_malformed | away_malformed, "malformed").otherwise(
                col("status")
            ),
            "competition_type": coalesce("competition_type", lit(DOMESTIC_LEAGUE)),
        }
    )
    for side in SIDES:
        df = _with_side_statistics(df, side)
    return df.drop("payload", "results", "block", "scoreboard", *SIDES)


def _with_side_statistics(df: DataFrame, side: str) -> DataFrame:
    goals = payloads.goals(col("scoreboard"), side)
    team = col(f"block.{side}")
    raw_values = {
        key: payloads.extract_numeric_text(col(f"{side}.{key}"), team, f"$.{key}")
        for key in payloads.TEAM_STATISTICS
    }
    raw_values["goals"] = payloads.extract_numeric_text(goals.try_cast("string"), goals)

    values = {key: parse_number_or_default(col(key), 0.0) for key in raw_values}
    values["sog"] = values.pop("on_target")
    values["shots"] = values["sog"] + values.pop("off_target")
    is_accepted = is_ok()
    statistics = {
        f"ht_{key}_{side}": when(is_accepted, value) for key, value in values.items()
    }
    return with_expensive_columns(
        with_expensive_columns(df, **raw_values), **statistics
    ).drop(*raw_values)


def extract_snapshot_features(snapshots: DataFrame) -> DataFrame:
    """Parse each snapshot, apply the half-time cutoff and extract its statistics."""
    return map_statistics(apply_halftime_cutoff(parse_snapshots(snapshots)))


def get_halftime_statistics(snapshots: DataFrame) -> DataFrame:
    """Return the latest accepted half-time snapshot for each fixture."""
    halftime_snapshots = apply_halftime_cutoff(parse_snapshots(snapshots)).filter(
        col("period").isin(*HALFTIME_PERIODS)
    )
    accepted = map_statistics(halftime_snapshots).filter(is_ok())
    return last_per_key(
        accepted.select("fi", "ts", "snapshot_id", *LIVE_STATISTICS),
        ["fi"],
        ["ts", "snapshot_id"],
    )
