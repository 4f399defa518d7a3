"""Queries on live feed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import feed
from matchcast.operators.profiling import compute_feature_drift
from matchcast.schemas import LIVE_STATISTICS, TEAM_OUTCOME
from matchcast.sources.tables import read_archive, read_table


def snapshot_period_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each snapshot's match period, marking those taken after half-time as rejected."""
    snapshots_df = feed.apply_halftime_cutoff(
        feed.parse_snapshots(read_table(spark, sf_dir, "feed_snapshots"))
    )
    return snapshots_df.select("snapshot_id", "status", "period", "has_warning")


def snapshot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the twelve first-half statistics from each accepted snapshot."""
    features_df = feed.extract_snapshot_features(
        read_table(spark, sf_dir, "feed_snapshots")
    )
    return features_df.select(
        "snapshot_id", "status", "competition_type", *LIVE_STATISTICS
    )


def live_feature_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure training-serving skew in the live feed's half-time statistics."""
    live_df = feed.get_halftime_statistics(read_table(spark, sf_dir, "feed_snapshots"))
    return compute_feature_drift(
        live_df, read_archive(spark, sf_dir, TEAM_OUTCOME), LIVE_STATISTICS
    )
