"""Queries on the competition catalogue, matches and match events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import extraction
from matchcast.operators.profiling import summarize_ingest
from matchcast.plans import extraction as jobs
from matchcast.sources.feature_files import load_feature_tables
from matchcast.sources.tables import read_match_data, read_table
from matchcast.sources.workspace import new_output_folder


def competition_contexts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the context key and competition type of each season in the catalogue."""
    return extraction.get_competition_contexts(
        read_table(spark, sf_dir, "competition_seasons")
    )


def events_with_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the events of catalogued matches with match context and side, half and action flags."""
    flagged_df = extraction.flag_events(
        extraction.attach_match_context(*read_match_data(spark, sf_dir))
    )
    context_columns = ("match_date", "source_context", "competition_type")
    flag_columns = (name for name in flagged_df.columns if name.startswith("is_"))
    return flagged_df.select(
        "match_id", "event_index", "player_id", *context_columns, *flag_columns
    )


def card_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract cards from both card columns and classify them as yellow or red."""
    return extraction.extract_card_events(read_table(spark, sf_dir, "match_events"))


def team_outcome_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each match's shots, fouls, corners and cards by side and half; add totals and outcome."""
    return extraction.team_outcome(*read_match_data(spark, sf_dir))


def team_sog_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each match's shots and goals by side; add the official goal total and home share."""
    return extraction.team_sog(*read_match_data(spark, sf_dir))


def player_sog_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count shots on goal and first-half passes, touches and dribbles per player and match."""
    return extraction.player_sog(*read_match_data(spark, sf_dir))


def rejected_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine matches that extraction cannot use, recording the rejection reason."""
    events_df, matches_df, competitions_df = read_match_data(spark, sf_dir)
    rejected_df = extraction.rejected_matches(
        extraction.count_team_actions(events_df),
        extraction.enrich_matches(matches_df, competitions_df),
    )
    return jobs.write_report(
        rejected_df, new_output_folder(spark, "quarantine"), "rejected_matches"
    )


def extract_feature_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three feature tables as per-season CSVs, then reload and summarize them."""
    output_dir = new_output_folder(spark, "extraction")
    features_dir = f"{output_dir}/features"
    jobs.extract_feature_files(
        *read_match_data(spark, sf_dir), features_dir, f"{output_dir}/reports"
    )
    return summarize_ingest(load_feature_tables(spark, features_dir, require_all=False))
