"""Queries that run a streaming job over all available input and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from matchcast.operators.extraction import enrich_matches
from matchcast.operators.frames import repartition_if_small
from matchcast.operators.scoring import SERVED_MODELS
from matchcast.plans.release import load_release
from matchcast.queries.scoring import read_deployed_models, build_raw_feature_store
from matchcast.queries.training import build_release_from_archives
from matchcast.schemas import PLAYER_SOG, TEAM_OUTCOME, TEAM_SOG
from matchcast.session import get_max_partition_bytes
from matchcast.sources.tables import read_table, stream_table
from matchcast.sources.workspace import new_output_folder
from matchcast.streaming.clicks import ClickTracker
from matchcast.streaming.features import INGESTED, LateEventUpsert, SourceIngest
from matchcast.streaming.predictions import (
    ActiveFixtures,
    FeedMarkets,
    FeedPredictions,
    LatestPredictions,
    RequestResponses,
)


def _read_balanced_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the feed stream, repartitioning evenly unless the scan exceeds one full partition per core.

    Scoring a payload costs far more than shuffling it. With a single wave of tasks, one extra file
    or one large row group would create a straggler and leave most cores idle.
    """
    backlog_df = read_table(spark, sf_dir, "feed_snapshots")
    snapshots_df = stream_table(spark, sf_dir, "feed_snapshots")
    return repartition_if_small(
        snapshots_df,
        as_large_as=backlog_df,
        bytes_per_core=get_max_partition_bytes(spark),
    )


def _run_feed_stream(
    spark: SparkSession,
    sf_dir: str,
    job: FeedPredictions | LatestPredictions | ActiveFixtures,
) -> DataFrame:
    job.start(
        _read_balanced_snapshots(spark, sf_dir), read_deployed_models(spark, sf_dir)
    ).awaitTermination()
    return job.read().drop("model_version")


def stream_feed_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each feed snapshot as it arrives."""
    job = FeedPredictions(spark, new_output_folder(spark, "feed-stream"))
    return _run_feed_stream(spark, sf_dir, job).drop("ts", "generated_at")


def stream_latest_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest valid prediction for each fixture."""
    return _run_feed_stream(
        spark, sf_dir, LatestPredictions(spark, new_output_folder(spark, "latest"))
    )


def stream_active_fixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest prediction for each actively polled fixture, evicting idle fixtures."""
    return _run_feed_stream(
        spark, sf_dir, ActiveFixtures(spark, new_output_folder(spark, "active"))
    )


def stream_request_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score stored and live requests as they arrive."""
    job = RequestResponses(spark, new_output_folder(spark, "request-stream"))
    requests_df = stream_table(spark, sf_dir, "prediction_requests")
    store_df = build_raw_feature_store(spark, sf_dir)
    models = read_deployed_models(spark, sf_dir)
    job.start(requests_df, store_df, models).awaitTermination()
    return job.read().drop("generated_at")


def serve_feed_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the feed per market using a new release trained without hyperparameter tuning."""
    untuned_specs = (spec.without_tuning() for spec in SERVED_MODELS)
    run, release_folder = build_release_from_archives(spark, sf_dir, untuned_specs)
    release = load_release(spark, release_folder)
    job = FeedMarkets(spark, f"{run.folder}/markets")
    job.start(
        _read_balanced_snapshots(spark, sf_dir), release.models, release.version
    ).awaitTermination()
    return job.read().drop("generated_at")


def stream_source_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest source files as they arrive and return each match's features or its pending status."""
    job = SourceIngest(spark, new_output_folder(spark, "ingest"))
    job.start(stream_table(spark, sf_dir, "landed_files")).awaitTermination()

    totals_df = job.read(TEAM_OUTCOME).select(
        "match_id", "total_corners", "total_yellow_cards"
    )
    player_counts_df = (
        job.read(PLAYER_SOG).groupBy("match_id").agg(count("*").alias("player_rows"))
    )
    features_df = (
        job.read(TEAM_SOG)
        .join(totals_df, "match_id")
        .join(player_counts_df, "match_id", "left")
    )
    return job.matches().join(
        features_df.fillna({"player_rows": 0}), "match_id", "left"
    )


def stream_feature_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the three feature tables from event files as they arrive, and join them on ``match_id``."""
    matches_df = stream_source_ingest(spark, sf_dir)
    return matches_df.filter(col("status") == INGESTED).drop("status", "event_rows")


def stream_late_event_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each match's team features as its events arrive."""
    job = LateEventUpsert(spark, new_output_folder(spark, "late-events"))
    enriched_matches_df = enrich_matches(
        read_table(spark, sf_dir, "season_matches"),
        read_table(spark, sf_dir, "competition_seasons"),
    )
    job.start(
        stream_table(spark, sf_dir, "match_events"), enriched_matches_df
    ).awaitTermination()
    return job.read()


def stream_click_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log clicks as they arrive and maintain a running count per prediction type."""
    tracker = ClickTracker(spark, new_output_folder(spark, "clicks"))
    for query in tracker.start(stream_table(spark, sf_dir, "prediction_clicks")):
        query.awaitTermination()
    return tracker.counts()
