"""Queries that score data with the deployed models in ``model_terms``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.models.linear import LinearModel, load_linear_models
from matchcast.models.specs import get_specs_for_granularity
from matchcast.operators import extraction, gateway, requests, scoring
from matchcast.operators.cleaning import clean_and_enrich
from matchcast.operators.feature_store import STORE_GRANULARITIES
from matchcast.operators.frames import union_sources
from matchcast.plans.preparation import build_store_from_archives
from matchcast.plans.serving import publish_predictions
from matchcast.schemas import GRANULARITIES
from matchcast.session import map_concurrently
from matchcast.sources.prepared import FeatureStore
from matchcast.sources.tables import (
    read_archive,
    read_archives,
    read_match_data,
    read_table,
)
from matchcast.sources.workspace import new_output_folder


def read_deployed_models(spark: SparkSession, sf_dir: str) -> dict[str, LinearModel]:
    return load_linear_models(read_table(spark, sf_dir, "model_terms"))


def build_raw_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an unscaled feature store from the archives, since deployed models apply their own scalers."""
    store = FeatureStore(spark, new_output_folder(spark, "feature-store"))
    build_store_from_archives(
        read_archives(spark, sf_dir, *STORE_GRANULARITIES), store, scaled=False
    )
    return store.read_raw()


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "prediction_requests")


def _publish_predictions(df: DataFrame, output_name: str) -> DataFrame:
    return publish_predictions(
        df, new_output_folder(df.sparkSession, output_name)
    ).select(*df.columns)


def score_archived_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw predictions of all seven models for every archived row."""
    deployed_models = read_deployed_models(spark, sf_dir)

    def score_archive(granularity: str) -> DataFrame:
        models = [
            deployed_models[spec.name]
            for spec in get_specs_for_granularity(granularity)
            if spec.name in deployed_models
        ]
        features = [term.feature for model in models for term in model.terms]
        cleaned_df = clean_and_enrich(
            read_archive(spark, sf_dir, granularity), granularity, features
        )
        return scoring.score_rows(cleaned_df, models, ["row_id", "match_id"])

    return union_sources(map_concurrently(spark, score_archive, GRANULARITIES).values())


def halftime_goals_from_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each match's probability of over 2.5 goals from its first-half events."""
    team_sog_df = extraction.team_sog(*read_match_data(spark, sf_dir))
    return scoring.score_halftime_goals(
        team_sog_df, read_deployed_models(spark, sf_dir)
    )


def live_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each live request's feature vector for every model its market requires."""
    return requests.live_feature_matrix(
        _read_requests(spark, sf_dir), read_deployed_models(spark, sf_dir)
    )


def score_live_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requests that contain raw first-half statistics and publish the responses."""
    models = read_deployed_models(spark, sf_dir)
    responses_df = requests.answer_live_requests(_read_requests(spark, sf_dir), models)
    return _publish_predictions(responses_df, "live-responses").drop("channel")


def score_stored_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score requests that reference an archived match and publish the responses."""
    responses_df = requests.answer_stored_requests(
        _read_requests(spark, sf_dir),
        build_raw_feature_store(spark, sf_dir),
        read_deployed_models(spark, sf_dir),
    )
    return _publish_predictions(responses_df, "stored-responses").drop("channel")


def gateway_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score gateway requests and publish the responses, using placeholders when there is no prediction."""
    responses_df = gateway.answer_gateway_requests(
        _read_requests(spark, sf_dir),
        build_raw_feature_store(spark, sf_dir),
        read_deployed_models(spark, sf_dir),
    )
    return _publish_predictions(responses_df, "gateway-answers")


def score_feed_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every feed snapshot and publish the results; rejected snapshots keep their status."""
    snapshots_df = read_table(spark, sf_dir, "feed_snapshots")
    predictions_df = scoring.score_snapshots(
        snapshots_df, read_deployed_models(spark, sf_dir)
    )
    return _publish_predictions(predictions_df, "feed-predictions").drop("ts")
