"""Scoring jobs that persist their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.models.linear import load_linear_models
from matchcast.models.specs import RELEASE_VERSION
from matchcast.operators.gateway import answer_gateway_requests
from matchcast.operators.requests import answer_requests
from matchcast.operators.scoring import score_snapshots, with_prediction_metadata
from matchcast.plans.release import Release, load_release
from matchcast.session import map_concurrently
from matchcast.sources.prepared import FeatureStore
from matchcast.sources.workspace import write_and_read


def load_deployed_models(spark: SparkSession, location: str) -> Release:
    """Load models from a release folder or a ``*.parquet`` table of linear model terms."""
    if location.rstrip("/").endswith(".parquet"):
        return Release(
            RELEASE_VERSION, load_linear_models(spark.read.parquet(location))
        )
    return load_release(spark, location)


def publish_predictions(
    predictions: DataFrame, folder: str, version: str = RELEASE_VERSION
) -> DataFrame:
    """Write predictions with their model version and timestamp, and return the persisted table."""
    return write_and_read(with_prediction_metadata(predictions, version), folder)


def serve_requests(
    requests: DataFrame, store: FeatureStore, release: Release, folder: str
) -> dict[str, DataFrame]:
    """Score requests from all three channels and write ``responses`` and ``gateway_answers``."""
    inputs = (requests, store.read_raw(), release.models, release.version)
    handlers = {
        "responses": answer_requests,
        "gateway_answers": answer_gateway_requests,
    }
    return map_concurrently(
        store.spark,
        lambda name: publish_predictions(handlers[name](*inputs), f"{folder}/{name}"),
        handlers,
    )


def serve_feed(snapshots: DataFrame, release: Release, folder: str) -> DataFrame:
    """Score landed feed snapshots and write the ``feed_predictions`` table."""
    predictions = score_snapshots(snapshots, release.models)
    return publish_predictions(
        predictions, f"{folder}/feed_predictions", release.version
    )
