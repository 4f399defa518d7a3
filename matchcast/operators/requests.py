"""Serve prediction requests. An invalid request gets a ``status`` and never fails the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from matchcast.functions import markets
from matchcast.functions.numeric import round_to_four_decimals
from matchcast.functions.text import is_integer_text, parse_integer
from matchcast.models import specs
from matchcast.models.base import Model, output_column, output_columns, output_names
from matchcast.models.linear import LinearModel
from matchcast.operators.extraction import add_side_differences
from matchcast.operators.feature_store import STORE_KEY
from matchcast.operators.feed import OK, is_ok, extract_snapshot_features
from matchcast.operators.frames import map_values, with_expensive_columns
from matchcast.operators.joins import skew_aware_join
from matchcast.operators.scoring import (
    MARKET_MODELS,
    MODEL_UNAVAILABLE,
    SERVED_MODELS,
    build_live_features,
    get_available_markets,
    with_model_outputs,
)
from matchcast.schemas import HALFTIME_DIFFERENCES

STORED = "stored"
LIVE_CHANNEL = "live"

_REQUEST_COLUMNS = ("request_id", "channel", "market")


def lookup_features(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Join requests to the feature store on ``granularity`` and ``match_id``.

    The ``found`` column flags the requests that have a matching row.
    """
    joined_df = skew_aware_join(
        requests,
        store.withColumn("found", lit(True)),
        STORE_KEY,
        spread_by="request_id",
    )
    return joined_df.fillna({"found": False})


def answer_stored_requests(
    requests: DataFrame,
    store: DataFrame,
    models: Mapping[str, Model],
    version: str = specs.RELEASE_VERSION,
) -> DataFrame:
    """Score requests that reference a match ID, using raw features from the feature store."""
    raw_match_id = col("match_id")
    granularities = {
        market: model_specs[0].granularity
        for market, model_specs in MARKET_MODELS.items()
    }
    id_error = when(raw_match_id.isNull(), "missing_id").when(
        ~is_integer_text(raw_match_id), "invalid_id"
    )
    validated_df = requests.filter(col("channel") == STORED).select(
        *_REQUEST_COLUMNS,
        map_values(col("market"), granularities).alias("granularity"),
        parse_integer(raw_match_id).alias("match_id"),
        coalesce(id_error, _model_unavailable_status(models)).alias("problem"),
    )
    status = coalesce("problem", when(~col("found"), "not_found"), lit(OK))
    return _build_responses(
        lookup_features(validated_df, store).withColumn("status", status),
        models,
        version,
    )


def answer_live_requests(
    requests: DataFrame,
    models: Mapping[str, Model],
    version: str = specs.RELEASE_VERSION,
) -> DataFrame:
    """Score live requests using the first-half statistics included in each request."""
    status = coalesce(_model_unavailable_status(models), lit(OK))
    return _build_responses(
        _build_live_request_features(requests).withColumn("status", status),
        models,
        version,
    )


def answer_requests(
    requests: DataFrame,
    store: DataFrame,
    models: Mapping[str, Model],
    version: str = specs.RELEASE_VERSION,
) -> DataFrame:
    """Score stored and live requests and return the union of their responses."""
    stored_responses_df = answer_stored_requests(requests, store, models, version)
    return stored_responses_df.unionByName(
        answer_live_requests(requests, models, version)
    )


def answer_feed_snapshots(
    snapshots: DataFrame,
    models: Mapping[str, Model],
    version: str = specs.RELEASE_VERSION,
    requested_markets: Sequence[str] = tuple(MARKET_MODELS),
) -> DataFrame:
    """Return one response per feed snapshot and requested market.

    A missing model affects only the market that requires it. Each payload is parsed and scored
    once for all markets. Supports both batch and streaming DataFrames.
    """
    required_model_names = {
        spec.name for market in requested_markets for spec in MARKET_MODELS[market]
    }
    deployed_models = {
        name: model for name, model in models.items() if name in required_model_names
    }
    features_df = add_side_differences(
        extract_snapshot_features(snapshots), HALFTIME_DIFFERENCES
    )
    status = coalesce(when(is_ok(), _model_unavailable_status(models)), "status")
    masked_outputs = {
        name: when(is_required, col(name))
        for spec, is_required in _required_model_conditions().items()
        for name in output_names(spec)
    }
    per_market_df = (
        with_model_outputs(
            features_df, deployed_models, dict.fromkeys(SERVED_MODELS, is_ok())
        )
        .withColumn("market", explode(lit(list(dict.fromkeys(requested_markets)))))
        .withColumn("status", status)
        .withColumns(masked_outputs)
    )
    return _select_response_columns(
        per_market_df, ("snapshot_id", "fi", "market"), version
    )


def live_feature_matrix(
    requests: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return a feature vector per live request and deployed model required by its market."""
    features_df = _build_live_request_features(requests)
    vectors_by_market = {
        market: array(
            *(
                struct(lit(spec.name), models[spec.name].input_vector(features_df))
                for spec in model_specs
                if spec.name in models
            )
        ).cast("array<struct<model:string, features:array<double>>>")
        for market, model_specs in MARKET_MODELS.items()
    }
    return features_df.select(
        "request_id", inline(map_values(col("market"), vectors_by_market))
    )


def _build_live_request_features(requests: DataFrame) -> DataFrame:
    return build_live_features(
        requests.filter(col("channel") == LIVE_CHANNEL).select(
            *_REQUEST_COLUMNS, "live.*"
        )
    )


def _model_unavailable_status(models: Mapping[str, Model]) -> Column:
    return when(col("market").isin(get_available_markets(models)), None).otherwise(
        MODEL_UNAVAILABLE
    )


def _required_model_conditions() -> dict[specs.ModelSpec, Column]:
    """Map each model spec to a predicate matching the rows it should score."""
    return {
        spec: is_ok() & (col("market") == market)
        for market, model_specs in MARKET_MODELS.items()
        for spec in model_specs
    }


def _build_responses(
    features_df: DataFrame, models: Mapping[str, Model], version: str
) -> DataFrame:
    return _select_response_columns(
        with_model_outputs(features_df, models, _required_model_conditions()),
        _REQUEST_COLUMNS,
        version,
    )


def _select_response_columns(
    scored_df: DataFrame, key_columns: Sequence[str], version: str
) -> DataFrame:
    """Project scored rows to the response schema.

    On each row, model outputs must be null except for those of the row's own market.
    """
    goals = output_column(specs.TOTAL_GOALS)
    corners = output_column(specs.CORNERS)
    red_cards = output_column(specs.RED_CARDS)
    yellow_cards = when(red_cards.isNotNull(), output_column(specs.YELLOW_CARDS))
    over_probabilities = {
        "over_goals": markets.poisson_over_probability(goals, markets.GOALS_LINE),
        "over_corners": markets.poisson_over_probability(corners, markets.CORNERS_LINE),
        "over_yellows": markets.poisson_over_probability(
            yellow_cards, markets.YELLOW_CARDS_LINE
        ),
    }
    outcome_columns = markets.outcome_market(output_columns(specs.MATCH_OUTCOME))
    over_under_columns = markets.over_under_market(coalesce(*over_probabilities))
    confidence = coalesce(
        outcome_columns.pop("confidence_score"),
        over_under_columns.pop("confidence_score"),
    )
    response_columns = {
        **outcome_columns,
        "expected": round_to_four_decimals(coalesce(goals, corners, yellow_cards)),
        "expected_red_cards": when(
            yellow_cards.isNotNull(), round_to_four_decimals(red_cards)
        ),
        **over_under_columns,
        "most_likely_range": markets.most_likely_goal_range(goals),
        "confidence_score": confidence,
        "model_version": when(is_ok(), version),
    }
    return with_expensive_columns(scored_df, **over_probabilities).select(
        *key_columns, "status", *markets.select_market_columns(response_columns)
    )
