"""Build gateway responses from model predictions, falling back to fixed values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

from matchcast.functions.text import parse_integer
from matchcast.models.base import Model
from matchcast.models.specs import RELEASE_VERSION
from matchcast.operators.frames import map_values
from matchcast.operators.markets import PUBLISHING_MODELS, with_published_numbers
from matchcast.operators.requests import lookup_features
from matchcast.operators.scoring import with_model_outputs

GATEWAY = "gateway"
MODELLED_TYPES = ("MATCH_OUTCOME", "TOTAL_GOALS", "BTTS")

# Format of a valid gateway match ID.
MATCH_KEY_PATTERN = r"\A[a-zA-Z0-9-]{3,50}\z"

# Fallback response for each prediction type: the confidence score, followed by the values.
FALLBACK_VERSION = "stub-v1.0"
FALLBACK_PREDICTIONS = {
    "MATCH_OUTCOME": (0.75, 0.75, 0.15, 0.10),
    "TEAM_SOG": (0.70, 5.2, 3.8),
    "TOTAL_GOALS": (0.68, 2.6, 0.61, 0.32),
    "BTTS": (0.72, 0.58, 0.31),
    "CORNER_COUNT": (0.65, 10.4, 0.55),
    "PLAYER_PERFORMANCE": (0.60, 0.34, 0.22, 7.8),
}
_PREDICTION_COLUMNS = ("confidence_score", "value_1", "value_2", "value_3")


def answer_gateway_requests(
    requests: DataFrame,
    store: DataFrame,
    models: Mapping[str, Model],
    version: str = RELEASE_VERSION,
    modelled_types: Sequence[str] = MODELLED_TYPES,
) -> DataFrame:
    """Return one response per gateway request, never mixing model and fallback values.

    Unknown prediction types and malformed IDs are rejected before the feature lookup. Types not
    in ``modelled_types`` always use their fallback.
    """
    market = col("market")
    match_id = col("match_id")
    rejection_reason = coalesce(
        when(market.isin(*FALLBACK_PREDICTIONS), None).otherwise("unknown_market"),
        when(match_id.rlike(MATCH_KEY_PATTERN), None).otherwise("invalid_id"),
    )
    granularities = {
        pred_type: PUBLISHING_MODELS[pred_type][0].granularity
        for pred_type in modelled_types
    }
    validated = (
        requests.filter(col("channel") == GATEWAY)
        .withColumn("refusal", rejection_reason)
        .select(
            "request_id",
            "market",
            "refusal",
            map_values(market, granularities).cast("string").alias("granularity"),
            when(col("refusal").isNull(), parse_integer(match_id)).alias("match_id"),
        )
    )
    scoring_conditions = {
        spec: col("found") & (col("granularity") == spec.granularity)
        for pred_type in modelled_types
        for spec in PUBLISHING_MODELS[pred_type]
    }
    scored = with_model_outputs(
        lookup_features(validated, store), models, scoring_conditions
    )

    prediction = map_values(
        market, {pred_type: col(pred_type) for pred_type in modelled_types}
    )
    fallbacks = {
        pred_type: lit(list(values))
        for pred_type, values in FALLBACK_PREDICTIONS.items()
    }
    has_prediction = get(prediction.cast("array<double>"), 0).isNotNull()
    status = coalesce("refusal", when(has_prediction, "model").otherwise("fallback"))
    values_by_status = {"model": prediction, "fallback": map_values(market, fallbacks)}
    version_by_status = {"model": version, "fallback": FALLBACK_VERSION}
    return (
        with_published_numbers(scored, modelled_types)
        .withColumn("status", status)
        .withColumn("numbers", map_values(col("status"), values_by_status))
        .select(
            "request_id",
            "status",
            map_values(col("status"), version_by_status).alias("model_version"),
            *(
                get("numbers", index).alias(name)
                for index, name in enumerate(_PREDICTION_COLUMNS)
            ),
        )
    )
