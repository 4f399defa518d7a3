"""Build betting markets from logged model outputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    get,
    inline,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from matchcast.functions import markets
from matchcast.functions.markets import Market, select_market_columns
from matchcast.functions.numeric import is_finite
from matchcast.models import specs
from matchcast.models.base import output_column, output_columns, output_names
from matchcast.operators.frames import map_values, with_expensive_columns

# Fields published for each prediction type, in order.
PUBLISHED_FIELDS = {
    "MATCH_OUTCOME": (
        "home_win_probability",
        "draw_probability",
        "away_win_probability",
    ),
    "TOTAL_GOALS": ("expected_goals", "over_25_probability", "over_35_probability"),
    "CORNER_COUNT": ("expected_corners", "over_9_probability"),
    "BTTS": ("btts_probability", "one_team_only_probability"),
}
PUBLISHING_MODELS = {
    "MATCH_OUTCOME": (specs.MATCH_OUTCOME,),
    "TOTAL_GOALS": (specs.TOTAL_GOALS,),
    "CORNER_COUNT": (specs.CORNERS,),
    "BTTS": (specs.TOTAL_GOALS, specs.GOALS_DISTRIBUTION),
}

MARKET_LINES = {
    specs.TOTAL_GOALS.name: markets.GOALS_LINE,
    specs.CORNERS.name: markets.CORNERS_LINE,
    specs.YELLOW_CARDS.name: markets.YELLOW_CARDS_LINE,
}

# User-facing prediction text, keyed by confidence band.
CONFIDENCE_PHRASES = {
    "high": "Strong signal",
    "medium": "Leaning this way",
    "low": "Too close to call",
}
GOALS_PHRASES = {
    "high": "Three or more goals look likely",
    "medium": "Three or more goals is the better guess",
    "low": "Two goals at most is the better guess",
}


def get_market(prediction_type: str) -> Market:
    """Return a prediction type's market, built from the output columns of its ``PUBLISHING_MODELS``."""
    if prediction_type == "MATCH_OUTCOME":
        return markets.outcome_market(output_columns(specs.MATCH_OUTCOME))
    builder = {
        "TOTAL_GOALS": markets.goals_market,
        "CORNER_COUNT": markets.corners_market,
        "BTTS": markets.btts_market,
    }[prediction_type]
    return builder(*map(output_column, PUBLISHING_MODELS[prediction_type]))


def with_published_numbers(
    outputs: DataFrame, prediction_types: Iterable[str]
) -> DataFrame:
    """Add an array column named after each type: its confidence, then its ``PUBLISHED_FIELDS``."""
    for pred_type in prediction_types:
        market = get_market(pred_type)
        values = array(
            *(
                market[name]
                for name in ("confidence_score", *PUBLISHED_FIELDS[pred_type])
            )
        )
        outputs = with_expensive_columns(outputs, **{pred_type: values})
    return outputs


def _logged_output_columns(spec: specs.ModelSpec) -> dict[str, Column]:
    """Map the model's output column names, as used in scoring, to the logged values."""
    if spec.is_classifier:
        return dict(
            zip(output_names(spec), markets.class_probabilities(col("probabilities")))
        )
    return dict.fromkeys(output_names(spec), col("predicted"))


def _get_model_outputs(outputs: DataFrame, spec: specs.ModelSpec) -> DataFrame:
    return outputs.filter(col("model") == spec.name).withColumns(
        _logged_output_columns(spec)
    )


def build_outcome_market(outputs: DataFrame) -> DataFrame:
    """Build the home/draw/away market and a ``status`` for each logged classifier output."""
    has_valid_sum = markets.sums_to_one(output_columns(specs.MATCH_OUTCOME))
    status = (
        when(has_valid_sum, "ok").when(~has_valid_sum, "bad_sum").otherwise("malformed")
    )
    return _get_model_outputs(outputs, specs.MATCH_OUTCOME).select(
        "output_id",
        status.alias("status"),
        *select_market_columns(get_market("MATCH_OUTCOME")),
    )


def build_goals_market(outputs: DataFrame) -> DataFrame:
    """Build the over/under market for each logged output of the goals model."""
    market = get_market("TOTAL_GOALS")
    return _get_model_outputs(outputs, specs.TOTAL_GOALS).select(
        "output_id", *select_market_columns(market)
    )


def build_corners_market(outputs: DataFrame) -> DataFrame:
    """Build the over/under market for each logged output of the corners model."""
    market = get_market("CORNER_COUNT")
    return _get_model_outputs(outputs, specs.CORNERS).select(
        "output_id", *select_market_columns(market)
    )


def get_latest_outputs(
    outputs: DataFrame, models: Sequence[specs.ModelSpec]
) -> DataFrame:
    """Return one row per example with each model's latest output, even if that output is invalid.

    A single aggregation both deduplicates the outputs and pivots them by model, avoiding a join.
    """
    model = col("model")
    latest_values = [
        max_by(value, when(model == spec.name, col("output_id"))).alias(name)
        for spec in models
        for name, value in _logged_output_columns(spec).items()
    ]
    filtered = outputs.filter(model.isin([spec.name for spec in models]))
    return filtered.groupBy("example_id").agg(*latest_values)


def build_cards_market(outputs: DataFrame) -> DataFrame:
    """Build the cards market for each example with finite yellow and red card outputs."""
    yellows = output_column(specs.YELLOW_CARDS)
    reds = output_column(specs.RED_CARDS)
    return (
        get_latest_outputs(outputs, [specs.YELLOW_CARDS, specs.RED_CARDS])
        .filter(is_finite(yellows) & is_finite(reds))
        .select(
            "example_id", *select_market_columns(markets.cards_market(yellows, reds))
        )
    )


def build_btts_market(outputs: DataFrame) -> DataFrame:
    """Build the both-teams-to-score market for each example with expected goals and a home share."""
    goals, home_share = map(output_column, PUBLISHING_MODELS["BTTS"])
    return (
        get_latest_outputs(outputs, PUBLISHING_MODELS["BTTS"])
        .filter(is_finite(goals) & is_finite(home_share))
        .select("example_id", *select_market_columns(get_market("BTTS")))
    )


def build_prediction_envelopes(
    outputs: DataFrame,
    version: str = specs.RELEASE_VERSION,
    generated_at: Column | None = None,
) -> DataFrame:
    """Build one record per example and prediction type, with the values in a ``data`` map column."""

    def build_envelope(pred_type: str) -> Column:
        fields = list(PUBLISHED_FIELDS[pred_type])
        return struct(
            lit(pred_type).alias("prediction_type"),
            map_from_arrays(lit(fields), F.slice(pred_type, 2, len(fields))).alias(
                "data"
            ),
            get(pred_type, 0).alias("confidence_score"),
        )

    models = list(
        dict.fromkeys(
            spec for model_specs in PUBLISHING_MODELS.values() for spec in model_specs
        )
    )
    return (
        with_published_numbers(get_latest_outputs(outputs, models), PUBLISHED_FIELDS)
        .select("example_id", inline(array(*map(build_envelope, PUBLISHED_FIELDS))))
        .filter(col("confidence_score").isNotNull())
        .withColumns(
            {
                "confidence_band": markets.confidence_band(col("confidence_score")),
                "model_version": lit(version),
                "generated_at": (
                    current_timestamp() if generated_at is None else generated_at
                ),
            }
        )
    )


def with_phrases(envelopes: DataFrame) -> DataFrame:
    """Add a user-facing ``phrase`` from the over-2.5 probability for goals, else the confidence."""
    goals_band = markets.confidence_band(col("data")["over_25_probability"])
    phrase = coalesce(
        map_values(goals_band, GOALS_PHRASES),
        map_values(col("confidence_band"), CONFIDENCE_PHRASES),
    )
    return envelopes.withColumn("phrase", phrase)


def backtest_markets(
    outputs: DataFrame, lines: Mapping[str, float] = MARKET_LINES
) -> DataFrame:
    """Compute the hit rate of each market's favoured side, per model and confidence band."""
    model, actual = col("model"), col("actual")
    is_classifier = model == specs.MATCH_OUTCOME.name
    probabilities = output_columns(specs.MATCH_OUTCOME)
    over_probabilities = {
        f"over_{name}": markets.poisson_over_probability(
            when(model == name, col("predicted")), line
        )
        for name, line in lines.items()
    }
    settled = outputs.filter((is_classifier | model.isin(*lines)) & is_finite(actual))
    df = with_expensive_columns(
        settled, **over_probabilities, **_logged_output_columns(specs.MATCH_OUTCOME)
    )

    over_under = markets.over_under_market(coalesce(*over_probabilities))
    predicts_over = over_under["over_probability"] > over_under["under_probability"]
    confidence = when(
        is_classifier, markets.outcome_market(probabilities)["confidence_score"]
    )
    is_hit = when(is_classifier, markets.predicted_class(probabilities) == actual)
    bets = df.select(
        "model",
        confidence.otherwise(over_under["confidence_score"]).alias("confidence"),
        is_hit.otherwise(predicts_over == (actual > map_values(model, lines))).alias(
            "hit"
        ),
    )
    return (
        bets.groupBy("model", markets.confidence_band(col("confidence")).alias("band"))
        .agg(
            count("confidence").alias("row_count"),
            count_if("hit").alias("hits"),
            avg(col("hit").cast("int")).alias("hit_rate"),
            avg("confidence").alias("mean_confidence"),
        )
        .filter(col("row_count") > 0)
    )
