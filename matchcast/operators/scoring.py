"""Score stored features, live statistics and feed snapshots with the deployed models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from matchcast.functions import markets
from matchcast.functions.competitions import DOMESTIC_LEAGUE
from matchcast.functions.numeric import finite_or_default, finite_or_null
from matchcast.models import specs
from matchcast.models.base import (
    Model,
    output_column,
    output_columns,
    output_name,
    output_names,
)
from matchcast.operators.extraction import add_side_differences
from matchcast.operators.feed import is_ok, extract_snapshot_features
from matchcast.operators.frames import with_expensive_columns, with_missing_columns
from matchcast.schemas import HALFTIME_DIFFERENCES, LIVE_STATISTICS

MODEL_UNAVAILABLE = "model_unavailable"

# Supported markets and the models each one requires.
MARKET_MODELS = {
    "match_outcome": (specs.MATCH_OUTCOME,),
    "total_goals": (specs.TOTAL_GOALS,),
    "corners": (specs.CORNERS,),
    "cards": (specs.YELLOW_CARDS, specs.RED_CARDS),
}
SERVED_MODELS = tuple(
    spec for model_specs in MARKET_MODELS.values() for spec in model_specs
)

FEED_PREDICTION_COLUMNS = (
    "home_win_probability",
    "draw_probability",
    "away_win_probability",
    "favorite_outcome",
    "expected_goals",
    "over_25_probability",
    "expected_corners",
    "over_9_probability",
    "expected_yellow_cards",
    "expected_red_cards",
    "over_3_yellow_probability",
)


def get_available_markets(models: Mapping[str, Model]) -> list[str]:
    """Return the markets whose required models are all deployed."""
    return [
        market
        for market, model_specs in MARKET_MODELS.items()
        if all(spec.name in models for spec in model_specs)
    ]


def with_model_outputs(
    df: DataFrame,
    models: Mapping[str, Model],
    model_conditions: Mapping[specs.ModelSpec, Column],
) -> DataFrame:
    """Add output columns for each model in ``model_conditions``, scoring the matching rows.

    An output is null if the row does not match the condition, the value is not finite, or the
    model is not deployed.
    """
    for spec, condition in model_conditions.items():
        scored_df = (
            models[spec.name].transform(df, condition) if spec.name in models else df
        )
        column_names = output_names(spec)
        df = with_expensive_columns(
            with_missing_columns(scored_df, dict.fromkeys(column_names, "double")),
            **{name: finite_or_null(col(name)) for name in column_names},
        )
    return df


def score_rows(
    df: DataFrame, models: Sequence[Model], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the raw ``prediction`` per input row, model and class, computed in a single pass."""
    predictions = []
    for model in models:
        df = model.transform(df)
        predictions += [
            struct(
                lit(model.name),
                lit(class_index),
                col(output_name(model.name, class_index)).alias("output"),
            )
            for class_index in model.classes
        ]
    prediction_array = array(*predictions).cast(
        "array<struct<model:string, class_index:int, prediction:double>>"
    )
    return df.select(*passthrough_columns, inline(prediction_array)).select(
        "model", "class_index", *passthrough_columns, "prediction"
    )


def fill_live_defaults(df: DataFrame) -> DataFrame:
    """Fill in default values for live statistics and ``competition_type``.

    Missing or non-finite statistics default to 0, and a missing type to domestic league.
    """
    column_types = {
        **dict.fromkeys(LIVE_STATISTICS, "double"),
        "competition_type": "string",
    }
    defaults = {name: finite_or_default(col(name), 0.0) for name in LIVE_STATISTICS}
    defaults["competition_type"] = coalesce("competition_type", lit(DOMESTIC_LEAGUE))
    return with_missing_columns(df, column_types).withColumns(defaults)


def build_live_features(df: DataFrame) -> DataFrame:
    """Fill defaults in raw live statistics and add home/away differences before any scaling."""
    return add_side_differences(fill_live_defaults(df), HALFTIME_DIFFERENCES)


def score_snapshots(snapshots: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score all four markets for each feed snapshot.

    Rejected snapshots keep their status and get null predictions. This is a stateless projection,
    so it supports both batch and streaming DataFrames. Rows from ``extract_snapshot_features``,
    which have statistics instead of a payload, are scored without being parsed again.
    """
    parsed_df = (
        extract_snapshot_features(snapshots)
        if "payload" in snapshots.columns
        else snapshots
    )
    features_df = add_side_differences(parsed_df, HALFTIME_DIFFERENCES)
    if get_available_markets(models) != list(MARKET_MODELS):
        features_df = features_df.withColumn(
            "status", when(is_ok(), MODEL_UNAVAILABLE).otherwise(col("status"))
        )
    model_conditions = dict.fromkeys(SERVED_MODELS, is_ok())
    market_columns = {
        **markets.outcome_market(output_columns(specs.MATCH_OUTCOME)),
        **markets.goals_market(output_column(specs.TOTAL_GOALS)),
        **markets.corners_market(output_column(specs.CORNERS)),
        **markets.cards_market(*map(output_column, MARKET_MODELS["cards"])),
    }
    return with_model_outputs(features_df, models, model_conditions).select(
        "snapshot_id",
        "fi",
        "ts",
        "status",
        *markets.select_market_columns(market_columns, FEED_PREDICTION_COLUMNS),
    )


def score_halftime_goals(team_sog: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return each match's goals market predictions at half-time with the official final total."""
    market_columns = markets.goals_market(output_column(specs.TOTAL_GOALS))
    del market_columns["over_35_probability"]
    return with_model_outputs(team_sog, models, {specs.TOTAL_GOALS: lit(True)}).select(
        "match_id",
        "competition_type",
        *markets.select_market_columns(market_columns),
        "total_goals",
    )


def with_prediction_metadata(
    df: DataFrame, version: str = specs.RELEASE_VERSION
) -> DataFrame:
    """Add ``generated_at`` and, if the column is absent, ``model_version`` for OK-status rows."""
    if "model_version" not in df.columns:
        df = df.withColumn("model_version", when(is_ok(), version))
    return df.withColumn("generated_at", current_timestamp())
