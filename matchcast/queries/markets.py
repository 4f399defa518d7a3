"""Queries that derive betting markets from logged model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from matchcast.operators import markets
from matchcast.operators.evaluation import HOLDOUT_STAGE
from matchcast.sources.tables import read_table
from matchcast.sources.workspace import new_output_folder, write_and_read


def _read_model_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "model_outputs")


def _read_holdout_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_model_outputs(spark, sf_dir).filter(col("stage") == HOLDOUT_STAGE)


def outcome_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the home/draw/away market with its favourite, checking that probabilities sum to one."""
    return markets.build_outcome_market(_read_model_outputs(spark, sf_dir))


def goals_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the over/under 2.5 and 3.5 goals market, with the most likely goal range."""
    return markets.build_goals_market(_read_model_outputs(spark, sf_dir))


def corners_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the over/under 9 corners market."""
    return markets.build_corners_market(_read_model_outputs(spark, sf_dir))


def cards_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute expected yellow and red cards and over/under 3 yellows for each holdout match."""
    return markets.build_cards_market(_read_holdout_outputs(spark, sf_dir))


def btts_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the probability that both teams, one or neither score in each holdout match."""
    return markets.build_btts_market(_read_holdout_outputs(spark, sf_dir))


def prediction_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one prediction envelope per holdout match and market; return one row per data field."""
    envelopes_df = markets.build_prediction_envelopes(
        _read_holdout_outputs(spark, sf_dir)
    )
    return write_and_read(envelopes_df, new_output_folder(spark, "envelopes")).select(
        "example_id",
        "prediction_type",
        explode("data").alias("field", "field_value"),
        "confidence_score",
        "confidence_band",
        "model_version",
        "generated_at",
    )


def prediction_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a human-readable description of each holdout match's market predictions."""
    phrases_df = markets.with_phrases(
        markets.build_prediction_envelopes(_read_holdout_outputs(spark, sf_dir))
    )
    return phrases_df.select(
        "example_id", "prediction_type", "confidence_score", "confidence_band", "phrase"
    )


def market_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the holdout hit rate of each market's favourite by confidence band."""
    return markets.backtest_markets(_read_holdout_outputs(spark, sf_dir))
