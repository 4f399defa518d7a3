"""Queries on the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import usage
from matchcast.sources.tables import read_table


def click_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clicks per prediction card type."""
    return usage.click_report(read_table(spark, sf_dir, "prediction_clicks"))


def click_session_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct sessions per prediction card type, daily and overall."""
    return usage.click_session_reach(read_table(spark, sf_dir, "prediction_clicks"))
