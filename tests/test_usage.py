"""Tests for the click count and session reach reports."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from matchcast.operators.frames import create_local_dataframe
from matchcast.operators.usage import click_report, click_session_reach
from matchcast.queries import usage, usage_sql
from matchcast.schemas import CLICK_SCHEMA
from tests.support import collect_by_key, collect_sorted_rows, run_sql


def test_reports_use_utc_days_and_handle_duplicate_empty_and_null_values(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    late_evening = datetime(2024, 5, 1, 23, 30, tzinfo=UTC)
    rows = [("s", "BTTS"), ("s", "BTTS"), ("", "BTTS"), (None, "btts"), ("s", None)]
    clicks = create_local_dataframe(
        spark, [(*row, late_evening) for row in rows], CLICK_SCHEMA
    )
    assert collect_sorted_rows(click_report(clicks)) == [("BTTS", 3), ("btts", 1)]
    assert collect_sorted_rows(click_session_reach(clicks)) == [
        ("BTTS", "2024-05-01", 3, 2),
        ("BTTS", "ALL", 3, 2),
        ("btts", "2024-05-01", 1, 0),
        ("btts", "ALL", 1, 0),
    ]


def test_reach_approximates_distinct_sessions_across_days(spark):
    clicks = spark.range(600_000).select(
        (col("id") % 200_000).cast("string").alias("session_id"),
        lit("BTTS").alias("type"),
        timestamp_seconds("id").alias("clicked_at"),
    )
    overall = collect_by_key(click_session_reach(clicks), "click_day")["ALL"]
    assert overall.sessions == pytest.approx(200_000, rel=0.05)


def test_reach_is_independent_of_row_order_and_duplicates(spark):
    clicks = spark.range(0, 30_000, 1, 1).select(
        col("id").cast("string").alias("session_id"),
        lit("BTTS").alias("type"),
        timestamp_seconds(col("id") ** 2 / 500).alias("clicked_at"),
    )
    reordered = clicks.union(clicks).sort(F.hash("session_id"))
    baseline, *variants = (
        collect_sorted_rows(click_session_reach(df).drop("click_count"))
        for df in (clicks, reordered.coalesce(1), reordered.repartition(5))
    )
    assert variants == [baseline, baseline]


def test_reach_approximates_exact_counts_on_sample_data(spark, sample_tables):
    estimates = collect_by_key(
        usage.click_session_reach(spark, sample_tables), "type", "click_day"
    )
    exact = run_sql(usage_sql.EXACT_SESSION_REACH, sample_tables).to_pylist()
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["type"], row["click_day"]]
        assert estimate.click_count == row["click_count"]
        assert estimate.sessions == pytest.approx(row["sessions"], rel=0.05, abs=2)
