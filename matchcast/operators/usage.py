"""Click analytics for prediction cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
)

from matchcast.functions.text import utc_date

# 2**14 registers take 8 KB at most and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def click_report(clicks: DataFrame) -> DataFrame:
    """Count clicks per prediction type. Supports streaming DataFrames."""
    return (
        clicks.dropna(subset="type")
        .groupBy("type")
        .agg(count("*").alias("click_count"))
    )


def click_session_reach(clicks: DataFrame) -> DataFrame:
    """Count clicks and approximate distinct sessions per type, by UTC day and overall (``ALL``).

    Sessions are aggregated into one HLL sketch per type and day before the shuffle, and the daily
    sketches are merged for the total, so the clicks are read once and no session id is shuffled.
    """
    daily_sketches = (
        clicks.dropna(subset="type")
        .groupBy("type", utc_date(col("clicked_at")).alias("day"))
        .agg(
            count("*").alias("clicks"),
            # Add a suffix because the sketch ignores empty strings, which are valid session ids.
            hll_sketch_agg(concat("session_id", lit(".")), HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )
    # An unmerged sketch's estimate depends on insertion order; a self-union makes it deterministic.
    merged_sketch = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    return (
        daily_sketches.withColumn(
            "click_day", explode(array(col("day").cast("string"), lit("ALL")))
        )
        .groupBy("type", "click_day")
        .agg(
            F.sum("clicks").alias("click_count"),
            hll_sketch_estimate(merged_sketch).alias("sessions"),
        )
    )
