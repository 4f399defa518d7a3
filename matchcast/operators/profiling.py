"""Feature table profiling: missing values, constant columns, targets, correlations and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from matchcast.functions.numeric import finite_or_null
from matchcast.operators.frames import (
    create_local_dataframe,
    get_measure_columns,
    unpivot_finite,
    union_sources,
)
from matchcast.schemas import PLAYER_SOG, TEAM_OUTCOME, TEAM_SOG

ALL = "ALL"

CARD_TARGETS = ("total_yellow_cards", "total_red_cards")
RARE_EVENT_MEAN = 0.3

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 2_000


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append a null row with ``in_table`` false, so that an empty table still produces groups."""
    null_row = create_local_dataframe(df.sparkSession, [(False,)], "in_table boolean")
    return union_sources([df.withColumn("in_table", lit(True)), null_row])


def _describe_columns(
    df: DataFrame,
    names: Sequence[str],
    name_alias: str,
    *kept: Column,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate each column's finite values, exposed as ``value``, to one row in a single pass."""
    return (
        unpivot_finite(_append_null_row(df), names, col("in_table"), *kept)
        .groupBy("place")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(get(lit(list(names)), "place").alias(name_alias), *aggregates)
    )


def _completeness_aggregates() -> dict[str, Column]:
    non_null_count = count("value")
    return {
        "present_rows": non_null_count,
        "missing_rows": count_if("in_table") - non_null_count,
    }


def detect_constant_columns(df: DataFrame) -> DataFrame:
    """Report each numeric feature's completeness and range, and whether it is constant."""
    return _describe_columns(
        df,
        get_measure_columns(df),
        "column_name",
        **_completeness_aggregates(),
        min_value=F.min("value"),
        max_value=F.max("value"),
        is_constant=coalesce(F.min("value") == F.max("value"), lit(False)),
    )


def compute_approximate_medians(
    df: DataFrame, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Estimate each numeric feature's median for imputation, in one pass with fixed-size sketches."""
    aggregates = {
        **_completeness_aggregates(),
        "median_value": percentile_approx("value", 0.5, accuracy),
    }
    return _describe_columns(df, get_measure_columns(df), "column_name", **aggregates)


def profile_targets(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compute each target's mean per competition type and overall, flagging rare card events."""
    per_type = (
        unpivot_finite(
            _append_null_row(df), targets, col("in_table"), col("competition_type")
        )
        .groupBy("place", "competition_type")
        .agg(
            count_if("in_table").alias("rows"),
            count("value").alias("values"),
            F.sum("value").alias("total"),
        )
        .withColumn("target", get(lit(list(targets)), "place"))
    )
    is_overall = col("level") == "all"
    is_rare = col("target").isin(*CARD_TARGETS) & (col("target_mean") < RARE_EVENT_MEAN)
    return (
        per_type.withColumn("level", explode(lit(["type", "all"])))
        .withColumn(
            "competition_type", when(is_overall, ALL).otherwise(col("competition_type"))
        )
        .filter(is_overall | (col("rows") > 0))
        .groupBy("target", "level", "competition_type")
        .agg(
            F.sum("rows").alias("row_count"),
            try_divide(F.sum("total"), F.sum("values")).alias("target_mean"),
        )
        .withColumn("is_rare", coalesce(is_rare, lit(False)))
    )


def compute_feature_target_correlation(
    df: DataFrame, targets: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each first-half feature and target over finite pairs."""
    features = [name for name in get_measure_columns(df) if name.startswith("ht_")]

    def correlate_with_target(target: str) -> Column:
        x = when(col(target).isNotNull(), col("value"))
        y = when(col("value").isNotNull(), col(target))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return struct(
            lit(target).alias("target"),
            count(x).alias("pair_rows"),
            when(both_vary, pearson).alias("correlation"),
        )

    finite_targets = (finite_or_null(col(target)).alias(target) for target in targets)
    correlations = array(*map(correlate_with_target, targets))
    per_feature = _describe_columns(
        df, features, "feature", *finite_targets, pairs=correlations
    )
    return per_feature.select("feature", inline("pairs"))


def compute_feature_drift(
    live: DataFrame, train: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean shift from training to live, in training standard deviations."""
    row_count, mean = count("value"), avg("value")
    stddev = when(F.min("value") == F.max("value"), 0.0).otherwise(stddev_pop("value"))
    live_stats = _describe_columns(
        live, features, "feature", live_rows=row_count, live_mean=mean
    )
    train_stats = _describe_columns(
        train,
        features,
        "feature",
        train_rows=row_count,
        train_mean=mean,
        train_std=stddev,
    )
    shift = try_divide(col("live_mean") - col("train_mean"), col("train_std"))
    return live_stats.join(train_stats, "feature").withColumn("shift", shift)


def summarize_ingest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and control totals of the three feature tables, per context and ``ALL``."""
    control_totals = {
        TEAM_OUTCOME: ("outcome_rows", "shot_goals", "total_goals"),
        TEAM_SOG: ("sog_rows", "official_goals", "total_goals"),
        PLAYER_SOG: ("player_rows", "player_shots_on_goal", "total_sog"),
    }
    per_table = union_sources(
        tables[granularity]
        .groupBy("source_context")
        .agg(
            count("*").alias(count_alias),
            F.sum(sum_column).cast("bigint").alias(sum_alias),
        )
        for granularity, (count_alias, sum_alias, sum_column) in control_totals.items()
    )
    with_rollup = per_table.withColumn(
        "source_context", explode(array("source_context", lit(ALL)))
    )
    default_total_row = with_rollup.sparkSession.range(0, 1, 1, 1).select(
        lit(ALL).alias("source_context")
    )
    metric_columns = [names[0] for names in control_totals.values()] + [
        names[1] for names in control_totals.values()
    ]
    return (
        union_sources([with_rollup, default_total_row])
        .groupBy("source_context")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_columns))
    )
