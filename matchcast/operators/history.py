"""Compute form features from a player's earlier matches.

Most players' rows are shuffled once, to a task that deduplicates them and evaluates the window
functions. A hot player (a skewed key) would overload that task, so hot players' rows are instead
range-partitioned into evenly sized slices by player and match order. Windows run within each
slice, and a history that crosses a slice boundary carries over the totals of its earlier slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from matchcast.operators.frames import first_per_key, materialize_summary, union_sources
from matchcast.session import get_shuffle_partitions
from matchcast.sources.workspace import materialize

RECENT_MATCHES = 5
# Smaller partitions do not justify the overhead of a separate task.
MIN_ROWS_PER_TASK = 50_000

_HISTORY_ORDER = ("match_date", "match_id")
_SLICE_KEY = ["player_id", "slice"]


def compute_player_history_averages(
    players: DataFrame, num_recent: int = RECENT_MATCHES
) -> DataFrame:
    """Compute mean shots on goal over a player's earlier matches: all, recent and same-context.

    The current and later matches are always excluded. Deduplication keeps the first row loaded,
    and matches without a date are dropped. A match with a null ``total_sog`` is included in the
    match count but not in the means.
    """
    projected = players.select(
        "row_id", "player_id", *_HISTORY_ORDER, "source_context", "total_sog"
    )
    row_count = projected.count()
    num_partitions = get_shuffle_partitions(players.sparkSession)
    # Each hot player exceeds the average partition size, so there are fewer of them than partitions.
    hot_players = broadcast(_find_hot_players(projected, row_count // num_partitions))
    hot_rows = projected.join(hot_players, "player_id", "left_semi")
    regular_rows = projected.join(hot_players, "player_id", "left_anti")

    # Each task sorts its rows three times, so target half the average partition size.
    num_tasks = min(2 * num_partitions, row_count // MIN_ROWS_PER_TASK + 1)
    deduplicated = _deduplicate_dated_matches(
        regular_rows.repartition(num_tasks, "player_id")
    )
    regular_history = _with_slice_totals(
        deduplicated.withColumn("slice", lit(0)), num_recent
    )
    history = union_sources(
        [
            regular_history,
            _with_cross_slice_totals(_deduplicate_dated_matches(hot_rows), num_recent),
        ]
    )

    def add_carryover(name: str) -> Column:
        return zeroifnull(name) + zeroifnull(f"carried_{name}")

    def compute_mean(scope: str) -> Column:
        return try_divide(
            add_carryover(f"{scope}_sum"), add_carryover(f"{scope}_count")
        )

    context_mean = when(col("source_context").isNotNull(), compute_mean("context"))
    return history.select(
        "player_id",
        "match_id",
        "match_date",
        add_carryover("matches").alias("earlier_matches"),
        compute_mean("career").alias("avg_sog_before"),
        compute_mean("recent").alias(f"avg_sog_last_{num_recent}"),
        context_mean.alias("avg_sog_same_context"),
    )


def _find_hot_players(df: DataFrame, threshold: int) -> DataFrame:
    row_counts = df.groupBy("player_id").count()
    return materialize_summary(
        row_counts.filter(col("count") > threshold).select("player_id")
    )


def _deduplicate_dated_matches(df: DataFrame) -> DataFrame:
    deduplicated = first_per_key(df, ["player_id", "match_id"], ["row_id"])
    return deduplicated.dropna(subset="match_date").drop("row_id")


def _with_cross_slice_totals(df: DataFrame, num_recent: int) -> DataFrame:
    """Add running totals within each slice, and ``carried_*`` totals from earlier slices."""
    sliced = materialize(
        df.repartitionByRange("player_id", *_HISTORY_ORDER).withColumn(
            "slice", spark_partition_id()
        )
    )
    boundary_rows = _get_boundary_player_rows(sliced)

    history = (
        _with_slice_totals(sliced, num_recent)
        .join(_compute_carryover_totals(boundary_rows, num_recent), _SLICE_KEY, "left")
        .join(
            _compute_carryover_context_totals(boundary_rows),
            [*_SLICE_KEY, "source_context"],
            "left",
        )
    )
    num_missing = greatest(num_recent - col("matches"), lit(0)).cast("int")
    carried_values = array_compact(
        F.slice(coalesce("carried_latest", array()), 1, num_missing)
    )
    return history.withColumns(
        {
            "carried_recent_sum": aggregate(
                carried_values, lit(0.0), lambda acc, sog: acc + sog
            ),
            "carried_recent_count": size(carried_values),
        }
    )


def _with_slice_totals(sliced: DataFrame, num_recent: int) -> DataFrame:
    career_window = Window.partitionBy(*_SLICE_KEY).orderBy(*_HISTORY_ORDER)
    context_window = Window.partitionBy(*_SLICE_KEY, "source_context").orderBy(
        *_HISTORY_ORDER
    )
    windows = {
        "career": career_window.rowsBetween(Window.unboundedPreceding, -1),
        "recent": career_window.rowsBetween(-num_recent, -1),
        "context": context_window.rowsBetween(Window.unboundedPreceding, -1),
    }
    columns = {"matches": count("*").over(windows["career"])}
    for scope, window in windows.items():
        columns[f"{scope}_sum"] = F.sum("total_sog").over(window)
        columns[f"{scope}_count"] = count("total_sog").over(window)
    return sliced.withColumns(columns)


def _get_boundary_player_rows(sliced: DataFrame) -> DataFrame:
    """Return all rows of each slice's last player, the only one who can span into the next slice."""
    last_players = (
        sliced.groupBy("slice").agg(F.max("player_id").alias("player_id")).drop("slice")
    )
    return sliced.join(materialize_summary(last_players), "player_id", "left_semi")


def _compute_carryover_totals(boundary_rows: DataFrame, num_recent: int) -> DataFrame:
    """Compute earlier slices' totals and latest values (newest first) per player and slice."""
    recency_window = Window.partitionBy(*_SLICE_KEY).orderBy(*map(desc, _HISTORY_ORDER))
    ranked_sog = struct((-col("slice")).alias("slice_age"), "age", "total_sog")
    per_slice = (
        boundary_rows.withColumn("age", row_number().over(recency_window))
        .groupBy(*_SLICE_KEY)
        .agg(
            count("*").alias("matches"),
            F.sum("total_sog").alias("career_sum"),
            count("total_sog").alias("career_count"),
            collect_list(when(col("age") <= num_recent, ranked_sog)).alias("latest"),
        )
    )
    slice_window = Window.partitionBy("player_id").orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_values = flatten(
        collect_list("latest").over(slice_window.rowsBetween(-num_recent, -1))
    )
    return per_slice.select(
        *_SLICE_KEY,
        *(
            F.sum(name).over(preceding_window).alias(f"carried_{name}")
            for name in ("matches", "career_sum", "career_count")
        ),
        sort_array(latest_values)["total_sog"].alias("carried_latest"),
    )


def _compute_carryover_context_totals(boundary_rows: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("player_id", "source_context")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return boundary_rows.groupBy(*_SLICE_KEY, "source_context").agg(
        F.sum(F.sum("total_sog")).over(preceding_window).alias("carried_context_sum"),
        F.sum(count("total_sog")).over(preceding_window).alias("carried_context_count"),
    )
