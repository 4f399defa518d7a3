"""Learning curves that show whether a boosting configuration needs fewer or more trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    min_by,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

CURVE_KEY = ("model", "metric", "learning_rate", "depth")


def learning_curves(fold_scores_df: DataFrame) -> DataFrame:
    """Aggregate per-fold scores into one row per ``CURVE_KEY`` and number of ``trees``.

    ``is_best`` marks a curve's best ``mean_score``; ties go to fewer trees. ``is_enough`` marks
    points within one standard error of the best. Scores vary far more between folds than between
    points, so the standard error is computed from paired differences within each fold.
    """
    curve_window = Window.partitionBy(*CURVE_KEY)
    point_window = Window.partitionBy(*CURVE_KEY, "trees")
    loss = when(col("metric") == "mae", col("score")).otherwise(-col("score"))
    best_trees = min_by("trees", struct("mean_loss", "trees")).over(curve_window)
    loss_at_best = F.max(when(col("is_best"), loss)).over(
        Window.partitionBy(*CURVE_KEY, "fold")
    )
    standard_error = zeroifnull(stddev_samp("shortfall")) / sqrt(count("*"))
    return (
        fold_scores_df.withColumn("mean_loss", avg(loss).over(point_window))
        .withColumn("is_best", col("trees") == best_trees)
        .withColumn("shortfall", loss - loss_at_best)
        .groupBy(*CURVE_KEY, "trees")
        .agg(
            avg("score").alias("mean_score"),
            stddev_pop("score").alias("std_score"),
            bool_or("is_best").alias("is_best"),
            (avg("shortfall") <= standard_error).alias("is_enough"),
        )
    )


def summarize_curves(curves_df: DataFrame) -> DataFrame:
    """Return each learning curve's best point and its smallest tree count marked ``is_enough``.

    ``is_still_improving`` flags curves whose best point is the last, so the grid may be too short.
    """
    best_trees = F.max(when(col("is_best"), col("trees")))
    summary_df = curves_df.groupBy(*CURVE_KEY).agg(
        best_trees.alias("best_trees"),
        F.max(when(col("is_best"), col("mean_score"))).alias("best_score"),
        F.min(when(col("is_enough"), col("trees"))).alias("enough_trees"),
        (best_trees == F.max("trees")).alias("is_still_improving"),
    )
    return summary_df.sort(*CURVE_KEY)
