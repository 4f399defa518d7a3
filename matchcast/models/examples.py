"""Deduplicate training rows into weighted examples.

First-half statistics are small counts, so a large table contains only a few distinct combinations
of them. Replacing duplicate rows with one row weighted by their count is lossless for every learner
and metric used here, and saves the learners from rescanning the raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from matchcast.functions.numeric import finite_or_default, finite_or_null
from matchcast.models.base import feature_value
from matchcast.operators.frames import collect_bounded
from matchcast.sources.workspace import materialize

# Sentinel for "no held-out fold": train on all folds.
NO_FOLD = -1
MAX_FOLDS = 1_000


@dataclass(frozen=True, eq=False)
class ExampleTable:
    """Distinct rows of features ``x0``, ``x1``, ..., labels ``y0``, ``y1``, ... and ``fold``.

    Each row has a ``weight``. Models trained on the same features share one table, in which a
    label is null if the row has no value for that target. ``classes`` is the number of label
    classes, or None for regression.
    """

    rows: DataFrame
    feature_names: tuple[str, ...]
    targets: tuple[str, ...]
    classes: int | None = None

    @classmethod
    def count(
        cls,
        train_df: DataFrame,
        feature_names: Sequence[str],
        labels: Mapping[str, Column],
        fold: Column | None = None,
        classes: int | None = None,
    ) -> ExampleTable:
        """Aggregate labelled rows into weighted examples. Missing or null features default to 0."""
        input_cols = set(train_df.columns)
        features = [
            finite_or_default(feature_value(name, input_cols), 0.0)
            for name in feature_names
        ]
        label_cols = {
            f"y{i}": finite_or_null(y.cast("double"))
            for i, y in enumerate(labels.values())
        }
        labelled_df = train_df.select(
            *(value.alias(f"x{i}") for i, value in enumerate(features)),
            *(label.alias(name) for name, label in label_cols.items()),
            (lit(0) if fold is None else fold).alias("fold"),
        ).dropna("all", subset=list(label_cols))
        weighted_df = labelled_df.groupBy(*labelled_df.columns).agg(
            F.count("*").alias("weight")
        )
        return cls(
            materialize(weighted_df), tuple(feature_names), tuple(labels), classes
        )

    @property
    def columns(self) -> list[str]:
        return [f"x{i}" for i in range(len(self.feature_names))]

    @property
    def label_columns(self) -> list[str]:
        return [f"y{i}" for i in range(len(self.targets))]

    @cached_property
    def by_target(self) -> dict[str, Examples]:
        """Per-target views of the table, excluding rows where that target's label is null."""
        views = (
            self.rows.select(*self.columns, col(label).alias("label"), "fold", "weight")
            for label in self.label_columns
        )
        return {
            target: Examples(
                view.dropna(subset="label"), self.feature_names, self.classes
            )
            for target, view in zip(self.targets, views)
        }


@dataclass(frozen=True)
class Examples:
    """The rows of an ``ExampleTable`` labelled for one target, exposed as the ``label`` column."""

    rows: DataFrame
    feature_names: tuple[str, ...]
    classes: int | None = None

    @property
    def columns(self) -> list[str]:
        return [f"x{i}" for i in range(len(self.feature_names))]

    def totals(self, weight: Column) -> list[Column]:
        """Return weighted aggregates: the label sum for regression, otherwise per-class counts."""
        label = col("label")
        if self.classes is None:
            return [F.sum(label * weight)]
        return [
            F.sum((label == index).cast("double") * weight)
            for index in range(self.classes)
        ]

    @cached_property
    def _fold_summaries(self) -> list[Row]:
        summary_df = self.rows.groupBy("fold").agg(
            F.sum("weight").alias("weight"),
            array(*self.totals(col("weight"))).alias("totals"),
            F.sum(col("label") ** 2 * col("weight")).alias("squares"),
            F.min("label").alias("lowest_label"),
            F.max("label").alias("highest_label"),
            array(*map(F.min, self.columns)).alias("lowest"),
            array(*map(F.max, self.columns)).alias("highest"),
        )
        return sorted(collect_bounded(summary_df, MAX_FOLDS, "folds"))

    @property
    def lowest_label(self) -> float:
        return min(summary.lowest_label for summary in self._fold_summaries)

    @property
    def highest_label(self) -> float:
        return max(summary.highest_label for summary in self._fold_summaries)

    @property
    def folds(self) -> list[int]:
        """The IDs of the non-empty folds."""
        return [summary.fold for summary in self._fold_summaries]

    def weight(self, held_out: int = NO_FOLD) -> int:
        """Return the total weight (original row count), excluding the held-out fold."""
        return sum(
            summary.weight
            for summary in self._fold_summaries
            if summary.fold != held_out
        )

    def label_mean(self, held_out: int = NO_FOLD) -> np.ndarray:
        """Return the mean label or the class proportions, excluding the held-out fold."""
        train_folds = [
            summary for summary in self._fold_summaries if summary.fold != held_out
        ]
        return np.sum([s.totals for s in train_folds], axis=0) / sum(
            s.weight for s in train_folds
        )

    def label_variance(self, fold: int) -> float:
        """Return the label's population variance within one fold; exactly 0 if it is constant."""
        (stats,) = (summary for summary in self._fold_summaries if summary.fold == fold)
        if stats.lowest_label == stats.highest_label:
            return 0.0
        return stats.squares / stats.weight - (stats.totals[0] / stats.weight) ** 2

    def feature_ranges(self, held_out: int = NO_FOLD) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum of each feature, excluding the held-out fold."""
        train_folds = [
            summary for summary in self._fold_summaries if summary.fold != held_out
        ]
        mins = np.min([summary.lowest for summary in train_folds], axis=0)
        maxs = np.max([summary.highest for summary in train_folds], axis=0)
        return mins, maxs

    def varying_features(self, held_out: int = NO_FOLD) -> list[int]:
        """Return the indices of the features that are not constant across the training folds."""
        mins, maxs = self.feature_ranges(held_out)
        return np.flatnonzero(mins < maxs).tolist()

    def naive_prediction(self) -> float:
        """Return the baseline prediction: the mean label or the most frequent class."""
        mean = self.label_mean()
        return float(mean[0] if self.classes is None else mean.argmax())
