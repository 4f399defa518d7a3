"""Feature binning: compute candidate split thresholds for tree training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, percentile_approx

from matchcast.operators.frames import unpivot_finite

# Quantiles are exact up to this many values per bin, then accurate to 1 / RANKS_PER_BIN of a bin.
RANKS_PER_BIN = 64


@dataclass(frozen=True)
class Bins:
    """Sorted split thresholds (``cuts``) per feature. Bin indices are global across features."""

    cuts: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], max_bins: int) -> Bins:
        """Fit one bin per distinct feature value, or ``max_bins`` quantile bins of the distinct values.

        Binning is unsupervised, so the same bins can be reused for every target and fold.
        """
        probabilities = (np.arange(1, max_bins + 1) / max_bins - 1e-12).tolist()
        quantiles = percentile_approx(
            "value", probabilities, 2 * RANKS_PER_BIN * max_bins
        )
        distinct_df = unpivot_finite(df, columns).distinct()
        cuts = [np.zeros(0)] * len(columns)
        for feature_index, distinct_count, quantile_values in (
            distinct_df.groupBy("place").agg(count("*"), quantiles).collect()
        ):
            values = np.unique(quantile_values)
            cuts[feature_index] = (
                _compute_midpoints(values)
                if distinct_count <= max_bins
                else values[:-1]
            )
        return cls(tuple(cuts))

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each feature's first bin, followed by the total number of bins."""
        return np.cumsum([0, *(len(cuts) + 1 for cuts in self.cuts)])

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each bin."""
        return np.repeat(np.arange(len(self.cuts)), np.diff(self.starts))

    @cached_property
    def upper_edges(self) -> np.ndarray:
        """The inclusive upper bound of each bin."""
        return np.concatenate([np.append(cuts, np.inf) for cuts in self.cuts])


def _compute_midpoints(values: np.ndarray) -> np.ndarray:
    low, high = values[:-1], values[1:]
    midpoints = low / 2 + high / 2
    return np.where(midpoints < high, midpoints, low)
