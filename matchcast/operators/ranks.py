"""Exact order statistics without sorting or shuffling the rows.

Medians, holdout thresholds and fold boundaries all need the value at a given rank within a
group. A window would sort each group in one task. This module builds a histogram instead, which
Spark partially aggregates before the shuffle, and refines only the buckets that contain a
requested rank and more than one distinct value. Columns of small counts need one pass and a
trillion distinct ids about five. The method is unaffected by skew and ties.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    log1p,
    signum,
    sqrt,
    when,
)

from matchcast.operators.frames import (
    collect_bounded,
    create_local_dataframe,
    unpivot_finite,
)

# First-pass buckets are 1/128 wide on a log scale. Values below 128, the majority, use a much
# cheaper square-root scale, where each integer has its own bucket, indexed below the log buckets.
BUCKETS_PER_LOG_UNIT = 128
LOG_SCALE_FROM = 128
BUCKETS_PER_ROOT_UNIT = 54
SPLITS_PER_BUCKET = 2048
MAX_BUCKETS = 1_000_000


class Bucket(NamedTuple):
    """A histogram bucket of one group; ``low`` and ``high`` are its observed minimum and maximum."""

    low: float
    high: float
    rows: int


class Distribution:
    """A per-group histogram of a table's non-null values, refined on demand.

    Intended for a small number of groups (columns, strata, classes) of any size. The input must
    be deterministic, returning the same rows each time it is read.
    """

    def __init__(self, df: DataFrame, group: Column, value: Column):
        self._values = df.select(group.alias("group"), value.alias("value")).dropna(
            subset="value"
        )
        double_value = col("value").cast("double")
        magnitude = F.abs(double_value)
        sqrt_index = when(
            magnitude < LOG_SCALE_FROM, sqrt(magnitude) * BUCKETS_PER_ROOT_UNIT
        )
        bucket_index = signum(double_value) * sqrt_index.otherwise(
            log1p(magnitude) * BUCKETS_PER_LOG_UNIT
        )
        self.buckets = _count_buckets(self._values, [bucket_index.cast("int")])

    @classmethod
    def of_columns(cls, df: DataFrame, names: Sequence[str]) -> Distribution:
        """Build a distribution of each column's finite values, grouped by its index in ``names``."""
        return cls(unpivot_finite(df, names), col("place"), col("value"))

    @property
    def sizes(self) -> dict[Hashable, int]:
        """The number of values in each non-empty group."""
        return {
            group: sum(b.rows for b in buckets)
            for group, buckets in self.buckets.items()
        }

    def values_at(
        self, ranks: Mapping[Hashable, Sequence[int]]
    ) -> dict[Hashable, list]:
        """Return each group's values at the given zero-based, ascending ranks."""
        while True:
            rank_buckets = {
                group: self._buckets_at(group, group_ranks)
                for group, group_ranks in ranks.items()
            }
            unresolved = {
                (g, b)
                for g, buckets in rank_buckets.items()
                for b in buckets
                if b.low != b.high
            }
            if not unresolved:
                return {
                    group: [b.low for b in buckets]
                    for group, buckets in rank_buckets.items()
                }
            self._subdivide(unresolved)

    def resolve(self, max_fraction: float) -> None:
        """Subdivide until no multi-value bucket holds more than ``max_fraction`` of its group."""
        sizes = self.sizes
        while oversized := {
            (group, bucket)
            for group, buckets in self.buckets.items()
            for bucket in buckets
            if bucket.low != bucket.high and bucket.rows > max_fraction * sizes[group]
        }:
            self._subdivide(oversized)

    def _buckets_at(self, group: Hashable, ranks: Iterable[int]) -> list[Bucket]:
        cumulative_counts = list(
            accumulate(bucket.rows for bucket in self.buckets[group])
        )
        return [
            self.buckets[group][bisect_right(cumulative_counts, rank)] for rank in ranks
        ]

    def _subdivide(self, buckets_to_split: set[tuple[Hashable, Bucket]]) -> None:
        dtypes = dict(self._values.dtypes)
        ranges = create_local_dataframe(
            self._values.sparkSession,
            [(group, bucket.low, bucket.high) for group, bucket in buckets_to_split],
            f"owner {dtypes['group']}, start {dtypes['value']}, stop {dtypes['value']}",
        )
        value = col("value")
        start = col("start")
        stop = col("stop")
        values_in_range = self._values.join(
            broadcast(ranges),
            col("group").eqNullSafe(col("owner")) & value.between(start, stop),
        )
        sub_bucket_index = floor((value - start) / (stop - start) * SPLITS_PER_BUCKET)
        sub_buckets = _count_buckets(values_in_range, [start, sub_bucket_index])

        previous_sizes = self.sizes
        for group, buckets in self.buckets.items():
            unchanged = [
                bucket for bucket in buckets if (group, bucket) not in buckets_to_split
            ]
            self.buckets[group] = sorted(unchanged + sub_buckets.get(group, []))
        if self.sizes != previous_sizes:
            raise RuntimeError("the table changed while its ranks were being counted")


def _count_buckets(
    values: DataFrame, bucket_keys: Sequence[Column]
) -> dict[Hashable, list[Bucket]]:
    histogram = values.groupBy("group", *bucket_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
    )
    buckets = defaultdict(list)
    rows = collect_bounded(
        histogram.select("group", *Bucket._fields), MAX_BUCKETS, "value buckets"
    )
    for group, *fields in rows:
        buckets[group].append(Bucket(*fields))
    return {group: sorted(group_buckets) for group, group_buckets in buckets.items()}
