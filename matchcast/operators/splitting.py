"""Exact holdout splits and cross-validation folds.

Both use a few thresholds per stratum, computed with ``Distribution``. Assigning rows is then a
projection: the table is neither sorted nor shuffled, regardless of stratum size.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from matchcast.operators.frames import map_values
from matchcast.operators.ranks import Distribution
from matchcast.schemas import HOLDOUT, TRAIN

HOLDOUT_FRACTION = Fraction(1, 10)
HOLDOUT_SEED = 42
NUM_FOLDS = 5


def allocate_holdout_counts(
    sizes: Mapping[Hashable, int], fraction: Fraction
) -> dict[Hashable, int]:
    """Allocate ``ceil(fraction * total_rows)`` holdout rows to strata by largest remainder.

    Ties are broken by stratum name.
    """
    total_rows = sum(sizes.values())
    holdout_size = math.ceil(fraction * total_rows)
    quotas = {
        stratum: holdout_size * size // total_rows for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes, key=lambda s: (-(holdout_size * sizes[s] % total_rows), s is None, s)
    )
    for stratum in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def split_column(
    df: DataFrame,
    key: str = "row_id",
    stratify_by: str = "competition_type",
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> Column:
    """Return ``holdout`` for an exact fraction of each stratum of ``df``, and ``train`` otherwise.

    Rows are sampled by a seeded hash of the unique ``key``, so the split is deterministic
    regardless of row order, partitioning and task retries.
    """
    key_hash = xxhash64(lit(seed), key)
    hash_distribution = Distribution(df, col(stratify_by), key_hash)
    quotas = allocate_holdout_counts(hash_distribution.sizes, fraction)
    max_holdout_hashes = hash_distribution.values_at(
        {stratum: [quota - 1] for stratum, quota in quotas.items() if quota}
    )
    threshold = map_values(
        col(stratify_by),
        {stratum: value for stratum, (value,) in max_holdout_hashes.items()},
    )
    return when(key_hash <= threshold, HOLDOUT).otherwise(TRAIN)


def stratified_split(
    df: DataFrame,
    key: str = "row_id",
    stratify_by: str = "competition_type",
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Add the ``split`` column described in ``split_column``."""
    return df.withColumn("split", split_column(df, key, stratify_by, fraction, seed))


def fold_column(
    df: DataFrame,
    key: str = "row_id",
    label: Column | None = None,
    num_folds: int = NUM_FOLDS,
) -> Column:
    """Return each row's fold index. Folds are contiguous ranges of the unique ``key``.

    With a ``label`` the folds are stratified by class, treating null as a class. Classes are
    ordered by their lowest key and their row counts are allocated to folds round-robin, which
    keeps fold sizes within one row of each other both overall and per class.
    """
    key_distribution = Distribution(
        df, lit("all") if label is None else label, col(key)
    )
    sizes = key_distribution.sizes

    boundary_ranks, allocated_rows = {}, 0
    for group in sorted(
        sizes, key=lambda group: key_distribution.buckets[group][0].low
    ):
        size = sizes[group]
        fold_sizes = [
            len(range((fold - allocated_rows) % num_folds, size, num_folds))
            for fold in range(num_folds)
        ]
        boundary_ranks[group] = [rank for rank in accumulate(fold_sizes) if rank < size]
        allocated_rows += size

    def compute_fold_index(boundary_keys: list) -> Column:
        return sum(
            ((col(key) >= boundary).cast("int") for boundary in boundary_keys), lit(0)
        )

    fold_by_class = {
        group: compute_fold_index(boundaries)
        for group, boundaries in key_distribution.values_at(boundary_ranks).items()
    }
    fold = (
        fold_by_class.get("all", lit(None))
        if label is None
        else map_values(label, fold_by_class)
    )
    return fold.cast("int")


def assign_folds(
    df: DataFrame,
    key: str = "row_id",
    label: Column | None = None,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add the ``fold`` column described in ``fold_column``."""
    return df.withColumn("fold", fold_column(df, key, label, num_folds))
