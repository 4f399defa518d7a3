"""Feature standardisation by column name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, inline, lit, stddev_pop, struct, when

from matchcast.functions.numeric import finite_or_null
from matchcast.operators.frames import column, get_measure_columns, union_sources

# Labels are not scaled. Neither is any column that starts with "total_".
UNSCALED_COLUMNS = ("outcome", "goals_home_frac", "home_score", "away_score")
# A wider aggregate would exceed the size limits of Spark codegen and JVM compilation.
COLUMNS_PER_AGGREGATE = 10


def get_scalable_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns that are neither ids nor labels."""
    return [
        name
        for name in get_measure_columns(df)
        if name not in UNSCALED_COLUMNS and not name.startswith("total_")
    ]


def _compute_scaler_statistics(train: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's name, mean and scale. A global aggregate avoids a hash table."""

    def summarize_column(name: str, alias: str) -> Column:
        is_constant = F.min(alias) == F.max(alias)
        return struct(
            lit(name).alias("name"),
            when(is_constant, F.min(alias)).otherwise(avg(alias)).alias("mean"),
            when(is_constant, 1.0).otherwise(stddev_pop(alias)).alias("scale"),
        )

    aliases = [f"value{index}" for index in range(len(names))]
    finite_values = train.select(
        *(finite_or_null(column(name).cast("double")) for name in names)
    )
    summaries = finite_values.toDF(*aliases).agg(
        array(*map(summarize_column, names, aliases)).alias("summaries")
    )
    return summaries.select(inline("summaries"))


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature; both are None for a feature that had no values.

    Spark ML's ``StandardScaler`` works on vectors and uses the sample standard deviation. This
    scaler works on any subset of named columns and uses the population standard deviation.
    """

    statistics: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, train: DataFrame, names: Sequence[str] | None = None) -> Scaler:
        """Compute the statistics, reading each column once. A constant feature gets scale 1."""
        names = get_scalable_columns(train) if names is None else names
        if not names:
            return cls({})

        column_batches = batched(names, COLUMNS_PER_AGGREGATE)
        stats_df = union_sources(
            _compute_scaler_statistics(train, batch) for batch in column_batches
        )
        stats_by_name = {
            name: (mean, scale) for name, mean, scale in stats_df.collect()
        }
        return cls({name: stats_by_name[name] for name in names})

    def subset(self, names: Iterable[str]) -> Scaler:
        return Scaler(
            {name: self.statistics[name] for name in names if name in self.statistics}
        )

    def scale(self, name: str, value: Column) -> Column:
        """Standardise one feature's value; a feature unknown to the scaler passes through."""
        if name not in self.statistics:
            return value
        mean, scale = self.statistics[name]
        return lit(None).cast("double") if mean is None else (value - mean) / scale

    def unscale(self, name: str, value: Column) -> Column:
        """Apply the inverse of ``scale``."""
        mean, scale = self.statistics.get(name, (None, None))
        return value if mean is None else value * scale + mean

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise the fitted features present in ``df``. Supports streaming DataFrames."""
        names = [name for name in df.columns if name in self.statistics]
        return df.withColumns({name: self.scale(name, column(name)) for name in names})
