"""Storage for preparation outputs: train and holdout sets, their scalers, and the feature store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from matchcast.operators.frames import (
    map_values,
    collect_bounded,
    create_local_dataframe,
)
from matchcast.operators.scaling import Scaler
from matchcast.schemas import HOLDOUT, TRAIN
from matchcast.sources import storage
from matchcast.sources.workspace import write_and_read

SCALER_SCHEMA = "feature string, feature_mean double, feature_scale double"
MAX_SCALED_FEATURES = 10_000


@dataclass(frozen=True)
class PreparedSets:
    """The dataset and scaler folders written by preparation and read by training."""

    spark: SparkSession
    sets_folder: str
    scalers_folder: str

    @classmethod
    def inside(cls, spark: SparkSession, folder: str) -> PreparedSets:
        """Use the default layout, with ``sets`` and ``scalers`` subfolders under ``folder``."""
        return cls(spark, f"{folder}/sets", f"{folder}/scalers")

    def write(self, granularity: str, df: DataFrame) -> DataFrame:
        """Overwrite the stored sets, partitioned by ``split``, and read them back."""
        return write_and_read(df, f"{self.sets_folder}/{granularity}", "split")

    def read(self, granularity: str, *splits: str) -> DataFrame:
        """Read the given splits, or all existing ones. Raises ``FileNotFoundError`` if missing."""
        table_path = f"{self.sets_folder}/{granularity}"
        child_names = storage.list_child_names(self.spark, table_path)
        existing_splits = {
            name.removeprefix("split=")
            for name in child_names
            if name.startswith("split=")
        }
        missing_splits = [split for split in splits if split not in existing_splits]
        if missing_splits or not existing_splits:
            split_label = missing_splits[0] if missing_splits else "prepared"
            raise FileNotFoundError(
                f"no {split_label} set of {granularity} in {self.sets_folder}"
            )
        df = self.spark.read.parquet(table_path)
        return df.filter(col("split").isin(*splits)) if splits else df

    def read_both(self, granularity: str) -> tuple[DataFrame, DataFrame]:
        """Return the train set and the holdout set."""
        df = self.read(granularity, TRAIN, HOLDOUT)
        return df.filter(col("split") == TRAIN), df.filter(col("split") == HOLDOUT)

    def write_scaler(self, granularity: str, scaler: Scaler) -> DataFrame:
        """Write a scaler as a table with one row per feature, and read it back."""
        rows = [(name, *statistics) for name, statistics in scaler.statistics.items()]
        scaler_df = create_local_dataframe(self.spark, rows, SCALER_SCHEMA).coalesce(1)
        return write_and_read(scaler_df, f"{self.scalers_folder}/{granularity}")

    def read_scaler(self, granularity: str) -> Scaler:
        """Load the scaler for a granularity. Raises ``FileNotFoundError`` if there is none."""
        path = f"{self.scalers_folder}/{granularity}"
        if not storage.exists(self.spark, path):
            raise FileNotFoundError(
                f"no scaler of {granularity} in {self.scalers_folder}"
            )
        scaler_df = self.spark.read.schema(SCALER_SCHEMA).parquet(path)
        rows = collect_bounded(scaler_df, MAX_SCALED_FEATURES, "scaled features")
        return Scaler({name: (mean, scale) for name, mean, scale in rows})


@dataclass(frozen=True)
class FeatureStore:
    """Feature rows for scoring by match ID, stored with the scalers that were applied to them."""

    spark: SparkSession
    folder: str

    def write(self, df: DataFrame, scalers: Mapping[str, Scaler]) -> DataFrame:
        """Write the features, sorted so that lookups can skip row groups, and read them back."""
        sorted_df = df.sortWithinPartitions("granularity", "match_id")
        stored_df = write_and_read(sorted_df, f"{self.folder}/rows")
        statistics = {
            granularity: scaler.statistics for granularity, scaler in scalers.items()
        }
        storage.write_json(self.spark, f"{self.folder}/scalers.json", statistics)
        return stored_df

    def read_raw(self) -> DataFrame:
        """Read the features in their original, unscaled units.

        Each model has its own scaler. Inverting the store's scaling ensures that features are
        scaled exactly once, and correctly even if the store was rebuilt after training.
        """
        stored_statistics = storage.read_json(self.spark, f"{self.folder}/scalers.json")
        scalers = {
            granularity: Scaler(statistics)
            for granularity, statistics in stored_statistics.items()
        }

        def unscale_column(name: str) -> Column:
            values = {
                key: scaler.unscale(name, col(name)) for key, scaler in scalers.items()
            }
            return map_values(col("granularity"), values)

        df = self.spark.read.parquet(f"{self.folder}/rows")
        scaled_cols = {
            name for statistics in stored_statistics.values() for name in statistics
        }
        return df.withColumns(
            {name: unscale_column(name) for name in df.columns if name in scaled_cols}
        )
