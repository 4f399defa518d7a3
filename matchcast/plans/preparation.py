"""Preparation jobs: build train and holdout sets, scalers and lookup tables from feature tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from matchcast.operators import cleaning
from matchcast.operators.feature_store import (
    STORE_GRANULARITIES,
    build_feature_store,
    get_stored_features,
)
from matchcast.operators.frames import union_sources
from matchcast.operators.scaling import Scaler
from matchcast.operators.splitting import stratified_split
from matchcast.schemas import HOLDOUT, PLAYER_SOG, TEAM_OUTCOME, TEAM_SOG, TRAIN
from matchcast.session import map_concurrently, run_concurrently
from matchcast.sources import storage
from matchcast.sources.feature_files import load_feature_tables
from matchcast.sources.prepared import FeatureStore, PreparedSets
from matchcast.sources.workspace import materialize, scratch_scope

# Target column summed as the control total for each prepared table.
CONTROL_TOTAL_COLUMNS = {
    TEAM_OUTCOME: "total_corners",
    TEAM_SOG: "total_goals",
    PLAYER_SOG: "total_sog",
}


def prepare_table(
    df: DataFrame, granularity: str, medians_from_train: bool = False
) -> tuple[DataFrame, Scaler]:
    """Clean, enrich, split and scale one feature table, whose ``row_id`` must be unique.

    The scaler is fitted on training rows only. Imputation medians are computed over the whole
    table by default; set ``medians_from_train`` to exclude holdout rows from them too.
    """
    cleaned_df = cleaning.backfill_competition_type(
        cleaning.drop_constant_columns(df, granularity)
    )
    is_train = col("split") == TRAIN
    if medians_from_train:
        split_df = stratified_split(cleaned_df)
        medians = cleaning.compute_exact_medians(split_df.filter(is_train))
    else:
        split_df, medians = run_concurrently(
            df.sparkSession,
            lambda: stratified_split(cleaned_df),
            lambda: cleaning.compute_exact_medians(cleaned_df),
        )
    enriched_df = cleaning.enrich(
        cleaning.fill_missing_values(split_df, medians), granularity
    )
    scaler = Scaler.fit(enriched_df.filter(is_train))
    return scaler.transform(enriched_df), scaler


def prepare_tables(
    tables: Mapping[str, DataFrame],
    sets: PreparedSets,
    medians_from_train: bool = False,
) -> dict[str, DataFrame]:
    """Prepare and write each table with its scaler, and return the persisted datasets."""

    def prepare_and_write(granularity: str) -> DataFrame:
        prepared_df, scaler = prepare_table(
            tables[granularity], granularity, medians_from_train
        )
        stored_df = sets.write(granularity, prepared_df)
        sets.write_scaler(granularity, scaler)
        return stored_df

    return map_concurrently(sets.spark, prepare_and_write, tables)


@scratch_scope()
def prepare_datasets(
    features_folder: str, sets: PreparedSets, medians_from_train: bool = False
) -> dict[str, DataFrame]:
    """Run ``prepare_tables`` on a folder of feature files, overwriting any previous outputs.

    Raises ``FileNotFoundError`` if a granularity has no file.
    """
    tables = load_feature_tables(sets.spark, features_folder)
    materialized_tables = map_concurrently(
        sets.spark,
        lambda granularity: materialize(
            tables[granularity].drop("granularity", "path", "line_no")
        ),
        tables,
    )
    return prepare_tables(materialized_tables, sets, medians_from_train)


def summarize_splits(prepared: Mapping[str, DataFrame]) -> DataFrame:
    """Return split row counts and a control total per granularity and competition type."""

    def summarize_table(granularity: str, df: DataFrame) -> DataFrame:
        target = CONTROL_TOTAL_COLUMNS[granularity]
        control_column = (
            col(target) if target in df.columns else lit(None).cast("double")
        )
        return df.groupBy(
            lit(granularity).alias("granularity"), "competition_type"
        ).agg(
            count_if(col("split") == TRAIN).alias("train_rows"),
            count_if(col("split") == HOLDOUT).alias("holdout_rows"),
            F.sum(control_column).alias("target_sum"),
        )

    return union_sources(
        summarize_table(granularity, df) for granularity, df in prepared.items()
    )


def build_store_from_archives(
    archives: Mapping[str, DataFrame], store: FeatureStore, scaled: bool = True
) -> DataFrame:
    """Build the feature store from full archives, imputing nulls and standardising if ``scaled``."""

    def prepare_archive(granularity: str) -> tuple[DataFrame, Scaler]:
        archive = archives[granularity]
        features = [
            name for name in get_stored_features(granularity) if name in archive.columns
        ]
        enriched_df = cleaning.clean_and_enrich(archive, granularity, features)
        scaler = Scaler.fit(enriched_df, features if scaled else [])
        return scaler.transform(enriched_df), scaler

    prepared = map_concurrently(store.spark, prepare_archive, archives)
    return store.write(
        build_feature_store(
            {granularity: df for granularity, (df, _) in prepared.items()}
        ),
        {granularity: scaler for granularity, (_, scaler) in prepared.items()},
    )


def build_store_from_prepared_sets(
    sets: PreparedSets, store: FeatureStore
) -> DataFrame:
    """Build the feature store from the available saved train and holdout sets."""
    return store.write(
        build_feature_store({name: sets.read(name) for name in STORE_GRANULARITIES}),
        {name: sets.read_scaler(name) for name in STORE_GRANULARITIES},
    )


def merge_into_table(
    sources: Mapping[str, DataFrame], table: str, keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    """Insert source rows whose keys are not yet in the table, and return the full table.

    Existing rows are never updated, so rerunning an interrupted job adds only the missing rows.
    Each run writes to its own sub-folder because append mode would also commit files left behind
    by a killed run.
    """
    merged = cleaning.merge_sources(sources, keys)
    spark = merged.sparkSession
    reader = spark.read.schema(merged.schema).option("recursiveFileLookup", True)
    if storage.exists(spark, table):
        merged = merged.join(reader.parquet(table), list(keys), "left_anti")
    merged.write.parquet(f"{table}/added-{uuid.uuid4().hex}")
    return reader.parquet(table)
