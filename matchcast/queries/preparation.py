"""Queries that clean, profile, split and scale the archived feature rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchcast.models.specs import get_specs_for_granularity
from matchcast.operators import cleaning, history, profiling, splitting
from matchcast.operators.feature_store import STORE_GRANULARITIES, STORE_KEY
from matchcast.operators.frames import get_measure_columns, union_sources
from matchcast.operators.scaling import Scaler, get_scalable_columns
from matchcast.plans import preparation as jobs
from matchcast.schemas import (
    GRANULARITIES,
    HALFTIME_DIFFERENCES,
    PLAYER_SOG,
    TEAM_OUTCOME,
    TEAM_SOG,
    home_away_columns,
)
from matchcast.session import map_concurrently, run_concurrently
from matchcast.sources.prepared import FeatureStore, PreparedSets
from matchcast.sources.tables import read_archive, read_archives
from matchcast.sources.workspace import new_output_folder


def _union_archive_results(
    spark: SparkSession, sf_dir: str, query: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Run ``query`` on the three archives and union the results with a ``granularity`` column."""

    def run_query(granularity: str) -> DataFrame:
        result_df = query(read_archive(spark, sf_dir, granularity), granularity)
        return result_df.select(lit(granularity).alias("granularity"), "*")

    return union_sources(map_concurrently(spark, run_query, GRANULARITIES).values())


def ingest_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts and control totals for the three archives, per source context and overall."""
    return profiling.summarize_ingest(read_archives(spark, sf_dir))


def impute_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the match archive's constant column and impute missing numeric values with exact medians."""
    archive_df = read_archive(spark, sf_dir, TEAM_OUTCOME)
    return cleaning.impute_medians(
        cleaning.drop_constant_columns(archive_df, TEAM_OUTCOME)
    )


def enrich_player_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the backfilled competition type and World Cup interaction for each archived player row."""
    enriched_df = cleaning.enrich(read_archive(spark, sf_dir, PLAYER_SOG), PLAYER_SOG)
    id_columns = ("row_id", "player_id", "match_id")
    return enriched_df.select(
        *id_columns,
        "source_context",
        "competition_type",
        cleaning.WORLD_CUP_INTERACTION,
    )


def player_history_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each player's mean shots on goal using prior matches only."""
    return history.compute_player_history_averages(
        read_archive(spark, sf_dir, PLAYER_SOG)
    )


def stratified_holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign archived rows to train or a 10% holdout, stratified exactly by competition type."""

    def split_archive(archive_df: DataFrame, _: str) -> DataFrame:
        split_df = splitting.stratified_split(
            cleaning.backfill_competition_type(archive_df)
        )
        return split_df.select("row_id", "competition_type", "split")

    return _union_archive_results(spark, sf_dir, split_archive)


def assign_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each archived match a cross-validation fold, both unstratified and stratified by outcome."""
    archive_df = read_archive(spark, sf_dir, TEAM_OUTCOME)
    fold_col, stratified_fold_col = run_concurrently(
        spark,
        lambda: splitting.fold_column(archive_df),
        lambda: splitting.fold_column(archive_df, label=col("outcome")),
    )
    return archive_df.select(
        "row_id", fold_col.alias("fold"), stratified_fold_col.alias("stratified_fold")
    )


def fit_scalers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a scaler on each full archive, and return the statistics read back from storage."""
    prepared_sets = PreparedSets.inside(spark, new_output_folder(spark, "scalers"))

    def fit_scaler(archive_df: DataFrame, granularity: str) -> DataFrame:
        cleaned_df = cleaning.clean_and_enrich(
            archive_df, granularity, get_scalable_columns(archive_df)
        )
        return prepared_sets.write_scaler(granularity, Scaler.fit(cleaned_df))

    return _union_archive_results(spark, sf_dir, fit_scaler)


def scaled_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the goals archive's stored train and holdout rows, scaled with train statistics only."""
    prepared_sets = PreparedSets.inside(spark, new_output_folder(spark, "preparation"))
    scaled_df = jobs.prepare_tables(
        read_archives(spark, sf_dir, TEAM_SOG), prepared_sets
    )[TEAM_SOG]
    return scaled_df.select(
        "row_id",
        "match_id",
        "split",
        "competition_type",
        *get_measure_columns(scaled_df),
    )


def build_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each archived match's standardised first-half features for lookup by id."""
    store_df = jobs.build_store_from_archives(
        read_archives(spark, sf_dir, *STORE_GRANULARITIES),
        FeatureStore(spark, new_output_folder(spark, "feature-store")),
    )
    team_columns = home_away_columns(
        "ht_shots", "ht_sog", "ht_goals", "ht_fouls", "ht_corners", "ht_yellow_cards"
    )
    return store_df.select(
        *STORE_KEY, "row_id", "competition_type", *HALFTIME_DIFFERENCES, *team_columns
    )


def constant_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each numeric archive column's missing-value count and range, and whether it is constant."""
    return _union_archive_results(
        spark, sf_dir, lambda df, _: profiling.detect_constant_columns(df)
    )


def approximate_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate medians for imputing every numeric archive column, in a single pass."""
    return _union_archive_results(
        spark, sf_dir, lambda df, _: profiling.compute_approximate_medians(df)
    )


def target_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of each regression target, overall and per competition type."""

    def profile_archive(archive_df: DataFrame, granularity: str) -> DataFrame:
        targets = [
            spec.target
            for spec in get_specs_for_granularity(granularity)
            if not spec.is_classifier
        ]
        cleaned_df = cleaning.clean_and_enrich(archive_df, granularity, targets)
        return profiling.profile_targets(cleaned_df, targets)

    return _union_archive_results(spark, sf_dir, profile_archive).drop("granularity")


def feature_target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of each first-half feature with each target in the same table."""

    def compute_correlations(archive_df: DataFrame, granularity: str) -> DataFrame:
        targets = [spec.target for spec in get_specs_for_granularity(granularity)]
        return profiling.compute_feature_target_correlation(archive_df, targets)

    return _union_archive_results(spark, sf_dir, compute_correlations)
