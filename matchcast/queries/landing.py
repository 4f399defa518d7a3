"""Queries on the raw landing-zone files stored in the ``landed_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import StructType

from matchcast.operators import cleaning, extraction
from matchcast.operators.frames import union_sources
from matchcast.plans import extraction as extraction_jobs
from matchcast.plans import preparation as preparation_jobs
from matchcast.schemas import FEATURE_COLUMNS, PLAYER_SOG, TEAM_SOG
from matchcast.sources import documents, feature_files, landing
from matchcast.sources.prepared import PreparedSets
from matchcast.sources.tables import read_archive, read_match_data, read_table
from matchcast.sources.workspace import new_output_folder, new_scratch_folder

_FEATURE_OVERVIEW_SCHEMA = (
    "granularity string, path string, line_no bigint, match_id bigint, player_id bigint, "
    "match_date date, home_team string, player_name string, ht_shots_home double, "
    "ht_shots_away double, ft_shots_home double, ht_corners_diff double, total_goals double, "
    "goals_home_frac double, total_sog double, source_context string, competition_type string"
)


def _read_landed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "landed_files")


def _unpack_landed_files(
    spark: SparkSession, sf_dir: str, subdir: str, output_dir: str | None = None
) -> str:
    """Unpack the landed files under ``subdir`` and return the destination root directory."""
    root = output_dir or new_scratch_folder(spark)
    landing.unpack(_read_landed_files(spark, sf_dir), root, subdir)
    return root


def _read_documents(
    spark: SparkSession, sf_dir: str, kind: documents.DocumentKind
) -> DataFrame:
    files_df = landing.read_folder(
        spark, _unpack_landed_files(spark, sf_dir, kind.folder), kind.folder
    )
    table_path = new_output_folder(spark, kind.name)
    return documents.records(documents.load_documents(files_df, kind, table_path))


def read_competition_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the competition catalogue files into typed records, reporting unreadable files."""
    return _read_documents(spark, sf_dir, documents.COMPETITIONS)


def read_match_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the per-season match lists into one table, reporting unreadable files."""
    return _read_documents(spark, sf_dir, documents.MATCHES)


def read_event_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the nested event documents into one table, reporting unreadable files."""
    return _read_documents(spark, sf_dir, documents.EVENTS).drop("path")


def audit_landed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's kind, read status and record count, and quarantine unreadable files."""
    reports_dir = new_output_folder(spark, "audit")
    return extraction_jobs.audit_landed_files(
        _read_landed_files(spark, sf_dir), reports_dir
    )


def load_feature_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the main columns of all feature files, unioning old and new schemas by column name."""
    root = _unpack_landed_files(spark, sf_dir, landing.FEATURES_FOLDER)
    tables = feature_files.load_feature_tables(
        spark, f"{root}/{landing.FEATURES_FOLDER}"
    )
    overview_schema = StructType.fromDDL(_FEATURE_OVERVIEW_SCHEMA)
    path = concat(lit(f"{landing.FEATURES_FOLDER}/"), "path")
    return union_sources(df.to(overview_schema) for df in tables.values()).withColumn(
        "path", path
    )


def clean_feature_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate feature rows by match or player key, keeping the first and a per-key row count."""
    columns = ("match_id", "player_id", "total_goals", "total_sog")
    is_player = col("granularity") == PLAYER_SOG
    features_df = (
        feature_files.parse_landed_features(_read_landed_files(spark, sf_dir), columns)
        .filter(~is_player | col("player_id").isNotNull())
        .select(
            "granularity",
            "path",
            "line_no",
            "match_id",
            when(is_player, col("player_id")).alias("player_id"),
            when(is_player, col("total_sog"))
            .otherwise(col("total_goals"))
            .alias("target"),
        )
    )
    id_columns = ["match_id", "player_id"]
    deduplicated_df = cleaning.deduplicate_by_key(
        features_df, ["granularity", *id_columns], ["path", "line_no"], ["match_id"]
    )
    return deduplicated_df.select(
        "granularity", "path", "line_no", *id_columns, "copies", "target"
    )


def merge_feature_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one ``team_sog`` row per match, with source precedence archive > files > events."""
    landed_df = feature_files.parse_landed_features(
        _read_landed_files(spark, sf_dir), FEATURE_COLUMNS[TEAM_SOG]
    )
    sources = {
        "archive": read_archive(spark, sf_dir, TEAM_SOG),
        "files": landed_df.filter(col("granularity") == TEAM_SOG).drop("granularity"),
        "events": extraction.team_sog(*read_match_data(spark, sf_dir)),
    }
    merged_df = preparation_jobs.merge_into_table(
        sources, new_output_folder(spark, "team-sog")
    )
    key_column, *feature_columns = FEATURE_COLUMNS[TEAM_SOG]
    return merged_df.select(key_column, "origin", "copies", *feature_columns)


def resume_source_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume an interrupted extraction in a copy of its features folder and report the actions taken."""
    root = _unpack_landed_files(
        spark, sf_dir, landing.FEATURES_FOLDER, new_output_folder(spark, "resume")
    )
    return extraction_jobs.extract_from_documents(
        _read_landed_files(spark, sf_dir),
        f"{root}/{landing.FEATURES_FOLDER}",
        f"{root}/reports",
    )


def prepare_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store train and holdout sets from the feature files, then summarize the splits."""
    root = _unpack_landed_files(spark, sf_dir, landing.FEATURES_FOLDER)
    dataset_store = PreparedSets.inside(spark, new_output_folder(spark, "preparation"))
    prepared = preparation_jobs.prepare_datasets(
        f"{root}/{landing.FEATURES_FOLDER}", dataset_store
    )
    return preparation_jobs.summarize_splits(prepared)
