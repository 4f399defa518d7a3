"""Readers for named Parquet tables, each stored as a file or folder called ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast import schemas

ARCHIVE_TABLES = {
    schemas.TEAM_OUTCOME: "outcome_archive",
    schemas.TEAM_SOG: "sog_archive",
    schemas.PLAYER_SOG: "player_archive",
}

TABLE_SCHEMAS = {
    "competition_seasons": schemas.CATALOGUE_SCHEMA,
    "season_matches": schemas.MATCH_SCHEMA,
    "match_events": schemas.EVENT_SCHEMA,
    "key_passes": schemas.KEY_PASS_SCHEMA,
    "landed_files": f"{schemas.LANDED_FILE_SCHEMA}, landed_at timestamp",
    "feed_snapshots": schemas.SNAPSHOT_SCHEMA,
    "prediction_requests": schemas.REQUEST_SCHEMA,
    "prediction_clicks": schemas.CLICK_SCHEMA,
    "model_terms": schemas.TERM_SCHEMA,
    "model_outputs": schemas.OUTPUT_SCHEMA,
}

MAX_BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from a file are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_archive(spark: SparkSession, folder: str, granularity: str) -> DataFrame:
    """Read the loaded but unprepared features of historical matches, inferring the schema."""
    return spark.read.parquet(f"{folder}/{ARCHIVE_TABLES[granularity]}.parquet")


def read_archives(
    spark: SparkSession, folder: str, *granularities: str
) -> dict[str, DataFrame]:
    """Read the archives for the given granularities, or all three by default."""
    return {
        granularity: read_archive(spark, folder, granularity)
        for granularity in granularities or schemas.GRANULARITIES
    }


def read_match_data(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read events, matches and the catalogue, in the order the extraction operators expect."""
    return (
        read_table(spark, folder, "match_events"),
        read_table(spark, folder, "season_matches"),
        read_table(spark, folder, "competition_seasons"),
    )


def read_player_data(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    """Return the ``read_match_data`` tables, followed by the key passes."""
    return *read_match_data(spark, folder), read_table(spark, folder, "key_passes")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    # By default, the file source ignores files more than a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )
    # It also rejects a path to a single file, but accepts a glob that matches it.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{{{name}}}.parquet")
