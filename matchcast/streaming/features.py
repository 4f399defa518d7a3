"""Incrementally update feature tables as match data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from matchcast.operators import extraction
from matchcast.operators.frames import first_per_key, last_per_key, union_sources
from matchcast.plans.extraction import get_valid_catalogue_entries
from matchcast.schemas import GRANULARITIES, PLAYER_SOG, TEAM_OUTCOME, TEAM_SOG
from matchcast.session import map_concurrently
from matchcast.sources import documents, landing
from matchcast.sources.workspace import materialize
from matchcast.streaming.listing import stream_listing
from matchcast.streaming.sinks import TransactionalTables, build_replace_changeset

INGESTED = "ingested"

_INGESTION_ORDER = ["path", "item_no"]
# Per-match staging data, tracked by source path so a rewritten file's old rows can be retracted.
_STAGING_TABLES = ("listings", "team_actions", "player_actions")


class SourceIngest:
    """Incrementally updates the three feature tables from catalogue, match and event files.

    Files may arrive out of order, arbitrarily late, or again under the same path. A match is
    pending until its listing, season and events have all arrived, and then appears in all three
    tables. Listings and catalogue entries are deduplicated by keeping the first by path and item
    number, so a later file may update or remove a match. Each micro-batch rebuilds only the
    matches affected by its files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table_keys = dict.fromkeys(
            (*_STAGING_TABLES, "matches", *GRANULARITIES), "match_id"
        )
        self._spark = spark
        self._tables = TransactionalTables(
            spark, folder, {"files": "path", **table_keys}, ["catalogue"]
        )

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream of ``path``, ``body`` and ``landed_at``, e.g. a packed landing folder."""
        return self._tables.start(files, self._ingest, interval=interval)

    def follow_folder(self, folder: str, interval: str | None = None) -> StreamingQuery:
        """Watch a raw landing folder and ingest new or modified files.

        A trigger with no new files starts no micro-batch. Otherwise, only the files emitted by
        ``stream_listing`` are checked against those already processed.
        """

        def ingest_new_files(batch_df: DataFrame) -> dict[str, DataFrame]:
            new_files_df = materialize(
                batch_df.filter(documents.is_document(col("path")))
            )
            if self._tables.has("files"):
                processed_df = self._tables.read(
                    "files", matching=new_files_df.select("path")
                )
                new_files_df = materialize(
                    new_files_df.join(processed_df, ["path", "landed_at"], "left_anti")
                )
            return self._ingest(landing.read_manifest_files(new_files_df, folder))

        subfolders = [kind.folder for kind in documents.DOCUMENT_KINDS]
        listing_stream = stream_listing(self._spark, folder, subfolders)
        return self._tables.start(listing_stream, ingest_new_files, interval=interval)

    def read(self, granularity: str) -> DataFrame:
        return self._tables.read(granularity)

    def matches(self) -> DataFrame:
        """Return all known matches with ``event_rows`` and ``status`` (ingested or why pending)."""
        return self._tables.read("matches")

    def unreadable_files(self) -> DataFrame:
        return documents.unreadable_files(self._tables.read("files"))

    def _ingest(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        version_count, path_count = batch_df.agg(
            count("path"), count_distinct("path")
        ).first()
        if not path_count and self._tables.has("files"):
            return {}
        if version_count > path_count:
            batch_df = last_per_key(batch_df, ["path"], ["landed_at", "body"])

        def parse(kind: documents.DocumentKind) -> DataFrame:
            return materialize(
                documents.parse_documents(batch_df, kind, keep=["landed_at"])
            )

        parsed = map_concurrently(self._spark, parse, documents.DOCUMENT_KINDS)
        files = materialize(
            union_sources(parsed.values())
            .groupBy("path", "landed_at", "file_status")
            .agg(collect_set("match_id").alias("match_ids"))
        )
        catalogue = get_valid_catalogue_entries(
            parsed[documents.COMPETITIONS].drop("landed_at")
        )
        catalogue = self._revised("catalogue", catalogue, files)
        affected_ids = self._touched_matches(files, catalogue)

        events = documents.records(parsed[documents.EVENTS])
        incoming_tables = {
            "listings": documents.records(parsed[documents.MATCHES]).dropna(
                subset="match_id"
            ),
            "team_actions": extraction.count_team_actions(events, "path"),
            "player_actions": extraction.count_player_actions(events, "path"),
        }
        staging_tables = map_concurrently(
            self._spark,
            lambda name: self._revised(
                name, incoming_tables[name], files, affected_ids
            ),
            incoming_tables,
        )
        match_tables = {
            **staging_tables,
            **_build_match_tables(catalogue, **staging_tables),
        }
        changesets = {
            name: build_replace_changeset(affected_ids, df)
            for name, df in match_tables.items()
        }
        return {"files": files, "catalogue": catalogue, **changesets}

    def _revised(
        self,
        name: str,
        incoming_df: DataFrame,
        files: DataFrame,
        match_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Union the incoming rows with the stored rows from files outside this micro-batch."""
        if self._tables.has(name):
            retained_df = self._tables.read(name, match_ids).join(
                files, "path", "left_anti"
            )
            incoming_df = incoming_df.unionByName(retained_df)
        return materialize(incoming_df)

    def _touched_matches(self, files: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Return IDs of matches in the files' new or previous versions, or in a changed season."""
        match_id_col = explode("match_ids").alias("match_id")
        affected_dfs = [files.select(match_id_col)]
        if self._tables.has("files"):
            affected_dfs.append(
                self._tables.read("files", files.select("path")).select(match_id_col)
            )
            old_seasons = _deduplicate_seasons(self._tables.read("catalogue"))
            new_seasons = _deduplicate_seasons(catalogue)
            changed_seasons = old_seasons.subtract(new_seasons).union(
                new_seasons.subtract(old_seasons)
            )
            if not changed_seasons.isEmpty():
                listings = self._tables.read("listings").join(
                    changed_seasons, extraction.SEASON_KEY, "semi"
                )
                affected_dfs.append(listings.select("match_id"))
        return materialize(union_sources(affected_dfs).distinct())


def _deduplicate_seasons(catalogue: DataFrame) -> DataFrame:
    return first_per_key(catalogue, extraction.SEASON_KEY, _INGESTION_ORDER).drop(
        *_INGESTION_ORDER
    )


def _build_match_tables(
    catalogue: DataFrame,
    listings: DataFrame,
    team_actions: DataFrame,
    player_actions: DataFrame,
) -> dict[str, DataFrame]:
    """Build the match status and feature tables from the catalogue and staging data."""
    deduplicated_listings = first_per_key(listings, ["match_id"], _INGESTION_ORDER)
    enriched_matches = materialize(
        extraction.enrich_matches(
            deduplicated_listings, _deduplicate_seasons(catalogue)
        )
    )
    match_actions = materialize(
        extraction.count_match_actions(team_actions, enriched_matches)
    )
    return {
        "matches": extraction.validate_matches(team_actions, enriched_matches).select(
            "match_id", coalesce("reason", lit(INGESTED)).alias("status"), "event_rows"
        ),
        TEAM_OUTCOME: extraction.build_team_outcome_table(match_actions),
        TEAM_SOG: extraction.build_team_sog_table(match_actions),
        PLAYER_SOG: extraction.build_player_sog_table(player_actions, enriched_matches),
    }


class LateEventUpsert:
    """Upserts one ``team_outcome`` row per match, no matter how late its events arrive.

    No event may be dropped, so a watermark could never evict Spark's state. Running counts are
    kept in a table instead, and each micro-batch rewrites only the matches it has events for.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table_names = "team_actions", TEAM_OUTCOME, "rejected_matches"
        self._tables = TransactionalTables(
            spark, folder, dict.fromkeys(table_names, "match_id")
        )

    def start(
        self,
        events: DataFrame,
        enriched_matches: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
            totals = self._running_totals(
                materialize(extraction.count_team_actions(batch_df))
            )
            affected_ids = totals.select("match_id").distinct()
            affected_matches = enriched_matches.join(
                affected_ids, "match_id", "left_semi"
            )
            match_actions = extraction.count_match_actions(totals, enriched_matches)
            return {
                "team_actions": totals,
                TEAM_OUTCOME: build_replace_changeset(
                    affected_ids, extraction.build_team_outcome_table(match_actions)
                ),
                "rejected_matches": build_replace_changeset(
                    affected_ids, extraction.rejected_matches(totals, affected_matches)
                ),
            }

        return self._tables.start(events, process_batch, interval=interval)

    def read(self) -> DataFrame:
        return self._tables.read(TEAM_OUTCOME)

    def rejections(self) -> DataFrame:
        """Return one row per rejected match that has events, with the reason and event count."""
        return self._tables.read("rejected_matches")

    def _running_totals(self, incoming_df: DataFrame) -> DataFrame:
        if not self._tables.has("team_actions"):
            return incoming_df
        key_cols = ["match_id", "team"]
        sum_exprs = (
            F.sum(name).alias(name)
            for name in incoming_df.columns
            if name not in key_cols
        )
        combined_df = self._tables.with_stored("team_actions", incoming_df)
        return materialize(combined_df.groupBy(key_cols).agg(*sum_exprs))
