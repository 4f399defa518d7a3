"""Extraction jobs that build feature files from events, restartable per competition season."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from matchcast.operators import extraction
from matchcast.operators.audit import audit_files
from matchcast.operators.frames import first_per_key, materialize_summary, union_sources
from matchcast.operators.joins import apply_bloom_filter, approximate_semi_join
from matchcast.schemas import PLAYER_SOG, TEAM_OUTCOME, TEAM_SOG
from matchcast.session import run_concurrently
from matchcast.sources import documents, feature_files
from matchcast.sources.workspace import materialize, scratch_scope, write_and_read

log = logging.getLogger(__name__)


def write_report(rows: DataFrame, reports_folder: str, name: str) -> DataFrame:
    """Write a report of skipped or modified inputs, warn if it is non-empty, and read it back."""
    path = f"{reports_folder}/{name}"
    report = write_and_read(rows, path)
    if row_count := report.count():
        log.warning("%d %s are listed in %s", row_count, name.replace("_", " "), path)
    return report


def filter_events_by_matches(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Filter events to the given matches, allowing a few false positives.

    The filter is applied at the scan, so a restart does not aggregate the events of finished
    matches, regardless of how many matches are still pending.
    """
    return approximate_semi_join(events, matches, "match_id")


def build_feature_tables(
    events: DataFrame, enriched_matches: DataFrame
) -> dict[str, DataFrame]:
    """Build the three feature tables for the given matches.

    Results are materialized, so the events are scanned only once for teams and once for
    players. A match appears in either all three tables or none.
    """
    events = filter_events_by_matches(enriched_matches, events)
    player_actions = extraction.count_player_actions(events)
    team_actions = extraction.count_team_actions(events)
    match_actions, player_features = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            extraction.count_match_actions(team_actions, enriched_matches)
        ),
        lambda: materialize(
            extraction.build_player_sog_table(player_actions, enriched_matches)
        ),
    )
    return {
        TEAM_OUTCOME: extraction.build_team_outcome_table(match_actions),
        TEAM_SOG: extraction.build_team_sog_table(match_actions),
        PLAYER_SOG: player_features,
    }


@scratch_scope()
def extract_feature_files(
    events: DataFrame,
    matches: DataFrame,
    competitions: DataFrame,
    features_folder: str,
    reports_folder: str,
    force: bool = False,
) -> DataFrame:
    """Write feature files for unfinished contexts, or for all contexts if ``force`` is set.

    Invalid matches are skipped and listed in the ``rejected_matches`` report, which also covers
    finished contexts. Returns the same per-context summary as ``extract_from_documents``.
    """
    enriched = extraction.enrich_matches(matches, competitions)
    contexts = (
        enriched.select("source_context", lit(True).alias("has_list"))
        .dropna()
        .distinct()
    )
    seasons = materialize_summary(
        feature_files.with_finished_flag(contexts, features_folder, force)
    )
    unfinished = seasons.filter(~col("finished"))
    pending = materialize(enriched.join(unfinished, "source_context", "left_semi"))
    # Only this count needs the events of finished matches, and it reads a single column.
    event_counts = events.groupBy("match_id").agg(count("*").alias("event_rows"))
    reports = {"rejected_matches": extraction.rejected_matches(event_counts, enriched)}
    return _extract_pending_matches(
        events, seasons, pending, reports, features_folder, reports_folder
    )


def get_valid_catalogue_entries(competition_documents: DataFrame) -> DataFrame:
    """Return catalogue entries without nulls, adding their context and competition type."""
    return extraction.with_context(documents.records(competition_documents).dropna())


@scratch_scope()
def extract_from_documents(
    files: DataFrame, features_folder: str, reports_folder: str, force: bool = False
) -> DataFrame:
    """Build the missing feature files from a data folder's JSON documents.

    Returns one row per catalogued context with the ``action`` taken: ``skipped`` if already
    finished, ``no_match_list``, ``empty`` if it has no valid match, otherwise ``written``. These
    rows are written to the ``extracted_contexts`` report and their totals to ``extracted_totals``,
    alongside ``unreadable_files``, ``seasons_without_matches`` and ``rejected_matches``.

    Event files of finished matches are not parsed; if stored individually, they are not opened.
    """
    spark = files.sparkSession

    def load_documents(
        kind: documents.DocumentKind, source_files: DataFrame = files
    ) -> DataFrame:
        return materialize(documents.parse_documents(source_files, kind))

    catalogue, match_lists = run_concurrently(
        spark,
        lambda: load_documents(documents.COMPETITIONS),
        lambda: load_documents(documents.MATCHES),
    )
    seasons = materialize_summary(
        _get_season_status(catalogue, match_lists, features_folder, force)
    )
    pending = materialize(
        documents.records(match_lists)
        .join(seasons.filter(~col("finished")), "path")
        .select(*extraction.MATCH_COLUMNS, "item_no")
    )
    keyed_files = files.withColumn(
        "match_id", documents.match_id_from_event_path(col("path"))
    )
    event_files = load_documents(
        documents.EVENTS, apply_bloom_filter(keyed_files, pending, "match_id")
    )
    events = documents.records(event_files)
    event_counts = events.groupBy("match_id").agg(count("*").alias("event_rows"))

    parsed_files = (
        catalogue,
        match_lists,
        event_files.join(pending, "match_id", "left_semi"),
    )
    reports = {
        "unreadable_files": union_sources(
            map(documents.unreadable_files, parsed_files)
        ),
        "seasons_without_matches": seasons.filter(
            ~col("finished") & ~col("has_list")
        ).select("source_context", "path"),
        "rejected_matches": extraction.rejected_matches(event_counts, pending).filter(
            col("reason") != "unlisted_match"
        ),
    }
    return _extract_pending_matches(
        events, seasons, pending, reports, features_folder, reports_folder
    )


def extracted_totals(contexts: DataFrame) -> DataFrame:
    """Aggregate per-context extraction results into a single row of totals."""
    count_columns = ("match_rows", "rejected_rows", "player_rows")
    return contexts.agg(
        count_if(col("action") == "written").alias("written_contexts"),
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
    )


def audit_landed_files(files: DataFrame, reports_folder: str) -> DataFrame:
    """Write a data folder's ``file_audit`` report and ``unreadable_files`` quarantine list."""
    audit = write_and_read(audit_files(files), f"{reports_folder}/file_audit")
    unreadable = audit.filter(col("status") == documents.STATUS_UNREADABLE).select(
        "path"
    )
    write_report(unreadable, reports_folder, "unreadable_files")
    return audit


def _get_season_status(
    catalogue: DataFrame, match_lists: DataFrame, features_folder: str, force: bool
) -> DataFrame:
    """Return each context's competition type, match list ``path``, ``has_list`` and ``finished``."""
    entries = first_per_key(
        get_valid_catalogue_entries(catalogue), ["source_context"], ["path", "item_no"]
    )
    list_path = documents.match_list_path(col("competition_id"), col("season_id"))
    contexts = entries.select(
        "source_context", "competition_type", list_path.alias("path")
    )
    list_status = match_lists.groupBy("path").agg(
        bool_or(col("file_status") != documents.STATUS_UNREADABLE).alias("has_list")
    )
    return (
        feature_files.with_finished_flag(contexts, features_folder, force)
        .join(list_status, "path", "left")
        .fillna({"has_list": False})
    )


def _extract_pending_matches(
    events: DataFrame,
    seasons: DataFrame,
    pending: DataFrame,
    reports: Mapping[str, DataFrame],
    features_folder: str,
    reports_folder: str,
) -> DataFrame:
    """Write the pending matches' feature files and the reports, and return the actions taken."""
    tables = build_feature_tables(events, pending)
    reports = {
        **reports,
        "names_with_line_breaks": feature_files.names_with_line_breaks(tables),
    }
    actions, *_ = run_concurrently(
        events.sparkSession,
        lambda: materialize_summary(
            _summarize_context_actions(seasons, pending, tables)
        ),
        lambda: feature_files.write_feature_files(tables, features_folder),
        *(
            partial(write_report, df, reports_folder, name)
            for name, df in reports.items()
        ),
    )
    contexts = write_and_read(
        actions.hint("rebalance"), f"{reports_folder}/extracted_contexts"
    )
    write_and_read(extracted_totals(contexts), f"{reports_folder}/extracted_totals")
    return contexts


def _summarize_context_actions(
    seasons: DataFrame, pending: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    count_sources = {
        "listed_rows": pending,
        "match_rows": tables[TEAM_OUTCOME],
        "player_rows": tables[PLAYER_SOG],
    }
    counts = (
        union_sources(
            df.select("source_context", lit(1).alias(name))
            for name, df in count_sources.items()
        )
        .groupBy("source_context")
        .agg(*(count(name).alias(name) for name in count_sources))
    )
    action = (
        when(col("finished"), "skipped")
        .when(~col("has_list"), "no_match_list")
        .when(col("match_rows") == 0, "empty")
        .otherwise("written")
    )
    return (
        seasons.join(counts, "source_context", "left")
        .fillna(dict.fromkeys(count_sources, 0))
        .select(
            "source_context",
            action.alias("action"),
            "match_rows",
            (col("listed_rows") - col("match_rows")).alias("rejected_rows"),
            "player_rows",
        )
    )
