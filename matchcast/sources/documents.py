"""Parsers for landed JSON documents: catalogue files, match lists and event files.

Each document must be exactly one array of objects. Anything else, including a file truncated after
a complete element, is unreadable and yields no records. In a readable document, a field that is
missing, null or of the wrong type is parsed as null.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    json_object_keys,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    when,
)

from matchcast.functions.text import parse_date
from matchcast.operators.frames import with_expensive_columns
from matchcast.sources import storage
from matchcast.sources.landing import filter_files_by_path
from matchcast.sources.workspace import write_and_read

log = logging.getLogger(__name__)

SOURCE_FOLDER = "source"

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_UNREADABLE = "unreadable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


@dataclass(frozen=True)
class DocumentKind:
    """The landing path pattern, element schema and flattened columns of a document type."""

    name: str
    path_pattern: str
    element_schema: str
    columns: Callable[[Column], dict[str, Column]]

    @property
    def folder(self) -> str:
        return f"{SOURCE_FOLDER}/{self.name}"


def match_id_from_event_path(path: Column) -> Column:
    return regexp_extract(path, EVENTS.path_pattern, 1).try_cast("bigint")


def match_list_path(competition_id: Column, season_id: Column) -> Column:
    return format_string("source/matches/%d/%d.json", competition_id, season_id)


COMPETITIONS = DocumentKind(
    "competitions",
    r"\Asource/competitions/[^/]+\.json\z",
    "competition_id:bigint, season_id:bigint, competition_name:string, season_name:string",
    lambda item: {
        name: item[name]
        for name in ("competition_id", "season_id", "competition_name", "season_name")
    },
)
MATCHES = DocumentKind(
    "matches",
    r"\Asource/matches/[0-9]+/[0-9]+\.json\z",
    "match_id:bigint, match_date:string, home_score:bigint, away_score:bigint, "
    "competition:struct<competition_id:bigint>, season:struct<season_id:bigint>, "
    "home_team:struct<home_team_name:string>, away_team:struct<away_team_name:string>",
    lambda item: {
        "match_id": item["match_id"],
        "competition_id": item["competition"]["competition_id"],
        "season_id": item["season"]["season_id"],
        "match_date": parse_date(item["match_date"]),
        "home_team": item["home_team"]["home_team_name"],
        "away_team": item["away_team"]["away_team_name"],
        "home_score": item["home_score"],
        "away_score": item["away_score"],
    },
)
EVENTS = DocumentKind(
    "events",
    r"\Asource/events/([0-9]+)\.json\z",
    "index:bigint, period:int, type:struct<name:string>, team:struct<name:string>, "
    "player:struct<id:bigint, name:string>, shot:struct<outcome:struct<name:string>>, "
    "pass:struct<type:struct<name:string>>, dribble:struct<outcome:struct<name:string>>, "
    "foul_committed:struct<card:struct<name:string>>, "
    "bad_behaviour:struct<card:struct<name:string>>",
    lambda item: {
        "event_index": item["index"],
        "period": item["period"],
        "type": item["type"]["name"],
        "team": item["team"]["name"],
        "player_id": item["player"]["id"],
        "player": item["player"]["name"],
        "shot_outcome": item["shot"]["outcome"]["name"],
        "pass_type": item["pass"]["type"]["name"],
        "dribble_outcome": item["dribble"]["outcome"]["name"],
        "foul_committed_card": item["foul_committed"]["card"]["name"],
        "bad_behaviour_card": item["bad_behaviour"]["card"]["name"],
    },
)
DOCUMENT_KINDS = (COMPETITIONS, MATCHES, EVENTS)


def is_document(path: Column) -> Column:
    return path.rlike("|".join(kind.path_pattern for kind in DOCUMENT_KINDS))


def parse_json_elements(files: DataFrame, element_schema: str) -> DataFrame:
    """Replace ``body`` with the parsed ``elements`` array, or null for an unreadable document.

    ``from_json`` accepts a single object as an array and ignores trailing text. The body is
    therefore wrapped in an envelope, and is valid only if the envelope holds exactly one document
    and its end marker is parsed. Type mismatches and syntax errors both populate the corrupt
    record column, so that column is parsed again to tell them apart.
    """
    wrapped_json = concat(lit('{"documents":['), col("body"), lit('],"ended":true}'))
    schema = f"documents array<array<struct<{element_schema}>>>, ended boolean, mismatch string"
    envelope = col("frame")
    elements = get(envelope["documents"], 0)
    is_valid = (
        envelope["ended"]
        & (size(envelope["documents"]) == 1)
        & forall(elements, lambda element: element.isNotNull())
        & (
            envelope["mismatch"].isNull()
            | json_object_keys(envelope["mismatch"]).isNotNull()
        )
    )
    parsed_df = with_expensive_columns(
        files, frame=from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn("elements", when(is_valid, elements)).drop(
        "body", "frame"
    )


def file_status(record_count: Column) -> Column:
    """Derive a file's status from its record count, where null means unreadable."""
    return (
        when(record_count.isNull(), STATUS_UNREADABLE)
        .when(record_count == 0, STATUS_EMPTY)
        .otherwise(STATUS_OK)
    )


def parse_documents(
    files: DataFrame, kind: DocumentKind, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten the files of one document type into one row per element, with a 1-based ``item_no``.

    An empty or unreadable file yields one row with a null ``item_no``; ``file_status``
    distinguishes the three cases. Events also get a ``match_id`` parsed from the file name. Of the
    input columns, only ``path`` and those in ``keep`` are retained.
    """
    matching_files = filter_files_by_path(files, kind.folder, kind.path_pattern, keep)
    if kind is EVENTS:
        matching_files = matching_files.withColumn(
            "match_id", match_id_from_event_path(col("path"))
        )
    documents = parse_json_elements(matching_files, kind.element_schema).withColumn(
        "file_status", file_status(array_size("elements"))
    )
    file_columns = documents.drop("elements").columns
    fields = (value.alias(name) for name, value in kind.columns(col("item")).items())
    return documents.select(
        *file_columns, posexplode_outer("elements").alias("place", "item")
    ).select(*file_columns, (col("place") + 1).alias("item_no"), *fields)


def load_documents(files: DataFrame, kind: DocumentKind, table_path: str) -> DataFrame:
    """Materialise the output of ``parse_documents`` as Parquet, so the JSON is parsed only once.

    The table's ``file_status=unreadable`` partition lists the files that were skipped.
    """
    documents = write_and_read(parse_documents(files, kind), table_path, "file_status")
    unreadable_path = f"{table_path}/file_status={STATUS_UNREADABLE}"
    if storage.exists(files.sparkSession, unreadable_path):
        log.warning(
            "skipped the unreadable %s files that are listed in %s",
            kind.name,
            unreadable_path,
        )
    return documents


def records(documents: DataFrame) -> DataFrame:
    """Return the records parsed from readable documents."""
    return documents.filter(col("file_status") == STATUS_OK).drop("file_status")


def unreadable_files(documents: DataFrame) -> DataFrame:
    return documents.filter(col("file_status") == STATUS_UNREADABLE).select("path")
