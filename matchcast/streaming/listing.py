"""A streaming source that detects new and rewritten files in a folder, regardless of their age.

Spark's file source tracks every file name and never reprocesses one. This source tracks no names.
It assigns files to a ring of time slots by arrival time, and its offset holds one digest of the
listing per slot. Spark starts no batch until a digest changes. The batch then contains the manifest
rows of the changed slots only: new and rewritten files, plus the few older files in the same slots.
"""

from __future__ import annotations

import json
import time
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from matchcast.session import register_pickle_by_value
from matchcast.sources.manifest import (
    MANIFEST_SCHEMA,
    ManifestEntry,
    WorkerFolder,
    to_record_batches,
    get_worker_uri,
)

register_pickle_by_value(__name__)

SLOTS, SLOT_MICROSECONDS = 1_024, 300 * 10**6
RELIST_INTERVAL = timedelta(minutes=30)
# Folders with fewer files than this are relisted on every trigger.
LARGE_FOLDER = 1_000
# Don't cache a folder modified more recently than this: with limited timestamp resolution, it could
# change again without its modification time changing.
SETTLE_TIME_SECONDS = 60


def stream_listing(
    spark: SparkSession,
    folder: str,
    sections: Sequence[str],
    relist_after: timedelta = RELIST_INTERVAL,
) -> DataFrame:
    """Return a stream of manifest rows covering each version of each file under ``sections``.

    Rows may be emitted more than once. A large folder is not relisted while its modification time
    is unchanged, so a file overwritten in place there, rather than renamed into it, is detected
    only on restart or after ``relist_after``.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    # Without this, an availableNow run would stop after replaying an interrupted batch.
    session.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", True)
    session.dataSource.register(ListingSource)
    return session.readStream.load(
        format=ListingSource.name(),
        uri=get_worker_uri(spark, folder),
        sections=json.dumps(list(sections)),
        relist_seconds=relist_after.total_seconds(),
    )


class ListingSource(DataSource):
    """Python data source used by ``stream_listing``."""

    @classmethod
    def name(cls) -> str:
        return "matchcast_listing"

    def schema(self) -> str:
        return MANIFEST_SCHEMA

    def streamReader(self, schema) -> ListingReader:
        return ListingReader(self.options)


class _FolderSummary(NamedTuple):
    """Cached summary of a non-recursive folder listing."""

    digests: Counter[int]
    folders: list[str]
    changed_at: int | None
    trusted_until: float


class ListingReader(DataSourceStreamReader):
    """Stream reader whose offsets map ``<section>@<slot>`` to the sum of the slot's file hashes."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["uri"]
        self._sections = json.loads(options["sections"])
        self._relist_seconds = float(options["relist_seconds"])
        self._summaries: dict[str, _FolderSummary] = {}

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        folder = WorkerFolder(self._uri)
        return {
            f"{section}@{slot}": f"{digest % 2**64:x}"
            for section in self._sections
            for slot, digest in sorted(self._digests(folder, section).items())
        }

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[InputPartition]:
        changed_slots = defaultdict(set)
        for key, _ in end.items() - start.items():
            section, _, slot = key.rpartition("@")
            changed_slots[section].add(int(slot))
        return [
            InputPartition((section, changed_slots[section]))
            for section in self._sections
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        section, slots = partition.value
        files = (
            _list_files_recursively(WorkerFolder(self._uri), section) if slots else ()
        )
        return to_record_batches(
            entry for entry in files if _get_time_slot(entry) in slots
        )

    def _digests(self, folder: WorkerFolder, path: str) -> Counter[int]:
        summary = self._summaries.get(path)
        is_fresh = summary is not None and time.time() < summary.trusted_until
        if not is_fresh or folder.changed_at(path) != summary.changed_at:
            summary = self._summaries[path] = self._summarize(folder, path)
        return sum(
            (self._digests(folder, subfolder) for subfolder in summary.folders),
            summary.digests,
        )

    def _summarize(self, folder: WorkerFolder, path: str) -> _FolderSummary:
        now = time.time()
        changed_at = folder.changed_at(path)
        digests = Counter()
        subfolders = []
        file_count = 0
        last_modified = changed_at / 1e9 if changed_at else now
        for entry in folder.entries(path):
            if entry.size is None:
                subfolders.append(entry.path)
            else:
                entry_hash = blake2b(repr(tuple(entry)).encode(), digest_size=8)
                digests[_get_time_slot(entry)] += int.from_bytes(entry_hash.digest())
                file_count = file_count + 1
                last_modified = max(last_modified, entry.landed_at / 1e6)
        is_cacheable = (
            file_count >= LARGE_FOLDER and last_modified < now - SETTLE_TIME_SECONDS
        )
        return _FolderSummary(
            digests, subfolders, changed_at, now + self._relist_seconds * is_cacheable
        )


def _get_time_slot(entry: ManifestEntry) -> int:
    return entry.landed_at // SLOT_MICROSECONDS % SLOTS


def _list_files_recursively(folder: WorkerFolder, path: str) -> Iterator[ManifestEntry]:
    for entry in folder.entries(path):
        yield from (
            _list_files_recursively(folder, entry.path)
            if entry.size is None
            else [entry]
        )
