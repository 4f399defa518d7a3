"""Scan raw files using a manifest: a materialized table with one row per file.

Spark's built-in file sources list a folder on the driver and keep every file name in its memory.
They also skip empty files and names such as ``_name``, ``.name`` and ``a:b``. Here, executors list
the folder once and write directly to the manifest. Filters are applied to the manifest, so only the
remaining files are repartitioned by size and opened.
"""

from __future__ import annotations

import math
import os
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, struct, zeroifnull

from matchcast.operators.frames import create_local_dataframe, union_sources
from matchcast.session import get_max_partition_bytes, register_pickle_by_value
from matchcast.sources import storage
from matchcast.sources.workspace import materialize

register_pickle_by_value(__name__)

MANIFEST_SCHEMA = "path string, size bigint, landed_at timestamp"

# After listing this many subfolders, a task returns the rest to be redistributed.
FOLDERS_PER_TASK = 500
# A mounted file system lists many names per call, but each size needs its own stat call. Beyond
# this many entries, files are marked ``UNSIZED`` and their sizes are fetched in parallel later.
SIZES_PER_TASK, UNSIZED = 20_000, -1
# Per-task buffer limits. The bytes are copied several times during transfer to the JVM.
NAMES_PER_BATCH, BYTES_PER_BATCH = 10_000, 2**20
# Opening a file costs about as much as reading this many bytes.
OPEN_COST_BYTES = 2**16

# Checksum, marker and temporary files created by Hadoop, Spark and this library.
METADATA_FILE_PATTERN = re.compile(
    r"\..*\.(crc|draft)|_SUCCESS|_temporary|\.spark-staging-.*"
)
_MANIFEST_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "landed_at": pa.timestamp("us", "UTC")}
)


class ManifestEntry(NamedTuple):
    """A file, or a folder if ``size`` is None. ``landed_at`` is its mtime in microseconds."""

    path: str
    size: int | None
    landed_at: int | None


class WorkerFolder:
    """File system access to a folder from a Python worker. Paths are relative to the folder."""

    def __init__(self, uri: str):
        self.file_system, root = FileSystem.from_uri(uri)
        self.root = posixpath.join(root, "")

    def entries(
        self, below: str, stat_limit: float = math.inf
    ) -> Iterator[ManifestEntry]:
        """Yield the direct children of a subfolder, or nothing if it does not exist.

        A mounted file system is scanned entry by entry, and files after the first ``stat_limit``
        entries are marked ``UNSIZED``. An object store returns all entries and sizes at once.
        """
        path = self.root + below
        is_mounted = isinstance(self.file_system, LocalFileSystem)
        for name, size, mtime_ns in (
            self._scan(path, stat_limit) if is_mounted else self._list(path)
        ):
            if not METADATA_FILE_PATTERN.fullmatch(name):
                yield ManifestEntry(
                    posixpath.join(below, name), size, mtime_ns and mtime_ns // 1000
                )

    def described(self, paths: Sequence[str]) -> Iterator[ManifestEntry]:
        """Stat the given paths and yield an entry for each file that still exists."""
        file_infos = self.file_system.get_file_info(
            [self.root + path for path in paths]
        )
        for path, info in zip(paths, file_infos, strict=True):
            if info.is_file:
                yield ManifestEntry(path, info.size, info.mtime_ns // 1000)

    def changed_at(self, below: str) -> int | None:
        """Return a subfolder's mtime (last entry added or removed) in nanoseconds, if available."""
        return self.file_system.get_file_info(self.root + below).mtime_ns

    def open(self, path: str) -> pa.NativeFile:
        return self.file_system.open_input_file(self.root + path)

    def _list(self, path: str) -> Iterator[tuple]:
        for info in self.file_system.get_file_info(
            FileSelector(path, allow_not_found=True)
        ):
            yield info.base_name, info.size, info.mtime_ns

    @staticmethod
    def _scan(path: str, stat_limit: float = math.inf) -> Iterator[tuple]:
        with suppress(FileNotFoundError), os.scandir(path) as dir_entries:
            for index, entry in enumerate(dir_entries):
                if index >= stat_limit and entry.is_file():
                    yield entry.name, UNSIZED, None
                    continue
                with suppress(FileNotFoundError):
                    status = entry.stat()
                    yield entry.name, (
                        None if entry.is_dir() else status.st_size
                    ), status.st_mtime_ns


def get_worker_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that Python workers use to open a folder."""
    return storage.qualified_uri(spark, folder).replace("s3a://", "s3://", 1)


def to_record_batches(entries: Iterable[ManifestEntry]) -> Iterator[pa.RecordBatch]:
    """Convert entries to Arrow record batches matching ``MANIFEST_SCHEMA``."""
    for chunk in batched(entries, NAMES_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), _MANIFEST_ARROW_SCHEMA)


def list_files(spark: SparkSession, folder: str, below: str = "") -> DataFrame:
    """Build the manifest of a folder, or of its subfolder ``below``, in the shared folder.

    Listing starts with one task, and each round redistributes the unvisited folders across all
    cores. Size lookups for very large folders are also parallelized, as they would take a single
    task hours.
    """
    if not storage.exists(spark, posixpath.join(folder, below)):
        return create_local_dataframe(spark, [], MANIFEST_SCHEMA)
    walk_folders = partial(_walk_folders, get_worker_uri(spark, folder))
    parallelism = spark.sparkContext.defaultParallelism
    pending_df = create_local_dataframe(spark, [(below,)], "path string")
    pending_count = 1
    parts = []
    size, unsized_count = col("size"), 0
    while pending_count:
        partitioned_df = pending_df.repartition(min(pending_count, parallelism), "path")
        parts.append(
            materialize(partitioned_df.mapInArrow(walk_folders, MANIFEST_SCHEMA))
        )
        pending_df = parts[-1].filter(size.isNull()).select("path")
        pending_count, new_unsized_count = (
            parts[-1].agg(count_if(size.isNull()), count_if(size == UNSIZED)).first()
        )
        unsized_count += new_unsized_count
    if unsized_count:
        unsized_df = union_sources(parts).filter(size == UNSIZED).select("path")
        partitioned_df = unsized_df.repartition(
            max(min(unsized_count, parallelism), unsized_count // SIZES_PER_TASK),
            "path",
        )
        stat_paths = partial(_stat_paths, get_worker_uri(spark, folder))
        parts.append(
            materialize(partitioned_df.mapInArrow(stat_paths, MANIFEST_SCHEMA))
        )
    return union_sources(parts).filter(size >= 0)


def _stat_paths(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = WorkerFolder(uri)
    for batch in batches:
        yield from to_record_batches(folder.described(batch["path"].to_pylist()))


def _walk_folders(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def walk_breadth_first(pending_dirs: deque[str]) -> Iterator[ManifestEntry]:
        for _ in range(len(pending_dirs) + FOLDERS_PER_TASK):
            for entry in (
                folder.entries(pending_dirs.popleft(), SIZES_PER_TASK)
                if pending_dirs
                else ()
            ):
                if entry.size is None and len(pending_dirs) < NAMES_PER_BATCH:
                    pending_dirs.append(entry.path)
                else:
                    yield entry
        yield from (ManifestEntry(path, None, None) for path in pending_dirs)

    folder = WorkerFolder(uri)
    for batch in batches:
        yield from to_record_batches(
            walk_breadth_first(deque(batch["path"].to_pylist()))
        )


def dealt_by_size(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` into as many partitions as a scan of the ``size`` bytes would use."""
    spark = df.sparkSession
    row_count, total_bytes = df.agg(count("*"), zeroifnull(F.sum("size"))).first()
    scan_partitions = math.ceil(
        (total_bytes + row_count * OPEN_COST_BYTES) / get_max_partition_bytes(spark)
    )
    num_partitions = min(
        max(scan_partitions, spark.sparkContext.defaultParallelism), max(row_count, 1)
    )
    return df.repartition(num_partitions, *key)


def read_file_text(
    spark: SparkSession,
    folder: str,
    read: Callable[..., bytes],
    path: Column,
    *arguments: Column,
    missing_ok: bool = False,
) -> Column:
    """Return a string column with the result of ``read(file, *arguments)`` for each path.

    The value is null if the path is null (no file is opened) or nothing is read. A missing file
    fails the job, or yields null if ``missing_ok`` is set.
    """
    uri = get_worker_uri(spark, folder)

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def read_file(file_path: str | None, *args) -> bytes:
            if file_path is None:
                return b""
            try:
                with source.open(file_path) as file:
                    return read(file, *args)
            except FileNotFoundError:
                if missing_ok:
                    return b""
                raise

        source = WorkerFolder(uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_number, row in enumerate(batch.to_pylist(), start=1):
                buffer.append(read_file(*row.values()))
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= BYTES_PER_BATCH or row_number == len(batch):
                    yield pa.array([content or None for content in buffer], pa.binary())
                    buffer, buffered_bytes = [], 0

    return read_contents(struct(path, *arguments)).cast("string")
