"""Exactly-once streaming sinks backed by plain Parquet."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchcast.operators.frames import (
    create_local_dataframe,
    union_sources,
    with_missing_columns,
)
from matchcast.session import map_concurrently, get_shuffle_partitions
from matchcast.sources import storage
from matchcast.sources.workspace import scratch_scope

# Number of similarly sized parts in a keyed table's bucket that triggers compaction.
COMPACTION_THRESHOLD = 8
# How long to retain a superseded folder, so that in-flight readers can finish.
RETENTION = timedelta(hours=6)

_TOMBSTONE_COLUMN = "is_removed"


def _create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer. With no ``interval``, it processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def append_to_log(
    stream: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream using Spark's file sink, which commits each batch atomically and once."""
    return _create_stream_writer(stream, f"{folder}/checkpoint", interval).start(
        f"{folder}/rows", "parquet"
    )


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/rows")


def build_replace_changeset(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build a keyed-table changeset that deletes the rows for ``keys`` and upserts ``rows``.

    Each key gets a tombstone, which supersedes its earlier rows and is filtered out on read.
    """
    tombstones = keys.withColumn(_TOMBSTONE_COLUMN, lit(True))
    return union_sources(
        [with_missing_columns(rows, {_TOMBSTONE_COLUMN: "boolean"}), tombstones]
    )


@dataclass(frozen=True)
class TransactionalTables:
    """A set of tables updated atomically by one stream.

    Each batch is written to ``<table>/batch=<id>`` and becomes visible once it is recorded in
    ``committed.json``. A replayed batch overwrites its own folders, so writes are idempotent.

    * A table with a key column in ``keys`` is upserted: a batch's rows for a key replace all
      earlier ones. Keys are hashed into buckets, one per shuffle partition at the time of the first
      batch. A batch reads and writes only the buckets it touches. Compaction is size-tiered, so a
      row is rewritten a logarithmic number of times however long the stream runs.
    * A table listed in ``snapshots`` is fully overwritten.
    * Any other table is append-only.

    A folder created by this run is deleted once ``committed.json`` has not referenced it for the
    ``retention`` period. Folders from earlier runs are never cleaned up.
    """

    spark: SparkSession
    folder: str
    keys: Mapping[str, str] = field(default_factory=dict)
    snapshots: Sequence[str] = ()
    compact_after: int = COMPACTION_THRESHOLD
    retention: timedelta = RETENTION
    # Keyed by (table, batch ID): the folders created by this run, and when they were superseded.
    _made: dict[tuple[str, int], storage.ManagedFolder] = field(
        default_factory=dict, init=False
    )
    _superseded: dict[tuple[str, int], float] = field(default_factory=dict, init=False)

    def start(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], Mapping[str, DataFrame]],
        output_mode: str = "append",
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the stream. ``transform`` maps each micro-batch to the changes for each table."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            last_batch_id = self._committed()["batch"]
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint in {self.folder} is older than its tables"
                )
            if batch_id == last_batch_id:
                # Already committed, but Spark's state store may still need the batch to run.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope():
                self.commit(batch_id, transform(batch))

        writer = _create_stream_writer(stream, f"{self.folder}/checkpoint", interval)
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()

    def commit(self, batch_id: int, changes: Mapping[str, DataFrame]) -> None:
        """Write one batch's changes to each table, then commit them atomically."""
        tables = self._committed()["tables"]

        def write_table(name: str) -> dict[str, Any]:
            batch_path = f"{self.folder}/{name}/batch={batch_id}"
            if name in self.keys or name in self.snapshots:
                with suppress(FileExistsError):
                    self._made[name, batch_id] = storage.ManagedFolder(
                        self.spark, batch_path
                    )
            if name in self.keys:
                return self._upsert(name, tables.get(name), changes[name], batch_id)
            changes[name].write.mode("overwrite").parquet(batch_path)
            new_metadata = {"first_batch": batch_id}
            return (
                new_metadata
                if name in self.snapshots
                else tables.get(name, new_metadata)
            )

        updated_tables = map_concurrently(self.spark, write_table, changes)
        committed = {"batch": batch_id, "tables": tables | updated_tables}
        storage.write_json(self.spark, f"{self.folder}/committed.json", committed)
        self._expire(committed["tables"])

    def has(self, name: str) -> bool:
        return name in self._committed()["tables"]

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last commit. ``matching`` filters a keyed table to those keys."""
        committed = self._committed()
        if name not in committed["tables"]:
            raise FileNotFoundError(
                f"no batch of {name} has been committed in {self.folder}"
            )
        metadata = committed["tables"][name]
        if name in self.snapshots:
            return self.spark.read.parquet(
                f"{self.folder}/{name}/batch={metadata['first_batch']}"
            )
        if name not in self.keys:
            batches = self.spark.read.parquet(f"{self.folder}/{name}")
            return batches.filter(col("batch") <= committed["batch"]).drop("batch")

        parts = metadata["parts"]
        if matching is not None:
            buckets = (
                matching.select(self._bucket(name, metadata).cast("string"))
                .distinct()
                .collect()
            )
            parts = {bucket: parts.get(bucket, []) for (bucket,) in buckets}
        versions = self._scan(name, metadata, parts)
        if matching is not None:
            versions = versions.join(matching, self.keys[name], "left_semi")[
                versions.columns
            ]
        if any(len(bucket_parts) > 1 for bucket_parts in parts.values()):
            versions = self._newest(name, versions)
        return versions.filter(col(_TOMBSTONE_COLUMN).isNull()).drop(
            _TOMBSTONE_COLUMN, "batch"
        )

    def with_stored(self, name: str, incoming: DataFrame) -> DataFrame:
        """Union ``incoming`` with the keyed table's stored rows for the same keys."""
        if not self.has(name):
            return incoming
        return incoming.unionByName(
            self.read(name, matching=incoming.select(self.keys[name]))
        )

    def _upsert(
        self, name: str, metadata: dict | None, rows: DataFrame, batch_id: int
    ) -> dict:
        """Write changes to a keyed table and return its updated metadata.

        ``parts`` maps each bucket to its ``[batch ID, compaction level]`` pairs.
        """
        rows = with_missing_columns(rows, {_TOMBSTONE_COLUMN: "boolean"})
        metadata = metadata or {
            "schema": rows.schema.toNullable().toDDL(),
            "buckets": get_shuffle_partitions(self.spark),
            "parts": {},
        }
        recent_parts = {
            bucket: bucket_parts[-self.compact_after :]
            for bucket, bucket_parts in metadata["parts"].items()
        }
        parts_to_compact = {
            bucket: bucket_parts
            for bucket, bucket_parts in recent_parts.items()
            if len(bucket_parts) == self.compact_after
            and len({level for _, level in bucket_parts}) == 1
        }
        if parts_to_compact:
            versions = self._scan(name, metadata, parts_to_compact).unionByName(
                rows.withColumn("batch", lit(batch_id))
            )
            rows = self._newest(name, versions)

        batch_path = f"{self.folder}/{name}/batch={batch_id}"
        bucketed = rows.withColumn("bucket", self._bucket(name, metadata)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed.sortWithinPartitions("bucket", self.keys[name]).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            batch_path, partitionBy="bucket"
        )

        parts = dict(metadata["parts"])
        for child in storage.list_child_names(self.spark, batch_path):
            if (bucket := child.removeprefix("bucket=")) in parts_to_compact:
                compacted_part = [batch_id, parts_to_compact[bucket][0][1] + 1]
                parts[bucket] = [*parts[bucket][: -self.compact_after], compacted_part]
            elif bucket != child:
                parts[bucket] = [*parts.get(bucket, []), [batch_id, 0]]
        return {**metadata, "parts": parts}

    def _expire(self, tables: Mapping[str, dict]) -> None:
        in_use = {
            (name, metadata.get("first_batch")) for name, metadata in tables.items()
        } | {
            (name, batch_id)
            for name, metadata in tables.items()
            for bucket_parts in metadata.get("parts", {}).values()
            for batch_id, _ in bucket_parts
        }
        now = time.monotonic()
        for key in self._made.keys() - in_use:
            if (
                now - self._superseded.setdefault(key, now)
                >= self.retention.total_seconds()
            ):
                self._made.pop(key).remove()
                del self._superseded[key]

    def _bucket(self, name: str, metadata: Mapping[str, Any]) -> Column:
        return pmod(xxhash64(self.keys[name]), lit(metadata["buckets"]))

    def _scan(
        self, name: str, metadata: Mapping[str, Any], parts: Mapping[str, list]
    ) -> DataFrame:
        """Read all row versions in the given parts, including their ``batch`` column."""
        base_path = f"{self.folder}/{name}"
        schema = f"{metadata['schema']}, batch bigint"
        paths = [
            f"{base_path}/batch={batch}/bucket={b}"
            for b, bucket_parts in parts.items()
            for batch, _ in bucket_parts
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).drop("bucket")

    def _newest(self, name: str, versions: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(self.keys[name]).orderBy(desc("batch"))
        )
        return (
            versions.withColumn("batch", version_rank).filter("batch = 1").drop("batch")
        )

    def _committed(self) -> dict[str, Any]:
        try:
            return storage.read_json(self.spark, f"{self.folder}/committed.json")
        except FileNotFoundError:
            return {"batch": -1, "tables": {}}
