"""Read and write inventories: stored file listings that let a job skip listing a folder.

Object store listings are paginated and served to a single client. For folders with many millions of
files, object stores offer a daily Parquet inventory instead, which executors can read in parallel.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, when

from matchcast.operators.frames import last_per_key, with_missing_columns
from matchcast.sources import storage
from matchcast.sources.manifest import (
    METADATA_FILE_PATTERN,
    MANIFEST_SCHEMA,
    list_files,
)
from matchcast.sources.workspace import materialize


class _InventoryLayout(NamedTuple):
    """An inventory's path and last-modified columns, and whether its paths are bucket-relative."""

    name: str
    changed: str
    from_bucket: bool


# Inventory formats of this library, Amazon S3 and Google Cloud Storage. All include ``size``.
_INVENTORY_LAYOUTS = (
    _InventoryLayout("path", "landed_at", from_bucket=False),
    _InventoryLayout("key", "last_modified_date", from_bucket=True),
    _InventoryLayout("name", "updated", from_bucket=True),
)
# Additional columns in the S3 inventory of a versioned bucket.
_VERSION_COLUMNS = {"is_latest": "boolean", "is_delete_marker": "boolean"}
# Matches paths with a segment that is a metadata name, ".", ".." or empty (a directory marker).
_NON_DATA_PATH_PATTERN = rf"(?s)(\A|/)({METADATA_FILE_PATTERN.pattern.replace('.*', '[^/]*')}|\.{{0,2}})(/|\z)"


def write_inventory(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write a folder's manifest to a new path, since jobs may still be reading an existing one."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    list_files(spark, folder).write.parquet(path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_inventory(
    spark: SparkSession, path: str, folder: str, below: str = ""
) -> DataFrame:
    """Read an inventory as the manifest ``list_files`` would have returned at snapshot time.

    Excludes objects outside the folder, deleted objects and noncurrent versions, and deduplicates
    by path, keeping the latest row. Raises ``FileNotFoundError`` if the folder does not exist or
    the inventory lists no files in it, which is treated as a misconfiguration.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    inventory_df = spark.read.parquet(path)
    layout = next(
        (
            candidate
            for candidate in _INVENTORY_LAYOUTS
            if {candidate.name, "size"} <= set(inventory_df.columns)
        ),
        None,
    )
    if layout is None:
        raise ValueError(
            f"{path} is no inventory: it needs size and one of path, key or name"
        )

    objects = with_missing_columns(
        inventory_df, {layout.changed: "timestamp", **_VERSION_COLUMNS}
    )
    relative_path = (
        _relative_path(objects, layout.name, folder)
        if layout.from_bucket
        else col(layout.name)
    )
    current_versions = objects.filter(~col("is_latest").eqNullSafe(False)).select(
        relative_path.alias("path"),
        col("size").cast("bigint").alias("size"),
        col(layout.changed).try_cast("timestamp").alias("landed_at"),
        col("is_delete_marker").eqNullSafe(True).alias("is_deleted"),
    )
    data_files = current_versions.filter(~col("path").rlike(_NON_DATA_PATH_PATTERN))
    latest_files = last_per_key(data_files, ["path"], ["landed_at", "size"])
    manifest = materialize(
        latest_files.filter("NOT is_deleted").drop("is_deleted").fillna(0, "size")
    )
    if manifest.isEmpty():
        raise FileNotFoundError(f"the inventory {path} names no file in {folder}")
    return manifest.filter(col("path").startswith(posixpath.join(below, "")))


def _relative_path(objects: DataFrame, key_column: str, folder: str) -> Column:
    """Return an object's path relative to the folder, or null if it is outside the folder."""
    folder_uri = urlsplit(storage.qualified_uri(objects.sparkSession, folder))
    prefix = posixpath.join(unquote(folder_uri.path), "").lstrip("/")
    is_in_folder = col(key_column).startswith(prefix)
    if folder_uri.netloc and "bucket" in objects.columns:
        is_in_folder &= col("bucket") == folder_uri.netloc
    return when(is_in_folder, substr(key_column, lit(len(prefix) + 1)))
