"""Read the landing folder as a DataFrame of ``path`` and ``body``.

The folder contains JSON documents in ``source/`` and CSV files in ``features/``. It can be read as
raw files or as a packed Parquet table with one row per file, which avoids listing millions of
small files.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchcast.operators.frames import repartition_if_small
from matchcast.session import register_pickle_by_value
from matchcast.sources import storage
from matchcast.sources.inventory import read_inventory
from matchcast.sources.manifest import (
    WorkerFolder,
    dealt_by_size,
    read_file_text,
    list_files,
    get_worker_uri,
)

register_pickle_by_value(__name__)

FEATURES_FOLDER = "features"

# Matches a relative path with no empty, "." or ".." segments.
_SAFE_RELATIVE_PATH_PATTERN = r"(?s)\A(?!(.*/)?\.{0,2}(/|\z))"
# Metadata key set on the ``body`` column when the files are already repartitioned by size.
_SIZE_BALANCED_MARKER = "dealt_by_size"


def read_manifest_files(
    manifest: DataFrame, folder: str, missing_ok: bool = False
) -> DataFrame:
    """Add a ``body`` column with the content of each manifest file, or null for an empty file.

    Accepts any DataFrame with ``path`` and ``size`` columns. Downstream filters on its columns are
    pushed down before files are opened. With ``missing_ok``, missing files are treated as empty.
    """
    spark, path = manifest.sparkSession, col("path")
    body = read_file_text(
        spark, folder, lambda file: file.read(), path, missing_ok=missing_ok
    )
    return dealt_by_size(manifest, "path").select(
        "*", body.alias("body", metadata={_SIZE_BALANCED_MARKER: True})
    )


def read_folder(
    spark: SparkSession, folder: str, below: str = "", inventory: str | None = None
) -> DataFrame:
    """Read all files in a raw landing folder, or in its subfolder ``below``, listing it once.

    Passing an ``inventory`` (see ``read_inventory``) skips the listing. Files added after the
    inventory was taken are then ignored, and files deleted since have a null body.
    """
    if inventory is None:
        return read_manifest_files(list_files(spark, folder, below), folder).select(
            "path", "body"
        )
    manifest = read_inventory(spark, inventory, folder, below)
    return read_manifest_files(manifest, folder, missing_ok=True).select("path", "body")


def read_landing(
    spark: SparkSession, location: str, inventory: str | None = None
) -> DataFrame:
    """Read a landing folder as a packed table if it ends in ``.parquet``, else as raw files."""
    if not location.rstrip("/").endswith(".parquet"):
        return read_folder(spark, location, inventory=inventory)
    if inventory is not None:
        raise ValueError(f"{location} is packed and takes no inventory")
    return spark.read.parquet(location).select("path", "body")


def filter_files_by_path(
    files: DataFrame, below: str, pattern: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the files under a subfolder whose paths match a regex, repartitioned if needed.

    The prefix filter lets Parquet skip row groups, which the regex alone would not.
    """
    path = col("path")
    filtered_df = files.filter(
        path.startswith(posixpath.join(below, "")) & path.rlike(pattern)
    )
    return repartition_files(filtered_df.select("path", "body", *keep))


def repartition_files(files: DataFrame) -> DataFrame:
    """Apply ``repartition_if_small`` to packed input.

    Raw input is skipped: it only looks small because its size estimate comes from the manifest.
    """
    return (
        files
        if _SIZE_BALANCED_MARKER in files.schema["body"].metadata
        else repartition_if_small(files)
    )


def unpack(files: DataFrame, folder: str, below: str = "") -> None:
    """Extract a packed landing folder, or its subfolder ``below``, to individual files.

    Executors write each file to a hidden temporary path and then rename it, so task retries are
    safe. A null body produces an empty file. Paths that would escape the folder are skipped.
    """
    spark = files.sparkSession
    storage.make_folder(spark, posixpath.join(folder, below))
    uri = get_worker_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        destination = WorkerFolder(uri)
        created_dirs = set()
        file_system = destination.file_system
        for batch in batches:
            for path, body in zip(batch["path"], batch["body"]):
                target_path = destination.root + path.as_py()
                parent = posixpath.dirname(target_path)
                temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
                if parent not in created_dirs:
                    file_system.create_dir(parent)
                    created_dirs.add(parent)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer() or b"")
                file_system.move(temp_path, target_path)
        yield from ()

    filtered_df = filter_files_by_path(files, below, _SAFE_RELATIVE_PATH_PATTERN)
    filtered_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()
