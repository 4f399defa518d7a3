"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from fnmatch import fnmatchcase

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from matchcast.session import get_shuffle_partitions
from matchcast.sources import storage

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    # Counts compress so well that a default-sized row group would be too much work for one task.
    "parquet.block.size": str(8 * 2**20),
}
# By default, Parquet buffers 100 rows before checking their size and copies values for statistics.
_BLOCK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
    "compression": "uncompressed",
}

_scratch_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="matchcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output folder path for one job run."""
    return (
        f"{get_shared_folder(spark)}/matchcast/outputs/{label}-{uuid.uuid4().hex[:12]}"
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = _create_temp_folder(spark)
    if scope := _scratch_scope.get(None):
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a block or decorated function when it exits."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    Raises ``FileExistsError`` if the path contains anything other than such a table, so that a
    wrong path cannot delete unrelated files.
    """
    allowed_patterns = (
        "part-*.parquet",
        "_SUCCESS",
        "_temporary",
        *(f"{c}=*" for c in partition_by),
    )
    for name in storage.list_child_names(df.sparkSession, path):
        if not any(fnmatchcase(name, pattern) for pattern in allowed_patterns):
            raise FileExistsError(f"will not replace {path}, which holds {name}")
    return _write_and_read_parquet(df, path, "overwrite", partition_by)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives the planner accurate size statistics.
    """
    return _write_and_read_parquet(
        df, f"{new_scratch_folder(df.sparkSession)}/rows", "errorifexists", ()
    )


def materialize_blocks(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for rows so large that a task should buffer only a few at a time."""
    path = f"{new_scratch_folder(df.sparkSession)}/rows"
    df.write.options(**_WRITE_OPTIONS, **_BLOCK_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed so a later join on ``key`` shuffles only the other side.

    The write does not shuffle either. Each task writes one file per bucket it has rows for, so the
    key should have low cardinality within each partition. Bucketing requires a catalog entry,
    which is dropped as soon as the table is resolved.
    """
    spark = df.sparkSession
    table_name = f"matchcast_scratch_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(
        min(get_shuffle_partitions(spark), max_buckets), key
    ).options(**_WRITE_OPTIONS)
    writer.saveAsTable(table_name, "parquet", path=f"{new_scratch_folder(spark)}/rows")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached_blocks(
    df: DataFrame, partitions: int
) -> Iterator[tuple[DataFrame, RDD[tuple]]]:
    """Yield a materialized DataFrame and a cached RDD of tuples, and clean up both on exit.

    Intended for many passes over a few large rows. The RDD is cached in Python's serialized format,
    whereas DataFrame rows would be converted to Arrow on every pass. The original partitioning is
    restored because a plain scan would group rows by file size, a poor proxy for compute cost.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(df.sparkSession)
    with ExitStack() as cleanup:
        cleanup.callback(folder.remove)
        tagged_df = df.withColumn("origin", spark_partition_id())
        path = f"{folder.path}/rows"
        tagged_df.write.options(**_WRITE_OPTIONS, **_BLOCK_OPTIONS).parquet(path)
        stored_df = spark.read.schema(tagged_df.schema).parquet(path)
        partitioned_df = stored_df.repartitionById(partitions, "origin").drop("origin")
        cached_rdd = partitioned_df.rdd.map(tuple).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        # Shuffle files would otherwise remain until the JVM garbage-collects their RDD.
        cleanup.callback(cached_rdd.cleanShuffleDependencies)
        cleanup.callback(cached_rdd.unpersist)
        yield partitioned_df, cached_rdd


def _create_temp_folder(spark: SparkSession) -> storage.TempFolder:
    return storage.TempFolder(spark, f"{get_shared_folder(spark)}/matchcast/scratch")


def _write_and_read_parquet(
    df: DataFrame, path: str, mode: str, partition_by: Sequence[str]
) -> DataFrame:
    df.write.mode(mode).partitionBy(*partition_by).options(**_WRITE_OPTIONS).parquet(
        path
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.to(df.schema.toNullable()) if partition_by else stored_df
