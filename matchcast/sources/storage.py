"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names directly inside a folder; none if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Raises ``OSError`` if unreadable or ``ValueError`` if malformed."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the content of a small file. Raises ``OSError`` on failure."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    except Py4JJavaError as error:
        raise OSError(f"cannot read {path}: {error.java_exception}") from error


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a small JSON document atomically using ``write_bytes``."""
    write_bytes(
        spark, path, json.dumps(document, indent=indent, allow_nan=False).encode()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(content)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        hadoop_path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class ManagedFolder:
    """A folder created by this object and therefore safe to delete. It must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(f"{path} exists already")
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class TempFolder(ManagedFolder):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._location)
