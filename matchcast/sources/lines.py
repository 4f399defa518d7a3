"""Read numbered lines from text files with headers, by byte range and without storing them.

The line index has one row per byte range, with the file's header and the range's first line number.
Building it reads only the header of a single-range file and counts the lines of larger files. Each
range can then be read independently, by any task and any number of times.
"""

from __future__ import annotations

import codecs
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    explode,
    first,
    least,
    lit,
    posexplode,
    replace,
    sequence,
    split,
    when,
    zeroifnull,
)

from matchcast.session import get_max_partition_bytes, register_pickle_by_value
from matchcast.sources.manifest import BYTES_PER_BATCH, dealt_by_size, read_file_text
from matchcast.sources.workspace import materialize

register_pickle_by_value(__name__)


def split_nonempty_lines(body: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def build_line_index(manifest: DataFrame, folder: str) -> DataFrame:
    """Split the files in a manifest into byte ranges defined by ``start`` and ``size``.

    Each range also gets ``header``, the file's first non-empty line, and ``lines_before``, the
    number of non-empty lines in the preceding ranges.
    """
    spark, path, start, size = manifest.sparkSession, *map(
        col, ("path", "start", "size")
    )
    range_bytes = lit(min(get_max_partition_bytes(spark), BYTES_PER_BATCH))
    ranges_df = (
        manifest.filter(size > 0)
        .withColumn("start", explode(sequence(lit(0), size - 1, range_bytes)))
        .withColumns(
            {
                "size": least(size - start, range_bytes),
                "is_followed": start + range_bytes < size,
            }
        )
    )
    non_final_text = read_file_text(
        spark, folder, _read_lines_in_range, when(col("is_followed"), path), start, size
    )
    line_counts_df = dealt_by_size(ranges_df, "path", "start").withColumns(
        {
            "header": read_file_text(
                spark, folder, _read_first_line, when(start == 0, path)
            ),
            "lines": zeroifnull(array_size(split_nonempty_lines(non_final_text))),
        }
    )
    cumulative_window = Window.partitionBy("path").orderBy("start")
    index_df = line_counts_df.withColumns(
        {
            "header": first("header").over(cumulative_window),
            "lines_before": F.sum("lines").over(cumulative_window) - col("lines"),
        }
    )
    return materialize(index_df.drop("is_followed", "lines"))


def read_lines(index: DataFrame, folder: str) -> DataFrame:
    """Explode indexed ranges into one row per non-empty ``line``; the header has ``line_no`` 0."""
    spark = index.sparkSession
    range_cols = map(col, ("path", "start", "size"))
    lines = posexplode(
        split_nonempty_lines(
            read_file_text(spark, folder, _read_lines_in_range, *range_cols)
        )
    )
    lines_df = dealt_by_size(index, "path", "start").select(
        "*", lines.alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", col("lines_before") + col("line_no"))


def _seek_to_line_start(file: pa.NativeFile, start: int) -> io.BufferedReader:
    """Return a reader at the first line beginning at or after ``start``, skipping any BOM."""
    stream = io.BufferedReader(file)
    if start:
        stream.seek(start - 1)
        stream.readline()
    elif stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return stream


def _read_first_line(file: pa.NativeFile) -> bytes:
    lines = (
        line.removesuffix(b"\n").removesuffix(b"\r")
        for line in _seek_to_line_start(file, 0)
    )
    return next(filter(None, lines), b"")


def _read_lines_in_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read the complete lines that begin within a byte range."""
    stream = _seek_to_line_start(file, start)
    content = stream.read(max(start + size - stream.tell(), 0))
    if content and not content.endswith(b"\n"):
        content += stream.readline() + b"\n"
    return content
