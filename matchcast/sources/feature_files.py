"""Read and write feature tables as CSV files with a header and one record per line.

A features folder may mix two layouts::

    <context>_<granularity>.csv                   flat, delivered by external tools
    <granularity>/context=<context>/part-*.csv    partitioned, written by this module

A large context has multiple part files. Partitioned output supersedes a flat file with the same
context and granularity, which stays on disk but is no longer read. Column sets and column order
vary between files. Spark's CSV reader maps columns by position across all files in a scan, so the
headers are indexed first and each line is parsed against its own file's header.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    ceil,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    nullif,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from matchcast.functions.text import (
    csv_cells,
    replace_line_breaks,
    parse_date,
    parse_id,
    parse_number,
)
from matchcast.operators.frames import (
    collect_bounded,
    column,
    materialize_summary,
    union_sources,
)
from matchcast.operators.joins import broadcast_if_small
from matchcast.schemas import (
    DEPRECATED_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_KEYS,
    GRANULARITIES,
    ID_COLUMNS,
    TEAM_OUTCOME,
    TEXT_COLUMNS,
)
from matchcast.session import map_concurrently, get_shuffle_partitions
from matchcast.sources.landing import FEATURES_FOLDER, filter_files_by_path
from matchcast.sources.lines import build_line_index, split_nonempty_lines, read_lines
from matchcast.sources.manifest import list_files

ROWS_PER_FILE = 1_000_000
MAX_COLUMNS = 10_000
MAX_CONTEXT_FOLDER_LENGTH = 240

# Added to every record by the loader. Source columns with the same names are ignored.
LINEAGE_COLUMNS = ("granularity", "path", "line_no", "row_id")

_KNOWN_COLUMNS = frozenset(
    chain(*FEATURE_COLUMNS.values(), *DEPRECATED_COLUMNS.values())
)
_GRANULARITY_PATTERN = "|".join(GRANULARITIES)
_FLAT_FILE_PATTERN = rf"([^/]+)_({_GRANULARITY_PATTERN})\.csv"
_PARTITIONED_FILE_PATTERN = rf"({_GRANULARITY_PATTERN})/context=([^/]+)/[^/]+\.csv"
LANDED_FEATURE_PATTERN = rf"\A{FEATURES_FOLDER}/{_FLAT_FILE_PATTERN}\z"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "partitionOverwriteMode": "dynamic",
}
_NUMERIC_NULL_VALUES = ("n/a", "na", "nan", "null")


def parse_landed_features(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` from the flat feature files in a data folder's ``path``/``body`` rows."""
    path = col("path")
    lines = (
        filter_files_by_path(files, FEATURES_FOLDER, LANDED_FEATURE_PATTERN)
        .select("path", split_nonempty_lines(col("body")).alias("lines"))
        .withColumns(
            {
                "context": regexp_extract(path, LANDED_FEATURE_PATTERN, 1),
                "granularity": regexp_extract(path, LANDED_FEATURE_PATTERN, 2),
                "places": _places(_parse_header(get("lines", 0)), columns),
            }
        )
        .select(
            "granularity",
            "path",
            "context",
            "places",
            posexplode_outer("lines").alias("line_no", "line"),
        )
    )
    return _parse_records(lines, columns, TEXT_COLUMNS)


def load_feature_tables(
    spark: SparkSession, folder: str, require_all: bool = True
) -> dict[str, DataFrame]:
    """Load the three typed feature tables from a folder, each with the union of its files' columns.

    Records also get the ``LINEAGE_COLUMNS``. Files are split across tasks like any text input, so
    they can be any size. Raises ``FileNotFoundError`` if a granularity has no files, unless
    ``require_all`` is false, in which case its table is empty. The returned DataFrames are not
    materialised and read directly from the files.
    """
    files = _list_feature_files(spark, folder)
    present = {
        row.granularity for row in files.select("granularity").distinct().collect()
    }
    if require_all and (
        missing := [name for name in GRANULARITIES if name not in present]
    ):
        raise FileNotFoundError(
            f"{folder} has no feature file for {', '.join(missing)}"
        )
    superseded_files = files.filter(~col("is_written")).join(
        files.filter("is_written"), ["context", "granularity"], "left_semi"
    )
    index = build_line_index(files.join(superseded_files, "path", "left_anti"), folder)

    def load_table(granularity: str) -> DataFrame:
        ranges = index.filter(index.granularity == granularity)
        header = _parse_header(index.header)
        header_names = ranges.select(explode(header)).distinct()
        known_columns = [
            *FEATURE_COLUMNS[granularity],
            *DEPRECATED_COLUMNS.get(granularity, ()),
        ]
        found_columns = {
            name for (name,) in collect_bounded(header_names, MAX_COLUMNS, "columns")
        } or set(known_columns)
        extra_columns = sorted(found_columns - {*known_columns, *LINEAGE_COLUMNS, ""})
        columns = [
            name for name in known_columns if name in {*found_columns, "source_context"}
        ] + extra_columns
        ranges_with_positions = ranges.withColumn(
            "places", _places(header, columns)
        ).drop("header")
        lines = read_lines(ranges_with_positions, folder)
        unknown_columns = [name for name in extra_columns if name not in _KNOWN_COLUMNS]
        return _infer_numeric_columns(
            _parse_records(lines, columns, {*TEXT_COLUMNS, *unknown_columns}),
            unknown_columns,
        )

    return map_concurrently(spark, load_table, GRANULARITIES)


def write_feature_files(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the three tables partitioned by context, overwriting only the contexts in the input.

    A large context is spread across several tasks and files. Rows are hash-partitioned and sorted
    by key, so the output is deterministic. Each record must fit on one line, so line breaks in text
    columns are replaced with spaces (see ``names_with_line_breaks``). The input tables are
    evaluated more than once.
    """
    spark = tables[TEAM_OUTCOME].sparkSession
    tables_with_context = {
        granularity: df.withColumn(
            "context", _context_folder_name(col("source_context"))
        )
        for granularity, df in tables.items()
    }
    row_counts = map_concurrently(
        spark,
        lambda name: materialize_summary(
            tables_with_context[name].groupBy("context").count()
        ),
        tables,
    )

    def write_table(granularity: str) -> None:
        keys = FEATURE_KEYS[granularity]
        columns = tables[granularity].columns
        output_path = f"{folder}/{granularity}"
        sanitized_columns = {
            name: replace_line_breaks(col(name))
            for name in columns
            if name in TEXT_COLUMNS
        }
        bucket = pmod(xxhash64(*keys), ceil(col("count") / ROWS_PER_FILE))
        output_df = (
            tables_with_context[granularity]
            .withColumns(sanitized_columns)
            .join(row_counts[granularity], "context")
            .repartition(get_shuffle_partitions(spark), "context", bucket)
            .sortWithinPartitions("context", *keys)
        )
        _csv_writer(output_df.select(*columns, "context")).csv(output_path, header=True)

        # A context with no player rows still needs a header-only file to count as finished.
        empty_contexts = (
            row_counts[TEAM_OUTCOME]
            .select("context")
            .subtract(row_counts[granularity].select("context"))
        )
        if granularity != TEAM_OUTCOME and not empty_contexts.isEmpty():
            header = (lit(name).alias(name) for name in columns)
            _csv_writer(empty_contexts.select(*header, "context")).csv(
                output_path, header=False
            )

    map_concurrently(spark, write_table, tables)


def names_with_line_breaks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the original text values whose line breaks ``write_feature_files`` replaces."""

    def unpivot_text_columns(granularity: str) -> DataFrame:
        text_columns = [
            name for name in tables[granularity].columns if name in TEXT_COLUMNS
        ]
        unpivoted_df = tables[granularity].unpivot(
            "match_id", text_columns, "column_name", "value"
        )
        return unpivoted_df.withColumn("granularity", lit(granularity))

    value = col("value")
    return union_sources(map(unpivot_text_columns, tables)).filter(
        value.contains("\n") | value.contains("\r")
    )


def with_finished_flag(
    contexts: DataFrame, folder: str, force: bool = False
) -> DataFrame:
    """Add a ``finished`` flag, true if a row's ``source_context`` has all three outputs in the folder.

    All three must use the same layout. Otherwise, partial output from an interrupted rebuild could
    look complete when combined with the stale files it was meant to replace. With ``force``, every
    context is marked unfinished.
    """
    if force:
        return contexts.withColumn("finished", lit(False))
    status_df = materialize_summary(
        _list_feature_files(contexts.sparkSession, folder)
        .groupBy("context", "is_written")
        .agg((size(collect_set("granularity")) == len(GRANULARITIES)).alias("finished"))
        .groupBy("context")
        .agg(bool_or("finished").alias("finished"))
    )
    return (
        contexts.withColumn("context", _context_folder_name(col("source_context")))
        .join(broadcast_if_small(status_df), "context", "left")
        .fillna({"finished": False})
        .drop("context")
    )


def _list_feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's feature files with ``path``, ``size`` and the fields parsed from the path."""
    files = (
        list_files(spark, folder)
        .select("path", "size")
        .withColumns(_parse_feature_path(col("path")))
    )
    return files.filter(col("granularity") != "")


def _parse_feature_path(path: Column) -> dict[str, Column]:
    """Extract ``context``, ``granularity`` and ``is_written``; the first two are empty on no match."""
    flat_pattern = rf"\A{_FLAT_FILE_PATTERN}\z"
    partitioned_pattern = rf"\A{_PARTITIONED_FILE_PATTERN}\z"

    def extract_group(flat_group: int, partitioned_group: int) -> Column:
        return concat(
            regexp_extract(path, flat_pattern, flat_group),
            regexp_extract(path, partitioned_pattern, partitioned_group),
        )

    return {
        "context": extract_group(1, 2),
        "granularity": extract_group(2, 1),
        "is_written": path.rlike(partitioned_pattern),
    }


def _context_folder_name(context: Column) -> Column:
    """Return the context, or its SHA-256 hash if it is too long for a folder name."""
    return when(length(context) <= MAX_CONTEXT_FOLDER_LENGTH, context).otherwise(
        sha2(context, 256)
    )


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").partitionBy("context").options(**_CSV_OPTIONS)


def _parse_header(first_line: Column) -> Column:
    """Split a header into column names, stripping the byte order mark that some tools prepend."""
    return csv_cells(regexp_replace(first_line, r"\A\uFEFF", ""))


def _places(header: Column, columns: Sequence[str]) -> Column:
    """Return each column's 0-based position in the header, or -1 if it is missing."""
    return transform(
        lit(list(columns)), lambda name: (array_position(header, name) - 1).cast("int")
    )


def _parse_records(
    lines: DataFrame, columns: Sequence[str], text_columns: Collection[str]
) -> DataFrame:
    """Parse numbered CSV lines into typed records, using each file's column positions."""
    numeric_columns = [
        name
        for name in columns
        if name not in (*text_columns, *ID_COLUMNS, "match_date")
    ]
    positions = {name: get("places", index) for index, name in enumerate(columns)}

    def parse_column(name: str) -> Column:
        if name in numeric_columns:
            return get("numbers", numeric_columns.index(name))
        text = nullif(get("cells", positions[name]), lit(""))
        if name == "source_context":
            return when(positions[name] < 0, col("context")).otherwise(text)
        if name in text_columns:
            return text
        return parse_id(text) if name in ID_COLUMNS else parse_date(text)

    # Use a single transform; a parser per column would generate too much code for the JIT compiler.
    numeric_values = transform(
        array(*(positions[name] for name in numeric_columns)),
        lambda pos: parse_number(get("cells", pos)),
    )
    line_no = col("line_no").cast("bigint")
    return (
        lines.filter(line_no > 0)
        .withColumn("cells", csv_cells(col("line")))
        .withColumn("numbers", numeric_values)
        .select(
            "granularity",
            "path",
            line_no.alias("line_no"),
            # Exclude the path from the hash because it changes whenever a context is rewritten.
            xxhash64("context", line_no, "line").alias("row_id"),
            *(parse_column(name).alias(name) for name in columns),
        )
    )


def _infer_numeric_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast each named text column to double if it contains only numbers and missing values."""
    if not names:
        return table

    def count_non_numeric(name: str) -> Column:
        value = column(name)
        return count_if(
            parse_number(value).isNull() & ~lower(value).isin(*_NUMERIC_NULL_VALUES)
        )

    non_numeric_counts = table.agg(*map(count_non_numeric, names)).first()
    numeric_columns = [
        name for name, count in zip(names, non_numeric_counts) if count == 0
    ]
    return table.withColumns(
        {name: parse_number(column(name)) for name in numeric_columns}
    )
