"""General-purpose DataFrame helpers that are safe to use at any input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from matchcast.functions.numeric import finite_or_null
from matchcast.schemas import ID_COLUMNS
from matchcast.sources.workspace import materialize


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a model or category list, is too large."""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may come from a file and contain dots."""
    return expr(_quote_identifier(name))


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding IDs."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in ID_COLUMNS
    ]


def unpivot_finite(
    df: DataFrame, names: Sequence[str], *id_columns: Column
) -> DataFrame:
    """Unpivot the named columns into ``place`` (column index) and ``value`` (null if not finite).

    Grouping by ``place`` then aggregates any number of columns in one small, compiled loop.
    """
    casts_sql = ", ".join(f"double({_quote_identifier(name)})" for name in names)
    exploded = posexplode(expr(f"array({casts_sql})")).alias("place", "value")
    return df.select(*id_columns, exploded).withColumn(
        "value", finite_or_null(col("value"))
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` instead of truncating above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(f"expected at most {max_rows:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_summary(summary: DataFrame, max_local_rows: int = 10_000) -> DataFrame:
    """Materialize a summary in memory if it is small, otherwise as a table in the shared folder.

    The optimizer estimates an aggregate to be as large as its input, and would shuffle the other
    side of a join before detecting that the summary is small enough to broadcast.
    """
    head = summary.limit(max_local_rows + 1).toArrow()
    if head.num_rows > max_local_rows:
        return materialize(summary)
    return summary.sparkSession.createDataFrame(head, summary.schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, an upper estimate for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(
    df: DataFrame,
    as_large_as: DataFrame | None = None,
    bytes_per_core: int | None = None,
) -> DataFrame:
    """Repartition evenly across all cores if the input has less than ``bytes_per_core`` per core.

    The default threshold targets inputs too small for the file scan to split. Intended for highly
    compressed rows that are expensive to process. Large inputs are not shuffled. Neither are
    streams, unless ``as_large_as`` provides a small table to estimate the size from.
    """
    spark = df.sparkSession
    reference_df = df if as_large_as is None else as_large_as
    cores = spark.sparkContext.defaultParallelism
    threshold = (
        bytes_per_core
        or spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    is_small = (
        not reference_df.isStreaming
        and estimate_size_bytes(reference_df) < cores * threshold
    )
    return df.repartition(cores) if is_small else df


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns behind an optimization barrier, so each is evaluated once per row.

    Predicate pushdown copies an ordinary column's expression into every filter on it, and codegen
    fuses chained projections into one Java method, which the JVM does not JIT-compile beyond 8 KB.
    Neither happens across a generator, so the columns pass through a single-row ``inline``.
    """
    quoted_names = ", ".join(map(_quote_identifier, columns))
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({quoted_names})", f"inline(array(struct({quoted_names})))"
    )


def with_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any columns in ``types`` that are missing, as typed nulls."""
    existing = set(df.columns)
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def map_values(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in ``mapping`` with null-safe equality, returning null if it is unmapped."""
    cases = [when(key.eqNullSafe(value), result) for value, result in mapping.items()]
    return coalesce(*cases, lit(None))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate to the first row per key by ``order_by``, optionally adding the key's row count.

    Partial aggregation reduces the rows before the shuffle, so hot keys add no extra cost.
    """
    return _select_one_per_key(df, keys, min_by, order_by, count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate to the last row per key by ``order_by``. Supports streaming input."""
    return _select_one_per_key(df, keys, max_by, order_by, None)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[str | Column],
    count_as: str | None,
) -> DataFrame:
    non_key_struct = struct(*(column(name) for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("_kept"),
        count("*").alias("_rows"),
    )
    columns = [
        name if name in keys else col("_kept")[name].alias(name) for name in df.columns
    ]
    count_columns = [col("_rows").alias(count_as)] if count_as else []
    return aggregated.select(*columns, *count_columns)
