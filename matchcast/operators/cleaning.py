"""Cleaning and enriching loaded feature tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import IntegralType

from matchcast.functions.competitions import (
    OTHER,
    is_world_cup_context,
    legacy_competition_type,
)
from matchcast.functions.numeric import finite_or_default, finite_or_null
from matchcast.operators.frames import (
    column,
    first_per_key,
    get_measure_columns,
    union_sources,
    with_missing_columns,
)
from matchcast.operators.ranks import Distribution
from matchcast.schemas import DEPRECATED_COLUMNS, PLAYER_SOG

WORLD_CUP_INTERACTION = "player_id_x_world_cup"


def drop_constant_columns(df: DataFrame, granularity: str) -> DataFrame:
    """Drop the columns that are known to be constant."""
    return df.drop(*DEPRECATED_COLUMNS.get(granularity, ()))


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, float | None]:
    """Return the median of each column's finite values, or None if it has none.

    For an even count, the median is the mean of the two middle values. ``columns`` defaults to all
    numeric columns except IDs.
    """
    columns = get_measure_columns(df) if columns is None else columns
    if not columns:
        return {}
    distribution = Distribution.of_columns(df, columns)
    median_ranks = {
        index: ((size - 1) // 2, size // 2)
        for index, size in distribution.sizes.items()
    }
    medians = dict.fromkeys(columns)
    for index, (lower, upper) in distribution.values_at(median_ranks).items():
        medians[columns[index]] = lower / 2 + upper / 2
    return medians


def fill_missing_values(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and replace null and NaN with their fill values.

    Integer columns are always finite, so they skip a check that would dominate on wide tables.
    """
    integer_columns = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }

    def fill_column(name: str) -> Column:
        if name in integer_columns:
            return coalesce(column(name).cast("double"), lit(fill_values[name]))
        return finite_or_default(column(name), fill_values[name])

    return df.withColumns({name: fill_column(name) for name in fill_values})


def impute_medians(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Impute missing values with each column's exact median over the whole table."""
    return fill_missing_values(df, compute_exact_medians(df, columns))


def backfill_competition_type(df: DataFrame) -> DataFrame:
    """Backfill missing ``competition_type`` values in legacy rows from ``source_context``."""
    has_type = "competition_type" in df.columns
    if "source_context" not in df.columns:
        return df if has_type else df.withColumn("competition_type", lit(OTHER))
    inferred_type = legacy_competition_type(col("source_context"))
    backfilled_type = (
        coalesce("competition_type", inferred_type) if has_type else inferred_type
    )
    return df.withColumn("competition_type", backfilled_type)


def add_world_cup_interaction(players_df: DataFrame) -> DataFrame:
    """Add an interaction feature equal to ``player_id`` in World Cup contexts and 0 otherwise."""
    is_world_cup = is_world_cup_context(col("source_context"))
    return players_df.withColumn(
        WORLD_CUP_INTERACTION, when(is_world_cup, col("player_id")).otherwise(0)
    )


def enrich(df: DataFrame, granularity: str) -> DataFrame:
    """Backfill the competition type and, for player tables, add the World Cup interaction."""
    backfilled_df = backfill_competition_type(df)
    return (
        add_world_cup_interaction(backfilled_df)
        if granularity == PLAYER_SOG
        else backfilled_df
    )


def clean_and_enrich(
    df: DataFrame, granularity: str, impute_columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop constant columns, impute missing numeric values and enrich, without scaling.

    If ``impute_columns`` is given, only those columns are imputed; any not in the table are ignored.
    """
    pruned_df = drop_constant_columns(df, granularity)
    columns = [
        name
        for name in get_measure_columns(pruned_df)
        if impute_columns is None or name in impute_columns
    ]
    return enrich(impute_medians(pruned_df, columns), granularity)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row per key and record the key's row count in ``copies``.

    Rows with a null in any ``required`` column (the key columns by default) are dropped first.
    """
    return first_per_key(
        df.dropna(subset=list(required or keys)), keys, order_by, count_as="copies"
    )


def merge_sources(sources: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union feature sources, given in order of precedence, and deduplicate by key.

    Within a source, rows are ordered by ``row_id`` or by ``path`` and ``line_no``, whichever it has.
    The first row is kept in full; ``origin`` names its source and ``copies`` counts the key's rows.
    """
    sort_columns = {
        "precedence": "int",
        "path": "string",
        "line_no": "bigint",
        "row_id": "bigint",
    }
    unioned_df = union_sources(
        source_df.withColumns({"origin": lit(origin), "precedence": lit(precedence)})
        for precedence, (origin, source_df) in enumerate(sources.items())
    )
    measure_columns = [
        name for name in get_measure_columns(unioned_df) if name not in sort_columns
    ]
    finite_df = unioned_df.withColumns(
        {name: finite_or_null(column(name)) for name in measure_columns}
    )
    return deduplicate_by_key(
        with_missing_columns(finite_df, sort_columns), keys, list(sort_columns)
    ).drop(*sort_columns)
