"""Parse typed values from untrusted text. Malformed input yields null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    ifnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    unix_seconds,
    when,
)

from matchcast.functions.numeric import finite_or_null

_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]++\s*\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

SECONDS_PER_DAY = 86_400


def is_integer_text(text: Column) -> Column:
    """Check for an optional sign and ASCII digits, allowing surrounding ASCII whitespace."""
    return text.rlike(_INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse an integer as a bigint; null for non-integer text or on 64-bit overflow."""
    return when(is_integer_text(text), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal. A plain cast would also accept ``5d``, ``0x1p3`` and ``NaN``."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_number_or_default(text: Column, default: float) -> Column:
    """Apply ``parse_number``, returning ``default`` for null or malformed text."""
    return ifnull(parse_number(text), lit(default))


def parse_id(text: Column) -> Column:
    """Parse an id in integer or decimal notation (``7``, ``7.0``) with full 64-bit precision."""
    decimal_value = text.try_cast("decimal(38,19)")
    return when(is_integer_text(text), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and LF with a space.

    Avoids ``translate``, which would decode and look up every character.
    """
    space = lit(" ")
    return replace(replace(text, lit("\r"), space), lit("\n"), space)


def csv_cells(line: Column) -> Column:
    """Split a CSV line into any number of cells; ``from_csv`` requires a fixed column count."""

    def unquote(cell: Column) -> Column:
        inner = regexp_replace(cell, r'\A"|"\z', "")
        return when(
            cell.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(cell)

    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CSV_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, ",")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
