"""Numeric expressions that handle null, NaN and infinite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, ifnull, lit, nanvl, rint, try_divide, when

ROUNDING_SCALE = 10_000.0
# At or above this magnitude, a double lacks the precision to round to four decimal places.
_MAX_ROUNDABLE_VALUE = 1e12


def is_finite(value: Column) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column) -> Column:
    """Return the value as a double, replacing NaN and infinity with null.

    Modulo infinity preserves finite values and maps the rest to NaN. Unlike ``when``, it references
    the input only once, so an expensive expression is not evaluated twice.
    """
    return nanvl(value % math.inf, lit(None))


def finite_or_default(value: Column, default: float | None) -> Column:
    """Return the value as a double, or ``default`` if it is null, NaN or infinite."""
    return ifnull(finite_or_null(value), lit(default))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_fixed_point(value: Column) -> Column:
    """Convert the value to fixed point with four decimal places, so that sums are exact."""
    return rint(value * ROUNDING_SCALE)


def round_probability(probability: Column) -> Column:
    """Round a probability to four decimal places.

    Spark's built-in rounding allocates a BigDecimal per double, which costs more than the rest of
    the market calculation combined. Adding zero normalizes negative zero.
    """
    return to_fixed_point(probability) / ROUNDING_SCALE + 0.0


def round_to_four_decimals(value: Column) -> Column:
    """Round a number of any magnitude to four decimal places."""
    return when(
        F.abs(value) < _MAX_ROUNDABLE_VALUE, round_probability(value)
    ).otherwise(value)
