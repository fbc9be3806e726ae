"""Numeric expressions with well-defined handling of nulls, NaN and infinities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

# Tolerance for floating-point error: the last digits of a sum depend on row order.
EPSILON = 1e-9

_DECIMAL_PATTERN = r"\A[ \t]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t]*\z"
_INTEGER_PATTERN = r"\A[ \t]*[+-]?\d+[ \t]*\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = _to_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), _to_column(value))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``EPSILON`` with zero."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def round_float_noise(value: Column | str) -> Column:
    """Round to nine decimal places so that ranks and thresholds do not depend on row order.

    Avoids ``round``, which converts through a decimal string for every row.
    """
    return rint(_to_column(value) * 1e9) / 1e9


def signed_power(value: Column | str, exponent: float) -> Column:
    """Raise the magnitude to a power and keep the sign."""
    return signum(value) * F.pow(F.abs(value), exponent)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, tolerating small floating-point summation errors around ties."""
    return bround(F.round(value, 12), decimals)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction and exponent; return null if invalid.

    A plain cast would also accept ``NaN``, ``4d`` and hexadecimal floats.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer as ``data_type``; return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def total(counts: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(counts), lit(0))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate function: return the mean, using ``weight`` as a frequency weight."""
    return try_divide(F.sum(_to_column(value) * _to_column(weight)), F.sum(weight))


def root_mean_square(value: Column, weight: Column | str) -> Column:
    """Aggregate function: return the root mean square, using ``weight`` as a frequency weight."""
    return sqrt(weighted_mean(value * value, weight))
