"""Sums, quotients and rounding that behave the same whether or not the session is in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from rxreach.config import Rounding

# The largest double that fits in a 64-bit integer.
_MAX_LONG_AS_DOUBLE = float(2**63 - 1024)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and positive or negative infinity, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def truncate_to_long(value: Column | str) -> Column:
    """Truncate a double to a long, clamped to the 64-bit range. Return null for non-finite values."""
    clamped = least(
        greatest(value, lit(-_MAX_LONG_AS_DOUBLE)), lit(_MAX_LONG_AS_DOUBLE)
    )
    return when(is_finite(value), clamped.cast("long"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def share(numerator: Column | str, denominator: Column | int) -> Column:
    """Return the unrounded ratio, or null when the denominator is 0."""
    return try_divide(numerator, lit(denominator).cast("double"))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which is exact for 64-bit integers and decimals."""
    return call_function("div", dividend, divisor)


def round_quotient(
    dividend: Column, divisor: Column, places: int, rounding: Rounding
) -> Column:
    """Divide two integers and round to ``places`` decimals. Return null if either is null or the divisor is 0.

    ``half_up`` rounds exact ties away from zero. ``half_even`` scales the floating-point quotient and rounds
    ties to the nearest even integer. This differs from ``bround``, which rounds the decimal representation.
    """
    scale = 10**places
    if rounding == "half_even":
        return rint(try_divide(dividend, divisor) * scale) / scale

    num = dividend.cast("long")
    denom = divisor.cast("long")
    # Integer arithmetic is much faster, so fall back to decimals only where it would overflow.
    max_safe = 2**61 // scale
    scaled = integer_divide(num * (2 * scale), denom)
    integer_result = (
        integer_divide(scaled + when(scaled < 0, -1).otherwise(1), lit(2)) / scale
    )
    decimal_result = F.round(
        num.cast("decimal(19,0)") / denom.cast("decimal(19,0)"), places
    ).cast("double")
    return (
        when(denom == 0, None)
        .when(num.between(-max_safe, max_safe), integer_result)
        .otherwise(decimal_result)
    )


def cast_integer_strict(value: Column, data_type: IntegralType, name: str) -> Column:
    """Cast ``value`` to an integer type. Whole-number floats such as 12.0 are accepted; 12.7 fails the job."""
    number = value.try_cast("double")
    integer = when(
        number % 1 == 0, coalesce(value.try_cast(data_type), number.try_cast(data_type))
    )
    error = when(number.isNull(), f"{name} is not a number: ").otherwise(
        f"{name} is not a whole number in range: "
    )
    return when(
        value.isNotNull(),
        coalesce(integer, raise_error(concat(error, value.cast("string")))),
    )
