"""Exact arithmetic for monetary amounts.

Amounts are doubles rounded to cents. Floating-point sums depend on row order and therefore on
partitioning, so these helpers sum integer cents as decimals to get deterministic results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.columns import ColumnOrName, column

# Individual amounts leave ten digits of headroom so that sums do not overflow.
AMOUNT_TYPE = "decimal(28,0)"
TOTAL_TYPE = "decimal(38,0)"
_SCALED_AMOUNT_LIMIT = 1e28


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Scale by 100, round half to even and scale back. Non-finite values become null.

    ``round`` and ``bround`` use a double's decimal string representation and can differ by a cent.
    """
    return finite_or_null(F.rint(column(amount) * 100)) / 100


def to_fixed_point(value: ColumnOrName, scale_factor: int) -> Column:
    """Convert a double to a fixed-point integer in units of ``1 / scale_factor``.

    Returns null if the scaled magnitude is 10**28 or more. Scaled values outside the bigint range
    are converted through their decimal string representation.
    """
    scaled = F.rint(column(value) * scale_factor)
    # Casting through bigint avoids the slow double-to-decimal conversion for almost all values.
    return F.coalesce(
        scaled.try_cast("bigint").cast(AMOUNT_TYPE), scaled.try_cast(AMOUNT_TYPE)
    )


def overflows_fixed_point(value: ColumnOrName, scale_factor: int) -> Column:
    """Return the value if it is finite but overflows :func:`to_fixed_point`, otherwise null."""
    magnitude = F.abs(column(value))
    return F.when(
        (magnitude * scale_factor >= _SCALED_AMOUNT_LIMIT) & (magnitude < math.inf),
        column(value),
    )


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to exact integer cents.

    A finite amount of magnitude 10**26 or more fails the job with an error that reports the value.
    """
    overflow = overflows_fixed_point(amount, 100)
    message = F.format_string(
        "the amount %s is too large to be counted in cents", overflow
    )
    return F.when(overflow.isNull(), to_fixed_point(amount, 100)).otherwise(
        F.raise_error(message)
    )


def from_cents(amount_cents: ColumnOrName) -> Column:
    """Convert integer cents to an amount as a double."""
    return column(amount_cents).cast("double") / 100


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column(value)), F.lit(0))


def total_cents(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, returning integer cents."""
    return total(cents(amount))


def total_money(amount: ColumnOrName) -> Column:
    """Sum amounts exactly, falling back to doubles for values outside the fixed-point range."""
    return from_cents(total(to_fixed_point(amount, 100))) + total(
        overflows_fixed_point(amount, 100)
    )


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two integers exactly and round to an integer using half-even rounding.

    The divisor must be non-negative. Returns null if it is 0.
    """
    divisor = F.when(divisor > 0, divisor)
    remainder = F.pmod(dividend, divisor)
    quotient = (dividend - remainder) / divisor
    midpoint_offset = remainder * 2 - divisor
    should_round_up = (midpoint_offset > 0) | (
        (midpoint_offset == 0) & (quotient % 2 != 0)
    )
    return quotient.cast(TOTAL_TYPE) + should_round_up.cast("int")


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two values as doubles, returning null if the divisor is 0."""
    return F.try_divide(column(dividend).cast("double"), column(divisor).cast("double"))
