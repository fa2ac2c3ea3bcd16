"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a 64-bit count to decimal so that the product of two counts cannot overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def floor_power_of_two(count: Column | str) -> Column:
    """Round a positive count down to a power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range [lower, upper]."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two array columns, unrolled to stay in whole-stage codegen."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size)))
