"""Deterministic rounding, independent of floating-point error and summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

SHARE_DIGITS = 4

# Doubles of the magnitude used here are accurate to more than this many decimal places.
_RELIABLE_DIGITS = 11


def round_half_up(value: ColumnOrName, digits: int = SHARE_DIGITS) -> Column:
    """Round half away from zero, treating values such as 0.45834999999999997 as exact ties."""
    return F.round(F.round(value, _RELIABLE_DIGITS), digits)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers exactly and round half away from zero. Returns null for a zero divisor."""
    dividend = as_column(numerator).cast("decimal(30, 0)")
    divisor = F.nullif(as_column(denominator).cast("decimal(30, 0)"), F.lit(0))
    scale = 10**SHARE_DIGITS
    half_steps = F.call_function("div", dividend * (2 * scale), divisor)
    return (half_steps + half_steps % 2) / (2 * scale)


def half_even_share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part / whole` rounded half to even to match stored shares, or null if `whole` is 0.

    Scaling before dividing makes every tie an exact double. Adding 0.0 normalises negative zero.
    """
    scale = float(10**SHARE_DIGITS)
    return F.rint(F.try_divide(as_column(part) * scale, whole)) / scale + 0.0
