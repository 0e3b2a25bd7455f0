"""Exact decimal arithmetic for money, means and percentages.

Spark's decimal division keeps six fractional digits and rounds there, and
``avg`` of a decimal rounds before the caller rounds again; rounding twice
can move a value across a half-way point (28.749999… becomes 28.750000 and
then 28.8).  These helpers round a ratio once, half away from zero, with
integer arithmetic on ``decimal(38,0)`` values:

    q = (2·|a| + |b|) div (2·|b|),  result = sign(a·b) · q / 10^scale

where ``a = num · 10^(scale + s)`` and ``b = den · 10^s`` are whole numbers.
The integer quotient is taken as ``(n - n % d) / d``: the remainder of two
decimals is exact, so the division lands on a whole number.  Everything is
a built-in expression inside generated code; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE = DecimalType(38, 0)


def _whole(col: Column, shift: int) -> Column:
    """col · 10^shift as an exact decimal(38,0); col has at most `shift` decimals."""
    return (col.cast(DecimalType(38, 6)) * F.lit(Decimal(10) ** shift)).cast(WHOLE)


def _quotient(n: Column, d: Column) -> Column:
    """Integer quotient of two non-negative whole decimals (null when d is 0)."""
    d = F.when(d != 0, d)
    return ((n - n % d) / d).cast(WHOLE)


def round_ratio(num: Column, den: Column, scale: int, precision: int = 38, input_scale: int = 2) -> Column:
    """num / den rounded half away from zero to `scale` places, as decimal(precision, scale).

    Null when either side is null or the denominator is zero.  `input_scale`
    is at least the number of decimals either input carries (2 for money).
    """
    a = _whole(num, scale + input_scale)
    b = _whole(den, input_scale)
    two = F.lit(Decimal(2))
    magnitude = _quotient(F.abs(a) * two + F.abs(b), F.abs(b) * two)
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (signed * unit).cast(DecimalType(precision, scale))


def percent(part: Column, whole: Column, scale: int, precision: int) -> Column:
    """100 · part / whole, exact, rounded half away from zero to `scale` places."""
    return round_ratio(part.cast(DecimalType(38, 2)) * F.lit(Decimal(100)), whole, scale, precision)


def exact_mean(total: Column, count: Column, scale: int = 2, precision: int = 18) -> Column:
    """Mean from a decimal sum and a count, rounded once; null when count is 0."""
    return round_ratio(total, count, scale, precision)
