"""Money arithmetic that stays exact.

Amounts are ``decimal(18,2)``.  Spark's decimal division keeps a limited
number of digits and rounds, and rounding that result again to the report's
precision can round twice.  The ratios here are computed on whole numbers
instead: scale both sides to integers, take the truncated quotient, and round
the remainder half away from zero.  Everything stays a JVM expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = 0


def round_whole(col: Column | str) -> Column:
    """Round money to whole dollars, halves away from zero (decimal HALF_UP)."""
    return F.round(_c(col), WHOLE)


def exact_ratio(numerator: Column | str, denominator: Column | str, digits: int, *, factor: int = 1,
                numerator_scale: int = 0, denominator_scale: int = 0) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to ``digits`` places.

    ``numerator_scale`` and ``denominator_scale`` are the decimal scales of the
    inputs (2 for money, 0 for whole numbers and counts); both sides are scaled
    to exact integers before dividing.  The result is ``decimal(38, digits)``;
    NULL when either input is NULL.  A zero denominator raises the division
    error, so callers that want NULL guard with ``when``.
    """
    n = (_c(numerator) * F.lit(10 ** numerator_scale)).cast("decimal(38,0)") * F.lit(
        factor * 10 ** (digits + denominator_scale))
    d = (_c(denominator) * F.lit(10 ** denominator_scale)).cast("decimal(38,0)") * F.lit(10 ** numerator_scale)
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    # The integer division operator returns 64-bit numbers; a decimal without remainder divides exactly.
    remainder = n % d
    quotient = ((n - remainder) / d).cast("decimal(38,0)")
    away = F.when(F.abs(remainder) * 2 >= F.abs(d), F.signum(n) * F.signum(d)).otherwise(F.lit(0.0))
    units = (quotient + away.cast("long")).cast("decimal(38,0)")
    if not digits:
        return units
    return (units * F.lit(Decimal(1).scaleb(-digits))).cast(f"decimal(38,{digits})")


def exact_mean(total: Column | str, count: Column | str, digits: int, *, total_scale: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half away from zero; NULL for an empty group."""
    c = _c(count)
    return F.when(c > 0, exact_ratio(total, c, digits, numerator_scale=total_scale))


def safe_pct(change: Column | str, base: Column | str, digits: int, *, scale: int = 0) -> Column:
    """``change / base * 100`` rounded to ``digits``; NULL when base is NULL or zero."""
    b = _c(base)
    return F.when(b != 0, exact_ratio(change, b, digits, factor=100, numerator_scale=scale, denominator_scale=scale))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
