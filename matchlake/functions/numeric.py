"""Exact rounding of ratios.

Means and percentages are computed in integers, never doubles, and rounded half
away from zero: 23 of 80 as a percentage is 28.8, and 1 goal in 201 matches is
0.00 goals per match.  Plain decimal division keeps only six fractional digits
once the operands are wide, which rounds twice for counts past ten thousand, so
the quotient is formed exactly as floor((2 * |n| * 10^s + d) / (2 * d)).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int,
                  multiplier: int = 1, precision: int = 20) -> Column:
    """round(multiplier * numerator / denominator, scale), half away from zero.

    Both operands must be integral.  The result is decimal(precision, scale) and
    is NULL when either operand is NULL or the denominator is zero.
    """
    factor = F.lit(multiplier * 10 ** scale).cast(_INT)
    num = numerator.cast(_INT)
    den = F.nullif(F.abs(denominator.cast(_INT)), F.lit(0).cast(_INT))
    sign = F.signum(num).cast(_INT) * F.signum(denominator).cast(_INT)
    top = (F.lit(2).cast(_INT) * F.abs(num) * factor + den).cast(_INT)
    bottom = (F.lit(2).cast(_INT) * den).cast(_INT)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast(_INT)
    scaled = (sign * quotient).cast(_INT) / F.lit(10 ** scale).cast(_INT)
    return scaled.cast(f"decimal({precision},{scale})")


def rate(count: Column, total: Column) -> Column:
    """count / total as a double, 0 when total is 0 or NULL (a report rate)."""
    return F.coalesce(F.try_divide(count.cast("double"), total.cast("double")), F.lit(0.0))
