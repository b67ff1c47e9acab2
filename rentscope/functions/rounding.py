"""Exact rounding of money aggregates.

Averages are computed from decimal sums and integer counts and rounded half
away from zero with integer arithmetic, so results do not depend on the
order in which partitions were summed and never suffer double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int = 2, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, as double.

    ``total`` is a decimal (or integer) with at most ``scale`` fraction digits
    and ``count`` a positive integer; NULL when ``count`` is 0 or NULL.  The
    quotient ``(2u + d) div 2d`` is formed on exact decimals, the remainder
    being subtracted before dividing, so nothing is ever rounded twice.
    """
    units = F.abs(total * F.lit(10 ** (scale + places))).cast("decimal(38,0)")
    denom = (count.cast("decimal(38,0)") * F.lit(10**scale)).cast("decimal(38,0)")
    num = (units * 2 + denom).cast("decimal(38,0)")
    den = (denom * 2).cast("decimal(38,0)")
    quotient = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.signum(total) * quotient.cast("double") / F.lit(float(10**places))
    return F.when(count > 0, signed)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round a decimal half up and return it as double."""
    return F.round(value, places).cast("double")
