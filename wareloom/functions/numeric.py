"""Exact decimal arithmetic helpers.

Spark's decimal ``avg`` rounds to a fixed scale before a caller can round it
again, which can move a value across a rounding boundary.  Reports therefore
divide sums by counts themselves and round with integer arithmetic, half away
from zero, so ``0.004999975`` never becomes ``0.01``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Works on decimals and integers without floating point; the result is
    ``decimal(38, places)``; NULL when the denominator is 0 or NULL.
    """
    scale = 10**places
    num = numerator.cast("decimal(38,6)") * F.lit(scale)
    den = denominator.cast("decimal(38,6)")
    a = F.lit(2) * F.abs(num) + F.abs(den)
    b = F.lit(2) * F.abs(den)
    q = (a - a % b) / b
    signed = F.when((num < 0) != (den < 0), -q).otherwise(q)
    out = (signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(20,0)")).cast(
        f"decimal(38,{places})"
    )
    return F.when(den != 0, out)


def money_sum(c: Column) -> Column:
    """Sum of a money column as ``decimal(38,2)``."""
    return F.sum(c).cast("decimal(38,2)")
