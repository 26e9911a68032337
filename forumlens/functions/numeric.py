"""Exact integer means with half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half to even to a whole number, computed exactly.

    Averages of integers are rounded like Python's ``round``: 2.5 gives 2, 3.5 gives 4.  The
    quotient is worked out in integer arithmetic (floor quotient and remainder), so no
    floating point or decimal scale can tip a value that sits just beside .5.  NULL when
    ``count`` is 0 or NULL.
    """
    total = total.cast("decimal(38,0)")
    count = count.cast("decimal(38,0)")
    rem = F.pmod(total, count)                                  # 0 <= rem < count
    quot = ((total - rem) / count).cast("decimal(38,0)")        # exact: total - rem is a multiple
    twice = rem * 2
    up = (twice > count) | ((twice == count) & (F.pmod(quot, F.lit(2)) == 1))
    return F.when(count > 0, (quot + F.when(up, 1).otherwise(0)).cast("bigint"))
