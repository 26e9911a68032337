"""Joining rows to the one row of a table that shares their key, when few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most so many keys can each hold more than one such part of all rows.
HEAVY_KEYS = 1000


def attached(rows: DataFrame, table: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """``rows`` joined to ``table``, which has one row for each value of ``keys``; its column ``size`` tells how many of the
    ``total`` rows have them.

    Rows with a heavy key stay where they are: at most ``HEAVY_KEYS`` keys are heavy, and only their rows of ``table`` are
    broadcast.  All others are joined by any plan that Spark finds best, since no key can overload a task.
    """
    limit = total // HEAVY_KEYS
    heavy = F.broadcast(table.where(F.col(size) > limit))
    light = rows.join(heavy.select(keys), keys, "left_anti").join(table.where(F.col(size) <= limit), keys)
    return rows.join(heavy, keys).unionByName(light)
