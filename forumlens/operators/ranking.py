"""Ranking operators: top-n per group and one chosen row per key.

Both are expressed as ``row_number`` over a window with a filter on it.  Catalyst turns that
into a ``WindowGroupLimit`` that keeps only the first n rows per group inside each partition
before the shuffle, so a group holding a third of all rows never moves more than n rows per
map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    position_col: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``position_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w))
              .filter(F.col(position_col) <= n))


def one_per_key(df: DataFrame, key_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """For each key, the first row in ``order`` (the others are dropped)."""
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1)
              .drop("__rn"))
