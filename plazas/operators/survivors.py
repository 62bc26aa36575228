"""Survivor selection: keep one row per key by an explicit total order.

The rules say things like "the highest declaration id wins, ties to the line
stored last". ``first_per_key`` expresses that as ``row_number() == 1`` over
a window. Spark plans it with a partial group limit on each side of the
shuffle, so a hot key (a huge school, the NULL student id) is cut to one row
per task before any data moves. Callers must end the order with a unique
column such as the stored ordinal, so the survivor never depends on how the
data happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows of ``df`` that come first within their ``keys`` under ``order``.
    NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
