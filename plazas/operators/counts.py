"""Counting operators: value counts and ranked counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, cols: Sequence[str], count_name: str = "n",
                 keep_null: bool = False) -> DataFrame:
    """Rows per value of ``cols``; NULL values are left out unless
    ``keep_null``."""
    src = df
    if not keep_null:
        for c in cols:
            src = src.where(F.col(c).isNotNull())
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def ranked_counts(counts: DataFrame, count_name: str, tiebreak: Sequence[str],
                  rank_name: str = "rank") -> DataFrame:
    """Number the rows of a small count table, largest count first, equal
    counts by ``tiebreak`` ascending. The window has no partition key, so use
    it only on aggregated tables whose size is bounded by the number of
    distinct values (regions, education types)."""
    w = Window.orderBy(F.col(count_name).desc(), *[F.col(c).asc() for c in tiebreak])
    return counts.withColumn(rank_name, F.row_number().over(w).cast("int"))
