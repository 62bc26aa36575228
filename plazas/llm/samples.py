"""Bounded samples of labelled rows, and hash folds for held-out checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label (all of a rarer one), chosen by a hash
    of ``key``, so the same rows come back every time. Rows without a label are
    left out. Only the number of labels, not of rows, reaches the driver."""
    rows = rows.filter(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0)
    for value, count in counts:
        share = F.when(F.col(label) == value, F.lit(int(1_000_000 * min(1, size / count)))).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < share)
