"""Integrity checks: repeated lookup keys, repeated output keys, shapes.

Each check exists in two forms: a DataFrame listing the offending keys, for
reports, and a guard that runs it as an action and raises when it is not
empty. NULL keys count as one value, as in the lookups they protect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LookupKeyError(ValueError):
    """A lookup table repeats a key, so a many-to-one join would fan out."""


class OutputKeyError(ValueError):
    """An output table repeats its key."""


# Rows of whole tables that a task holds at once when they are dealt out by key.
ROWS_PER_TASK = 500_000


def partitions_for(*tables: DataFrame) -> int:
    """Partitions in which to deal out all rows of ``tables`` by key, so that
    what a task holds stays the same however large they are. Left to itself,
    Spark sizes partitions by compressed bytes, of which ids need few."""
    return 1 + sum(t.count() for t in tables) // ROWS_PER_TASK


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """One row per key value (NULL equal to NULL) held by two or more rows,
    with the number of rows. Empty when the key is unique. One partial
    aggregation, so a hot key costs one row per task before the shuffle."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def key_stats(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(rows, most rows sharing one key) in a single job."""
    row = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.sum("n").alias("rows"), F.max("n").alias("most")).first())
    return int(row["rows"] or 0), int(row["most"] or 0)


def _describe(df: DataFrame, keys: Sequence[str], limit: int = 5) -> str:
    sample = repeated_keys(df, keys).limit(limit).collect()
    return ", ".join(str(tuple(r[k] for k in keys)) for r in sample)


def require_unique(df: DataFrame, keys: Sequence[str], name: str) -> int:
    """Raise ``LookupKeyError`` when ``df`` repeats ``keys``; else return its
    row count, which callers use to decide on broadcasting."""
    rows, most = key_stats(df, keys)
    if most > 1:
        raise LookupKeyError(
            f"lookup table {name} repeats key ({', '.join(keys)}): {_describe(df, keys)}")
    return rows


def lookup_sizes(lookups: dict[str, tuple[DataFrame, Sequence[str]]],
                 counted: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Check several lookup tables in one Spark job: raise
    ``LookupKeyError`` if any of ``lookups`` repeats its key (NULL
    included), else return each table's row count by name, together with
    the row counts of the ``counted`` tables (which may repeat keys)."""
    parts = [
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.lit(name).alias("name"), F.sum("n").alias("rows"), F.max("n").alias("most"))
        for name, (df, keys) in lookups.items()
    ] + [
        df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows"),
               F.lit(1).cast("long").alias("most"))
        for name, df in (counted or {}).items()
    ]
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    found = {r["name"]: (int(r["rows"] or 0), int(r["most"] or 0)) for r in stats.collect()}
    for name, (df, keys) in lookups.items():
        if found[name][1] > 1:
            raise LookupKeyError(
                f"lookup table {name} repeats key ({', '.join(keys)}): {_describe(df, keys)}")
    return {name: rows for name, (rows, _) in found.items()}


def require_unique_output(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise ``OutputKeyError`` when an output repeats its key, before it is
    written."""
    if not repeated_keys(df, keys).isEmpty():
        raise OutputKeyError(
            f"output {name} repeats key ({', '.join(keys)}): {_describe(df, keys)}")


def count_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row, ``duplicates``: rows beyond the first for each key (all
    columns when ``keys`` is None), NULL equal to NULL.

    Whole rows are dealt out before they are counted: most differ, so counting
    them where they are read would hold a large part of a file in memory."""
    cols = list(keys) if keys else df.columns
    if not keys:
        df = df.repartition(partitions_for(df), *cols)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicates")))


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each named table. Row counts are aggregated by
    Spark per table and combined with ``unionByName``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
