"""Rows that would find a partner if one of their keys were corrected.

Comparing every row with every other one is out of the question. Instead the
partners are counted once for each key left out, over the values of all other
keys; a row then looks up each of these counts with an ordinary join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.operators.joins import null_safe_join


def _each_left_out(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``df`` once per key, named in ``name``; ``_rest`` holds the other keys."""
    variants = [F.struct(F.lit(left_out).alias(name), F.struct(*[
        (F.lit(None).cast(df.schema[k].dataType) if k == left_out else F.col(k)).alias(k) for k in keys]).alias("_rest"))
        for left_out in keys]
    return df.withColumn("_variant", F.explode(F.array(*variants))).select("*", "_variant.*").drop("_variant")


def nearly_equal(rows: DataFrame, partners: DataFrame, keys: Sequence[str], name: str, count: str) -> DataFrame:
    """``rows``, once per key in which alone some ``partners`` differ, with that
    key in ``name`` and their number in ``count``. A row without any such partner
    comes back once, with NULL and 0.

    ``rows`` hold each combination of ``keys`` once, and no partner agrees with
    one in all of them. NULL equals NULL and differs from any value."""
    found = _each_left_out(partners.select(*keys), keys, name).groupBy(name, "_rest").agg(F.count(F.lit(1)).alias(count))
    looked_up = null_safe_join(_each_left_out(rows, keys, name), found, [name, "_rest"], "left")
    hints = looked_up.groupBy(*rows.columns).agg(F.collect_list(
        F.when(F.col(count).isNotNull(), F.struct(name, count))).alias("_hints"))
    return hints.select(*rows.columns, F.explode_outer("_hints").alias("_hint")).select(
        *rows.columns, f"_hint.{name}", F.coalesce(f"_hint.{count}", F.lit(0)).alias(count))
