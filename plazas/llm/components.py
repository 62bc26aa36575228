"""Connected components of an undirected graph, as Spark joins.

Alternating star contractions: every node hangs its larger, then its smaller
neighbours on the smallest one it knows, until each component is a star.
No neighbour list is ever collected, so hubs of any size are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.session import materialise


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (``a`` > ``b``) is a root or hangs on exactly one."""
    end = lambda node, above: F.struct(F.col(node).alias("node"), F.lit(above).alias("above"))
    ends = edges.select(F.explode(F.array(end("a", 1), end("b", 0))).alias("end")).select("end.*")
    return (ends.groupBy("node").agg(F.sum("above").alias("most"), F.min("above").alias("least"))
            .filter("most > 1 OR most > least").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reached) of every node of
    ``edges`` (``a``, ``b``); loops are ignored."""
    stars = materialise(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not are_stars(stars):
        both = stars.unionAll(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        pairs = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        stars = materialise(large.join(least, "a").select(F.explode(pairs).alias("e")).select("e.*")
                            .filter("a <> b").distinct())
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
