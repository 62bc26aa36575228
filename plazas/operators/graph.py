"""Follow successor edges to their final nodes.

School mergers form a directed graph (merged school -> successor). Chains
and cycles occur in the raw data. Most nodes have one successor, so they first
jump along it: each round doubles the length of all jumps, and a chain of a
thousand nodes takes ten rounds. What is left are the few nodes with several
successors; their final nodes are found backwards from the ends. At no time is
more held than one row per node and final node it reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.session import materialise


def _jumps(single: DataFrame) -> DataFrame:
    """For nodes with one successor (``node``, ``to``, ``hops``): the first node
    on the way that has none or several. Nodes that only run into a cycle are left
    out."""
    heads = single.select(F.col("node").alias("head"), F.col("to").alias("next"), F.col("hops").alias("more"))
    open_before = None
    while True:
        going = single.join(heads.select("head"), single["to"] == F.col("head"), "left_semi").count()
        # Each round ends some open way, as long as one of them ends at all.
        if going == open_before or not going:
            return single.join(heads.select("head"), single["to"] == F.col("head"), "left_anti")
        open_before = going
        single = materialise(single.join(heads, single["to"] == F.col("head"), "left").select(
            "node", F.coalesce("next", "to").alias("to"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")))
        heads = single.select(F.col("node").alias("head"), F.col("to").alias("next"), F.col("hops").alias("more"))


def final_successors(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """For every node with an out-edge, each terminal node (one with no
    out-edge) reachable from it, with the fewest edges on a path. A node
    from which no terminal is reachable (only a cycle) gets one row with
    NULL ``final`` and ``hops``.

    ``edges`` holds (src, dst) pairs; repeats and self loops are ignored.
    Returns columns (src, final, hops).
    """
    e = materialise(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
                    .select(F.col(src).alias("node"), F.col(dst).alias("to"), F.lit(1).cast("long").alias("hops"))
                    .distinct())
    degrees = materialise(e.groupBy("node").agg(F.count("*").alias("n")))
    forks = degrees.where("n > 1").select("node")
    jumps = materialise(_jumps(e.join(forks, "node", "left_anti")))

    # From a fork, an edge leads to the end of its successor's jump, or nowhere if that only runs into a cycle.
    ends = jumps.select(F.col("node").alias("to"), F.col("to").alias("end"), F.col("hops").alias("more"))
    stuck = degrees.where("n = 1").join(jumps, "node", "left_anti").select(F.col("node").alias("to"))
    steps = materialise(
        e.join(forks, "node", "left_semi").join(stuck, "to", "left_anti").join(ends, "to", "left")
        .groupBy("node", F.coalesce("end", "to").alias("to"))
        .agg(F.min(F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")))
    known = new = materialise(steps.join(forks.withColumnRenamed("node", "to"), "to", "left_anti")
                              .select("node", F.col("to").alias("final"), "hops"))
    while not new.isEmpty():
        behind = steps.join(new.select(F.col("node").alias("to"), "final", F.col("hops").alias("more")), "to").groupBy(
            "node", "final").agg(F.min(F.col("hops") + F.col("more")).alias("hops"))
        before = known.withColumnRenamed("hops", "fewest")
        new = materialise(behind.join(before, ["node", "final"], "left")
                          .where("fewest IS NULL OR hops < fewest").select("node", "final", "hops"))
        known = materialise(known.unionByName(new).groupBy("node", "final").agg(F.min("hops").alias("hops")))

    # A jump ends at a final node, or at a fork and its final nodes.
    beyond = known.select(F.col("node").alias("to"), "final", F.col("hops").alias("more"))
    through = jumps.join(forks.withColumnRenamed("node", "to"), "to", "left_semi").join(beyond, "to").select(
        "node", "final", (F.col("hops") + F.col("more")).alias("hops"))
    straight = jumps.join(forks.withColumnRenamed("node", "to"), "to", "left_anti").select(
        "node", F.col("to").alias("final"), "hops")
    reached = known.unionByName(through).unionByName(straight)
    return degrees.select("node").join(reached, "node", "left").select(
        F.col("node").alias("src"), "final", F.col("hops").cast("int"))
