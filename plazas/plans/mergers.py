"""School mergers: fan-out, chains, and the roster with chains followed.

The roster rule follows a merger one hop only, and a school listed with two
successors duplicates its students until the survivor step picks one.
These queries show where that happens, and offer the alternative rule that
follows chains to the final successor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.functions import strict_long
from plazas.operators.graph import final_successors
from plazas.operators.joins import null_safe_join, sized_broadcast
from plazas.plans import roster as roster_plan
from plazas.rules import RULES, Rules
from plazas.sources.tables import TableFolder


def merger_fanout_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Merged schools listed in two or more merger rows."""
    f = TableFolder(spark, folder).table("fusiones")
    agg = f.groupBy("rbd").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rbd_principal").alias("n_successors"),
        F.max(F.col("rbd_principal").isNull()).alias("has_null_successor"))
    return agg.where(F.col("n_rows") >= 2)


def merger_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Mergers whose successor is itself merged, with the number of
    successors listed for that successor."""
    f = TableFolder(spark, folder).table("fusiones")
    links = (f.where(F.col("rbd_principal").isNotNull() & (F.col("rbd_principal") != F.col("rbd")))
             .select("rbd", "rbd_principal").distinct())
    nxt = f.groupBy(F.col("rbd").alias("rbd_principal")).agg(
        F.count_distinct("rbd_principal").alias("n_next"))
    return links.join(nxt, "rbd_principal").select("rbd", "rbd_principal", "n_next")


def chain_resolution(fusiones: DataFrame) -> DataFrame:
    """(rbd, final_rbd, hops) for every merged school, chains followed."""
    res = final_successors(fusiones, "rbd", "rbd_principal")
    return res.select(F.col("src").alias("rbd"), F.col("final").alias("final_rbd"), "hops")


def merger_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Merged schools with the final successors their chains reach."""
    return chain_resolution(TableFolder(spark, folder).table("fusiones"))


def with_final_school(mat: DataFrame, fusiones: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Like the one-hop target school, but each record yields one row per
    final successor of its school; a school with no merger edge, or one
    that only reaches a cycle, keeps its own id."""
    finals = chain_resolution(fusiones).select("rbd", F.col("final_rbd").alias("_final"))
    rows = finals.count()
    joined = null_safe_join(mat, sized_broadcast(finals, rows, rules.broadcast_max_bytes),
                            ["rbd"], "left")
    return joined.withColumn(
        rules.school_column,
        strict_long(F.coalesce(F.col("_final"), F.col("rbd")),
                    "enrolment record without school reached the merger step"),
    ).drop("_final")


def roster_full_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed roster with mergers followed to the final successor."""
    i = roster_plan.roster_inputs(TableFolder(spark, folder))
    cands = with_final_school(roster_plan.eligible(i["mat"], i["codigos"]), i["fusiones"])
    best = roster_plan.best_places(roster_plan.offered(cands, i["offer"]))
    return best.select(*roster_plan.roster_columns())
