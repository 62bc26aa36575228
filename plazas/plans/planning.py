"""What the roster means for planning: seats left per commune, mergers that
the list misses, and counts that can be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazas.operators import checked_lookup, first_per_key
from plazas.operators.checks import partitions_for
from plazas.plans import roster as roster_plan
from plazas.rules import RULES, Rules
from plazas.session import materialise
from plazas.sources.tables import ORDINAL, TableFolder


def free_seats(roster: DataFrame, offer: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Seats per offered school and level (``vacantes``) that guaranteed
    places leave free; never below 0."""
    seats = offer.groupBy("rbd", "cod_nivel").agg(F.sum("total_cupos").alias("_seats"))
    taken = roster.groupBy(F.col(rules.school_column).alias("rbd"), F.col(rules.level_column).alias("cod_nivel")).agg(
        F.count(F.lit(1)).alias("_taken"))
    return seats.join(taken, ["rbd", "cod_nivel"], "left").select(
        "rbd", "cod_nivel", F.greatest(F.col("_seats") - F.coalesce("_taken", F.lit(0)), F.lit(0)).alias("vacantes"))


def seekers(mat: DataFrame, codigos: DataFrame, roster: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Students who continue but have no guaranteed place, each with the
    latest eligible record (then the highest school, then the one stored first)."""
    records = roster_plan.eligible(mat, codigos, rules).where("sal_run IS NOT NULL").join(
        roster.select("sal_run"), "sal_run", "left_anti")
    return first_per_key(records, ["sal_run"], [
        F.col("fecha_incorporacion").desc_nulls_last(), F.col("rbd").desc(), F.col(ORDINAL).asc()])


def commune_seat_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per commune and level, whether the seats left after guaranteed places
    suffice for the students who continue without one. The roster serves both
    sides, so it is written once."""
    t = TableFolder(spark, folder)
    inputs = roster_plan.roster_inputs(t, extra=("cod_com_rbd",))
    roster = materialise(roster_plan.build_roster(**inputs))
    schools = t["coles"].select("rbd", "cod_com")
    free = checked_lookup(free_seats(roster, inputs["offer"]), schools, ["rbd"], "coles").select(
        "cod_com", "cod_nivel", "vacantes", F.lit(0).alias("postulantes"))
    level = F.col(RULES.level_column).alias("cod_nivel")
    wanted = seekers(inputs["mat"], inputs["codigos"], roster).select("cod_com_rbd", level).join(
        inputs["offer"].select("cod_nivel").distinct(), "cod_nivel", "left_semi").select(
        F.col("cod_com_rbd").alias("cod_com"), "cod_nivel", F.lit(0).alias("vacantes"), F.lit(1).alias("postulantes"))
    return free.unionByName(wanted).groupBy("cod_com", "cod_nivel").agg(
        F.sum("vacantes").alias("vacantes"), F.sum("postulantes").alias("postulantes")).where(
        "vacantes > 0 OR postulantes > 0").withColumn("saldo", F.col("vacantes") - F.col("postulantes"))


def merger_list_review(spark: SparkSession, folder: str) -> DataFrame:
    """The merger list against where each school's students are found a year
    later: mergers confirmed, not seen, and seen (more than half of the students
    at one other school) but not listed."""
    t = TableFolder(spark, folder)
    return school_moves(roster_plan.active_regular(t["matricula"]), t["matricula_2019"], t["fusiones"],
                        partitions_for(t["matricula"], t["matricula_2019"]))


def school_moves(active: DataFrame, following: DataFrame, fusiones: DataFrame, partitions: int = 1) -> DataFrame:
    """The review of ``merger_list_review`` from active regular records, those
    of the ``following`` year and the merger list.

    Both years meet once, dealt by student over ``partitions``. Neither is ever broadcast: their
    ids take few bytes in a file, but many in memory."""
    # Besides a row per school, each student has one without a school, which counts the students.
    later = following.where("sal_run IS NOT NULL").select("sal_run", "rbd").repartition(partitions, "sal_run").select(
        "sal_run", F.explode(F.array("rbd", F.lit(None))).alias("rbd_destino")).distinct()
    students = active.where("sal_run IS NOT NULL").select("sal_run", "rbd").repartition(partitions, "sal_run").distinct()
    moves = students.join(later.hint("merge"), "sal_run").groupBy("rbd", "rbd_destino").agg(
        F.count(F.lit(1)).alias("trasladados"))
    listed = fusiones.where("rbd <> rbd_principal").select(
        "rbd", F.col("rbd_principal").alias("rbd_destino"), F.lit(True).alias("_listed")).distinct()
    of_school = lambda which: F.coalesce(F.max(F.when(which, F.col("trasladados"))).over(Window.partitionBy("rbd")), F.lit(0))
    pairs = moves.join(listed, ["rbd", "rbd_destino"], "full").withColumns({
        "estudiantes": of_school(F.col("rbd_destino").isNull()),
        "quedan": of_school(F.col("rbd_destino") == F.col("rbd"))}).where("rbd <> rbd_destino").fillna(0, ["trasladados"])
    seen = F.col("trasladados") * 2 > F.col("estudiantes")
    state = (F.when(F.col("_listed") & seen, "confirmada").when(F.col("_listed"), "no_observada")
             .when(seen, "no_listada"))
    return pairs.withColumn("estado", state).where("estado IS NOT NULL").select(
        "rbd", "rbd_destino", "estudiantes", "trasladados", "quedan", "estado")


# From the finest to the coarsest: the columns whose values published students share.
DETAIL = (("cod_com_rbd", "cod_nivel_2019", "gen_alu"), ("cod_region", "cod_nivel_2019", "gen_alu"),
          ("cod_region", "cod_nivel_2019"), ("cod_nivel_2019",))


def published_counts(roster: DataFrame, steps: tuple[tuple[str, ...], ...] = DETAIL, least: int = 10) -> DataFrame:
    """Counts in which every row stands for ``least`` students or more. Each
    step publishes the combinations that enough students left over from earlier
    steps share; who remains after the last appears nowhere. Students are counted
    per combination first, so the steps work on a small table."""
    columns = list(dict.fromkeys(c for keys in steps for c in keys))
    counts = roster.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("paso", F.lit(None).cast("int"))
    for step, keys in enumerate(steps, 1):
        left = F.sum(F.when(F.col("paso").isNull(), F.col("_n"))).over(Window.partitionBy(*keys))
        counts = counts.withColumn("paso", F.coalesce("paso", F.when(left >= least, step)))
    shown = [F.when(F.col("paso").isin([i for i, keys in enumerate(steps, 1) if c in keys]), F.col(c)).alias(c)
             for c in columns]
    return counts.where("paso IS NOT NULL").select("paso", *shown, "_n").groupBy("paso", *columns).agg(
        F.sum("_n").alias("estudiantes"))


def shareable_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of guaranteed students in which at least ten share every row."""
    extra = ("cod_com_rbd", "cod_region", "gen_alu")
    roster = roster_plan.build_roster(**roster_plan.roster_inputs(TableFolder(spark, folder), extra=extra), extra=extra)
    return published_counts(roster).select("paso", "cod_com_rbd", "cod_region", "cod_nivel_2019", "gen_alu", "estudiantes")
