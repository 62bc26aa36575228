"""What becomes of students and their guaranteed places: who takes them up,
who is promoted, who changes school, and whom the offered courses admit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazas.functions import parse_date
from plazas.operators import checked_lookup, null_safe_join
from plazas.operators.checks import partitions_for
from plazas.plans import roster as roster_plan
from plazas.rules import RULES, Rules
from plazas.sources.tables import TableFolder

# The classes of a guaranteed place, by what the student's best record of the
# next year says; the first that applies counts.
UPTAKE = ("tomados", "otro_nivel", "otro_colegio", "sin_matricula")


def with_later_level(later: DataFrame, codigos: DataFrame, rules: Rules = RULES) -> DataFrame:
    """School and level of each record with a student; the level is NULL for a
    grade that has none."""
    return checked_lookup(later.where("sal_run IS NOT NULL").select("sal_run", "rbd", "cod_ens", "cod_gra"),
                          roster_plan.level_lookup(codigos), ["cod_ens", "cod_gra"], "codigos_nivel", how="left",
                          max_bytes=rules.broadcast_max_bytes).select("sal_run", "rbd", "cod_nivel")


def place_uptake(roster: DataFrame, later: DataFrame, codigos: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Guaranteed places per school and level, each in one class of ``UPTAKE``.

    ``later`` are the next year's enrolment records. They are reduced to the
    schools and levels of each student before they meet the roster, so repeated
    records cost nothing. A grade without a level counts for the school alone. A
    place without a student id cannot be followed up and is left out."""
    seen = with_later_level(later, codigos, rules).distinct()
    places = roster.where("sal_run IS NOT NULL")
    same_school = F.col("rbd") == F.col(rules.school_column)
    found = (F.when(same_school & (F.col("cod_nivel") == F.col(rules.level_column)), 0)
             .when(same_school, 1).when(F.col("rbd").isNotNull(), 2).otherwise(3))
    key = [rules.school_column, rules.level_column]
    best = places.join(seen, "sal_run", "left").groupBy("sal_run", *key).agg(F.min(found).alias("_class"))
    return best.groupBy(*key).agg(F.count(F.lit(1)).alias("garantizados"),
                                  *[F.count_if(F.col("_class") == i).alias(name) for i, name in enumerate(UPTAKE)])


def guaranteed_place_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """How many guaranteed places were taken the following year, per school
    and level."""
    t = TableFolder(spark, folder)
    return place_uptake(roster_plan.guaranteed_roster(spark, folder), t["matricula_2019"], t["codigos_nivel"])


def places_without_course(roster: DataFrame, offer: DataFrame, catalogue: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Places of the ``roster`` (with ``gen_alu``) none of whose courses admits
    the student's gender, with the number of these courses.

    A course of intake 1 or 2 admits that gender only; any other one, or one that
    the catalogue lacks, admits everybody. Students of another gender code are
    left out. Courses are combined per school and level first, so each place
    meets one row."""
    courses = checked_lookup(offer.select("rbd", "cod_nivel", "cod_curso"), catalogue.select("cod_curso", "cod_genero"),
                             ["cod_curso"], "admi_curso", how="left", max_bytes=rules.broadcast_max_bytes)
    single = F.col("cod_genero").isin(1, 2)
    admitted = courses.groupBy("rbd", "cod_nivel").agg(
        F.count(F.lit(1)).alias("n_cursos"), F.max(F.coalesce(~single, F.lit(True))).alias("_all"),
        *[F.max(F.coalesce(F.col("cod_genero") == g, F.lit(False))).alias(f"_{g}") for g in (1, 2)])
    closed = ~F.col("_all") & F.when(F.col("gen_alu") == 1, ~F.col("_1")).when(F.col("gen_alu") == 2, ~F.col("_2"))
    return null_safe_join(roster, admitted, [(rules.school_column, "rbd"), (rules.level_column, "cod_nivel")]).where(
        closed).select("sal_run", rules.school_column, rules.level_column, "gen_alu", "n_cursos")


def gender_intake_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students whose school offers their next level only in
    courses that don't admit their gender."""
    t = TableFolder(spark, folder)
    roster = roster_plan.build_roster(**roster_plan.roster_inputs(t, extra=("gen_alu",)), extra=("gen_alu",))
    return places_without_course(roster, t["oferta_test"], t["admi_curso"])


PROGRESS = ("promovidos", "repitentes", "otro_nivel", "ausentes")


def level_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Per level, how many eligible students moved up, repeated or left by the
    next year: the share that moved up tells how well the promotion rule holds.
    Both years are dealt by student once, which serves every step up to the
    counts; neither is broadcast."""
    t = TableFolder(spark, folder)
    partitions = partitions_for(t["matricula"], t["matricula_2019"])
    students = roster_plan.eligible(t["matricula"], t["codigos_nivel"]).where("sal_run IS NOT NULL").select(
        "sal_run", "cod_nivel").repartition(partitions, "sal_run").distinct()
    later = with_later_level(t["matricula_2019"], t["codigos_nivel"]).select(
        "sal_run", F.col("cod_nivel").alias("_later"), F.lit(True).alias("_found")).repartition(partitions, "sal_run")
    found = (F.when(F.col("_later") == F.col("cod_nivel") + RULES.promotion, 0)
             .when(F.col("_later") == F.col("cod_nivel"), 1).when(F.col("_found"), 2).otherwise(3))
    best = students.join(later.hint("merge"), "sal_run", "left").groupBy("sal_run", "cod_nivel").agg(F.min(found).alias("_class"))
    return best.groupBy("cod_nivel").agg(
        F.count(F.lit(1)).alias("estudiantes"),
        *[F.count_if(F.col("_class") == i).alias(name) for i, name in enumerate(PROGRESS)]).withColumn(
        "tasa_promocion", F.col("promovidos") / F.col("estudiantes"))


def school_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Students who moved from one school to another during the year, per pair
    of schools, by the dates of their enrolment records."""
    entries = TableFolder(spark, folder)["matricula"].select(
        "sal_run", parse_date("fecha_incorporacion").alias("_date"), F.col("rbd").alias("rbd_destino")).where(
        "sal_run IS NOT NULL AND _date IS NOT NULL").distinct()
    before = F.lag("rbd_destino").over(Window.partitionBy("sal_run").orderBy("_date", "rbd_destino"))
    return entries.withColumn("rbd_origen", before).where("rbd_origen <> rbd_destino").groupBy(
        "rbd_origen", "rbd_destino").agg(
        F.count(F.lit(1)).alias("traslados"), F.count_distinct("sal_run").alias("estudiantes"),
        F.min("_date").alias("primera"), F.max("_date").alias("ultima"))
