"""Reports on the roster and the offer: how many records survive each rule,
how guaranteed places divide by region, administration type, level and
school, and where supplied and built offers disagree.

Every report aggregates on Spark with partial (map-side) aggregation, so a
hot school or region is combined inside each task before any shuffle. The
only unpartitioned windows rank already aggregated tables whose size is
bounded by a code list (regions, education types).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.functions import administration_label, format_count, latest_birth_for_age, region_label
from plazas.operators import (
    checked_lookup,
    first_per_key,
    null_safe_join,
    ranked_counts,
    sized_broadcast,
)
from plazas.plans import offer as offer_plan
from plazas.plans import roster as roster_plan
from plazas.rules import RULES
from plazas.sources.tables import ORDINAL, TableFolder

ATTRIBUTES = ("cod_region", "tipo_dependencia")

# Stage labels of the attrition funnel, as the published report names them.
FUNNEL_LABELS = (
    "1. Matrícula Bruta 2018",
    "2. Estudiantes Activos (Regulares)",
    "3. Con Nivel, Edad y Oferta Validada",
    "4. Continuidad Asegurada Final",
)

SCHOOL = RULES.school_column
LEVEL = RULES.level_column


def _roster_with(tables: TableFolder, extra: tuple[str, ...]) -> DataFrame:
    return roster_plan.build_roster(**roster_plan.roster_inputs(tables, extra=extra), extra=extra)


def _candidates(tables: TableFolder, offer: DataFrame | None = None) -> DataFrame:
    i = roster_plan.roster_inputs(tables, offer=offer)
    return roster_plan.candidate_places(i["mat"], i["codigos"], i["fusiones"], i["offer"])


def _built_offer(tables: TableFolder) -> DataFrame:
    return offer_plan.build_offer(**offer_plan.offer_inputs(tables))


def student_groups(col: str = "sal_run") -> F.Column:
    """Number of student groups among rows: distinct ids, plus one when
    some row has a NULL id (all NULL ids form one student)."""
    return (F.count_distinct(F.col(col))
            + F.coalesce(F.max(F.col(col).isNull().cast("int")), F.lit(0))).cast("long")


def funnel(mat: DataFrame, codigos: DataFrame, fusiones: DataFrame, offer: DataFrame) -> DataFrame:
    """Rows surviving each rule of the roster job, as four stage counts.

    Stages 1 and 2 come from one conditional aggregate over the enrolment
    scan. Stage 3 counts candidate places (one per record and merger row);
    stage 4 counts the students among them, which equals the roster's rows
    without running the survivor step.
    """
    parsed = roster_plan.with_parsed_dates(mat.select("fecha_retiro", "cod_ens"))
    first = parsed.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count(F.when(roster_plan.is_active_regular(), 1)).alias("s2"))
    cands = roster_plan.candidate_places(mat, codigos, fusiones, offer)
    last = cands.agg(F.count(F.lit(1)).alias("s3"), student_groups().alias("s4"))

    def stages(agg: DataFrame, numbers: tuple[int, int]) -> DataFrame:
        # Each one-row aggregate is computed once and unpivoted into rows.
        return agg.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("stage"), F.col(f"s{i}").cast("long").alias("registros"))
            for i in numbers])))

    out = stages(first, (1, 2)).unionByName(stages(last, (3, 4)))
    labels = F.create_map(*[x for i, lab in enumerate(FUNNEL_LABELS, 1)
                            for x in (F.lit(i), F.lit(lab))])
    return out.select(F.col("stage").cast("int"), F.element_at(labels, F.col("stage")).alias("filtro"),
                      F.col("registros").cast("long"))


def by_region(roster_attrs: DataFrame) -> DataFrame:
    """Guaranteed students per non-NULL region code of the winning record,
    largest first, with names and formatted counts. Counts come first and
    labels after, so each unknown code keeps its own row."""
    counts = (roster_attrs.where(F.col("cod_region").isNotNull())
              .groupBy("cod_region").agg(F.count(F.lit(1)).alias("estudiantes")))
    ranked = ranked_counts(counts, "estudiantes", ["cod_region"])
    return ranked.select("cod_region", region_label("cod_region").alias("region"),
                         "estudiantes", format_count("estudiantes").alias("estudiantes_label"),
                         "rank")


def by_administration(roster_attrs: DataFrame) -> DataFrame:
    """Guaranteed students per administration label. Labels come first, so
    codes 1 and 2 merge and unknown codes drop out."""
    labelled = roster_attrs.select(administration_label("tipo_dependencia").alias("dependencia"))
    counts = (labelled.where(F.col("dependencia").isNotNull())
              .groupBy("dependencia").agg(F.count(F.lit(1)).alias("total")))
    return counts.select("dependencia", "total", format_count("total").alias("total_label"))


# ---------------------------------------------------------------------------
# Queries over a folder of input tables.


def attrition_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment rows surviving each rule of the roster job."""
    i = roster_plan.roster_inputs(TableFolder(spark, folder))
    return funnel(**i)


def roster_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students per region, largest first."""
    return by_region(_roster_with(TableFolder(spark, folder), ATTRIBUTES))


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The five regions with most guaranteed students."""
    return roster_by_region(spark, folder).where(F.col("rank") <= 5)


def roster_by_administration(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students per administration type."""
    return by_administration(_roster_with(TableFolder(spark, folder), ATTRIBUTES))


def roster_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students per next-year level and target school."""
    r = roster_plan.guaranteed_roster(spark, folder)
    return r.groupBy(SCHOOL, LEVEL).agg(F.count(F.lit(1)).alias("estudiantes"))


def roster_region_by_administration(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students per region code and administration label."""
    r = _roster_with(TableFolder(spark, folder), ATTRIBUTES)
    return (r.select("cod_region", administration_label("tipo_dependencia").alias("dependencia"))
            .groupBy("cod_region", "dependencia").agg(F.count(F.lit(1)).alias("estudiantes")))


def merger_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students whose place moved from a merged school to its
    successor, per (origin, target) pair."""
    r = _roster_with(TableFolder(spark, folder), ("rbd",))
    return (r.where(~F.col("rbd").eqNullSafe(F.col(SCHOOL)))
            .groupBy("rbd", SCHOOL).agg(F.count(F.lit(1)).alias("estudiantes")))


def conflicting_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Students with several candidate places, and the school the roster
    chooses for them. The choice is the same survivor rule as the roster,
    evaluated as an aggregate in the same shuffle as the counts."""
    c = _candidates(TableFolder(spark, folder))
    # min_by over a struct follows the roster order: dated first, latest
    # date, highest target school, first stored.
    order = F.struct(F.col("fecha_incorporacion").isNull(),
                     -F.unix_date("fecha_incorporacion"), -F.col(SCHOOL), F.col(ORDINAL))
    agg = c.groupBy("sal_run").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_distinct(SCHOOL).alias("n_schools"),
        F.count_distinct(LEVEL).alias("n_levels"),
        F.min_by(SCHOOL, order).alias("chosen_rbd_2019"))
    return agg.where(F.col("n_candidates") >= 2)


def seat_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students (against the built offer) next to offered seats,
    per school and level."""
    tables = TableFolder(spark, folder)
    offer = roster_plan.materialised_offer(tables)
    seats = offer.groupBy("rbd", "cod_nivel").agg(F.sum("total_cupos").alias("cupos"))
    roster = roster_plan.build_roster(**roster_plan.roster_inputs(tables, offer=offer))
    students = roster.groupBy(F.col(SCHOOL).alias("rbd"), F.col(LEVEL).alias("cod_nivel")).agg(
        F.count(F.lit(1)).alias("estudiantes"))
    joined = seats.join(students, ["rbd", "cod_nivel"], "full_outer")
    cupos = F.coalesce(F.col("cupos"), F.lit(0)).cast("long")
    est = F.coalesce(F.col("estudiantes"), F.lit(0)).cast("long")
    return joined.select("rbd", "cod_nivel", cupos.alias("cupos"), est.alias("estudiantes"),
                         (est - cupos).alias("exceso"))


def offer_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Offered courses and seats per region of the offering school."""
    tables = TableFolder(spark, folder)
    offer = _built_offer(tables)
    schools = tables.table("coles").select("rbd", "cod_region")
    joined = null_safe_join(offer, schools, ["rbd"], "inner")
    return joined.groupBy("cod_region").agg(
        F.count_distinct("rbd").alias("colegios"),
        F.count(F.lit(1)).alias("cursos"),
        F.sum("total_cupos").cast("long").alias("cupos"))


def school_continuity_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each school's active regular students that keep a place.

    A student keeps a place when any of their records is a candidate place,
    so no roster is built: each record is flagged (active at its school,
    candidate anywhere), one aggregation per student id gathers the flag and
    the few schools where the student is active, and a second one counts per
    school. Schools whose only active records lack a student id keep a row
    with no students."""
    tables = TableFolder(spark, folder)
    rules = RULES
    i = roster_plan.roster_inputs(tables)
    sizes = roster_plan.roster_lookup_sizes(i["codigos"], i["fusiones"], i["offer"])
    mat = roster_plan.with_parsed_dates(i["mat"].select(
        "sal_run", "rbd", "fecha_retiro", "cod_ens", "cod_gra", "sal_fec_nac"))
    levels = roster_plan.level_lookup(i["codigos"]).withColumnRenamed("cod_nivel", "_lvl")
    withlvl = checked_lookup(mat, levels, ["cod_ens", "cod_gra"], "codigos_nivel", how="left",
                             rows=sizes["codigos_nivel"])
    active = roster_plan.is_active_regular(rules)
    latest = latest_birth_for_age(rules.cutoff, rules.min_age)
    eligible = active & (F.col("sal_fec_nac") <= F.lit(latest)) & (F.col("_lvl") >= rules.min_level)
    staged = withlvl.select("sal_run", "rbd", F.coalesce(active, F.lit(False)).alias("_active"),
                            F.coalesce(eligible, F.lit(False)).alias("_eligible"),
                            (F.col("_lvl") + rules.promotion).alias(LEVEL))
    moved = null_safe_join(staged, sized_broadcast(roster_plan.merger_lookup(i["fusiones"]),
                                                   sizes["fusiones"]), ["rbd"], "left")
    moved = moved.withColumn(SCHOOL, F.coalesce(F.col("_successor"), F.col("rbd")))
    pairs = roster_plan.offer_pairs_of(i["offer"]).withColumn("_offered", F.lit(True))
    flagged = moved.join(sized_broadcast(pairs, sizes["offer_pairs"]), [SCHOOL, LEVEL], "left")
    candidate = F.col("_eligible") & F.col("_offered").isNotNull()
    students = (flagged.where(F.col("sal_run").isNotNull()).groupBy("sal_run").agg(
        F.max(candidate).alias("_placed"),
        F.collect_set(F.when(F.col("_active"), F.col("rbd"))).alias("_schools")))
    per_school = students.select(F.explode("_schools").alias("rbd"), "_placed").groupBy("rbd").agg(
        F.count(F.lit(1)).alias("estudiantes"),
        F.count(F.when(F.col("_placed"), 1)).alias("con_cupo"))
    schools = staged.where(F.col("_active")).select("rbd").distinct()
    out = schools.join(per_school, "rbd", "left").select(
        "rbd", F.coalesce(F.col("estudiantes"), F.lit(0)).cast("long").alias("estudiantes"),
        F.coalesce(F.col("con_cupo"), F.lit(0)).cast("long").alias("con_cupo"))
    return out.withColumn(
        "tasa", F.when(F.col("estudiantes") > 0,
                       F.col("con_cupo").cast("double") / F.col("estudiantes")))


EXCLUSION_REASONS = ("inactivo_o_no_regular", "edad", "nivel", "sin_oferta")


def exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """For each student without a guaranteed place, the furthest rule any
    of their records passed.

    One pass over the enrolment table: each record gets the number of rules
    it passes in order (the fourth only through a merger target whose level
    is offered), and one aggregation per student keeps the best record."""
    tables = TableFolder(spark, folder)
    rules = RULES
    mat = roster_plan.with_parsed_dates(tables.table("matricula").select(
        "sal_run", "rbd", "fecha_retiro", "cod_ens", "cod_gra", "sal_fec_nac"))
    mat = roster_plan.with_age(mat)
    levels = roster_plan.level_lookup(tables.table("codigos_nivel")).withColumnRenamed(
        "cod_nivel", "_lvl")
    withlvl = checked_lookup(mat, levels, ["cod_ens", "cod_gra"], "codigos_nivel", how="left")
    s1 = roster_plan.is_active_regular(rules)
    s2 = s1 & (F.col(rules.age_column) >= rules.min_age)
    s3 = s2 & (F.col("_lvl") >= rules.min_level)
    staged = withlvl.select(
        "sal_run", "rbd", (F.col("_lvl") + rules.promotion).alias(LEVEL),
        sum(F.coalesce(s, F.lit(False)).cast("int") for s in (s1, s2, s3)).alias("_stage"))
    # Merger rows fan a record out (one row per successor, own school when
    # NULL); the maximum per student makes the repeats harmless.
    moved = null_safe_join(staged, roster_plan.merger_lookup(tables.table("fusiones")), ["rbd"],
                           "left").withColumn(SCHOOL, F.coalesce(F.col("_successor"), F.col("rbd")))
    pairs = roster_plan.offer_pairs_of(tables.table("oferta_test")).withColumn("_offered", F.lit(1))
    offered = moved.join(pairs, [SCHOOL, LEVEL], "left")
    stage = F.col("_stage") + F.when((F.col("_stage") == 3) & F.col("_offered").isNotNull(), 1).otherwise(0)
    best = (offered.where(F.col("sal_run").isNotNull())
            .groupBy("sal_run").agg(F.max(stage).alias("_stage")))
    reasons = F.create_map(*[x for i, r in enumerate(EXCLUSION_REASONS)
                             for x in (F.lit(i), F.lit(r))])
    return best.where(F.col("_stage") < 4).select(
        "sal_run", F.element_at(reasons, F.col("_stage")).alias("motivo"))


def roster_supplied_vs_built(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose guaranteed place differs between the supplied offer
    file and the job's own offer.

    Both rosters come from one pass over the enrolment table: each eligible,
    merger-mapped record is flagged for the supplied and the built offer,
    fanned out once per offer that has its place, reduced to one survivor
    per (offer, student), and one aggregation per student (NULL ids as one
    student) sets the two results side by side."""
    tables = TableFolder(spark, folder)
    inputs = roster_plan.roster_inputs(tables)
    built = roster_plan.materialised_offer(tables)
    sizes = roster_plan.roster_lookup_sizes(inputs["codigos"], inputs["fusiones"], inputs["offer"])
    moved = roster_plan.with_target_school(
        roster_plan.eligible(inputs["mat"], inputs["codigos"], rows=sizes["codigos_nivel"]),
        inputs["fusiones"], rows=sizes["fusiones"])
    keys = [SCHOOL, LEVEL]
    supplied_pairs = roster_plan.offer_pairs_of(inputs["offer"]).withColumn("_supplied", F.lit(True))
    built_pairs = roster_plan.offer_pairs_of(built).withColumn("_built", F.lit(True))
    flagged = (moved.join(sized_broadcast(supplied_pairs, sizes["offer_pairs"]), keys, "left")
               .join(sized_broadcast(built_pairs, roster_plan.offer_pairs_of(built).count()), keys,
                     "left"))
    sides = flagged.withColumn("_side", F.explode(F.array(
        F.when(F.col("_supplied"), F.lit("supplied")), F.when(F.col("_built"), F.lit("built"))
    ))).where(F.col("_side").isNotNull())
    best = first_per_key(sides, ["_side", "sal_run"], roster_plan.roster_order())

    def side(name: str, col: str):
        return F.max(F.when(F.col("_side") == name, F.col(col)))

    both = best.groupBy("sal_run").agg(
        side("supplied", SCHOOL).alias("rbd_2019_supplied"),
        side("supplied", LEVEL).alias("cod_nivel_2019_supplied"),
        side("built", SCHOOL).alias("rbd_2019_built"),
        side("built", LEVEL).alias("cod_nivel_2019_built"))
    in_s = F.col("rbd_2019_supplied").isNotNull()
    in_b = F.col("rbd_2019_built").isNotNull()
    status = (F.when(in_s & ~in_b, "only_supplied").when(in_b & ~in_s, "only_built")
              .when(~F.col("rbd_2019_supplied").eqNullSafe(F.col("rbd_2019_built"))
                    | ~F.col("cod_nivel_2019_supplied").eqNullSafe(F.col("cod_nivel_2019_built")),
                    "changed"))
    return both.select("sal_run", "rbd_2019_supplied", "cod_nivel_2019_supplied",
                       "rbd_2019_built", "cod_nivel_2019_built",
                       status.alias("status")).where(F.col("status").isNotNull())


def roster_by_commune(spark: SparkSession, folder: str) -> DataFrame:
    """Guaranteed students per commune of their winning enrolment record
    (NULL kept as a value), for planning places below the region level."""
    r = _roster_with(TableFolder(spark, folder), ("cod_region", "cod_com_rbd"))
    return r.groupBy("cod_region", "cod_com_rbd").agg(F.count(F.lit(1)).alias("estudiantes"))


def offer_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Offered courses, schools and seats per level of the built offer."""
    offer = _built_offer(TableFolder(spark, folder))
    return offer.groupBy("cod_nivel").agg(
        F.count_distinct("rbd").alias("colegios"),
        F.count(F.lit(1)).alias("cursos"),
        F.sum("total_cupos").cast("long").alias("cupos"))


def unplaced_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin school, its eligible continuing students (active, regular,
    old enough, known level) and how many of them find no offered place at
    their next level through that school (its own offer or its successor's).
    Shows where next year's offer falls short of continuing students."""
    tables = TableFolder(spark, folder)
    i = roster_plan.roster_inputs(tables)
    sizes = roster_plan.roster_lookup_sizes(i["codigos"], i["fusiones"], i["offer"])
    eligible = roster_plan.eligible(i["mat"], i["codigos"], rows=sizes["codigos_nivel"])
    moved = roster_plan.with_target_school(eligible.where(F.col("sal_run").isNotNull()),
                                           i["fusiones"], rows=sizes["fusiones"])
    pairs = roster_plan.offer_pairs_of(i["offer"]).withColumn("_offered", F.lit(1))
    flagged = moved.join(sized_broadcast(pairs, sizes["offer_pairs"]), [SCHOOL, LEVEL], "left")
    per_student = flagged.groupBy("rbd", "sal_run").agg(
        F.max(F.coalesce(F.col("_offered"), F.lit(0))).alias("_placed"))
    return per_student.groupBy("rbd").agg(
        F.count(F.lit(1)).alias("estudiantes"),
        F.count(F.when(F.col("_placed") == 0, 1)).alias("sin_oferta"),
    ).withColumn("tasa_sin_oferta", F.col("sin_oferta").cast("double") / F.col("estudiantes"))
