"""Data-quality audits of the raw extracts: repeated lookup keys, value
profiles, parse results of dirty text, rows set aside for review, and per
school or per declaration summaries.

The checks here are the report form of the guards the jobs run before
joining: an empty result means the corresponding lookup is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.functions import (
    administration_label,
    is_present_text,
    parse_date,
    parse_number,
    parse_update_time,
    region_label,
    specialty_code,
)
from plazas.operators import count_duplicates, ranked_counts, repeated_keys, table_shape
from plazas.operators.joins import null_safe_join, semi_join
from plazas.operators.near_matches import nearly_equal
from plazas.plans import offer as offer_plan
from plazas.plans import roster as roster_plan
from plazas.rules import RULES
from plazas.sources.tables import INPUT_TABLES, TableFolder


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# ---------------------------------------------------------------------------
# Repeated keys.


def check_annex_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Annex ids held by two or more annex rows."""
    return repeated_keys(_t(spark, folder).table("anexo_sede"), ["id_anexo"])


def check_catalogue_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue match keys held by two or more courses after cleaning."""
    return repeated_keys(offer_plan.catalogue_keys(_t(spark, folder).table("admi_curso")),
                         list(offer_plan.CATALOGUE_KEY))


def check_school_keys(spark: SparkSession, folder: str) -> DataFrame:
    """School ids repeated in the participating-school list."""
    return repeated_keys(_t(spark, folder).table("coles"), ["rbd"])


def check_level_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Grade codes repeated in the grade-to-level table."""
    return repeated_keys(_t(spark, folder).table("codigos_nivel"), ["cod_ens", "cod_gra"])


def check_offer_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Course keys repeated in the supplied offer file."""
    return repeated_keys(_t(spark, folder).table("oferta_test"), list(offer_plan.OFFER_KEY))


DUPLICATE_KEYS = (
    ("matricula", "sal_run"),
    ("matricula", "*"),
    ("ficha_cupo", "*"),
    ("log_cupo", "*"),
    ("fusiones", "rbd"),
    ("oferta_test", "rbd,cod_nivel"),
)


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first for each key of the main inputs."""
    t = _t(spark, folder)
    parts = []
    for name, key in DUPLICATE_KEYS:
        keys = None if key == "*" else key.split(",")
        parts.append(count_duplicates(t.table(name), keys).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_columns"), "duplicates"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each input table."""
    t = _t(spark, folder)
    return table_shape(spark, {name: t.table(name, declared=False) for name in INPUT_TABLES})


# ---------------------------------------------------------------------------
# Value profiles and parse audits.


def enrolment_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment rows per education type, largest first."""
    mat = _t(spark, folder).table("matricula")
    counts = (mat.where(F.col("cod_ens").isNotNull())
              .groupBy("cod_ens").agg(F.count(F.lit(1)).alias("n")))
    return ranked_counts(counts, "n", ["cod_ens"])


def parse_update_times(spark: SparkSession, folder: str) -> DataFrame:
    """Declaration log rows with their update time parsed."""
    log = _t(spark, folder).table("log_cupo")
    return log.select("rbd", "id_log_cupo", "cargado_vitrina", "fecha_ultima_actualizacion",
                      parse_update_time("fecha_ultima_actualizacion").alias("actualizado"))


def seat_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw seat text with the number it parses to and the
    seats it would be written as."""
    ficha = _t(spark, folder).table("ficha_cupo")
    counts = ficha.groupBy("total_cupos").agg(F.count(F.lit(1)).alias("n_lines"))
    cupos = parse_number("total_cupos")
    return counts.select("total_cupos", cupos.alias("cupos"),
                         F.when(cupos > 0, cupos.cast("long")).alias("seats_out"), "n_lines")


def specialty_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw specialty text with its cleaned code."""
    ficha = _t(spark, folder).table("ficha_cupo")
    counts = ficha.groupBy("cod_esp").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.select("cod_esp", specialty_code("cod_esp").alias("esp"), "n_lines")


def region_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Region codes of the enrolment records with their names."""
    mat = _t(spark, folder).table("matricula")
    counts = mat.groupBy("cod_region").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("cod_region", region_label("cod_region").alias("region"), "n")


def administration_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Administration codes of the enrolment records with their labels."""
    mat = _t(spark, folder).table("matricula")
    counts = mat.groupBy("tipo_dependencia").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("tipo_dependencia",
                         administration_label("tipo_dependencia").alias("dependencia"), "n")


# ---------------------------------------------------------------------------
# Rows set aside for review.


def enrolment_date_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment date texts that are present but no date, one row per
    (record, column), from a single scan."""
    mat = _t(spark, folder).table("matricula")
    cells = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor"))
                      for c in roster_plan.ENROLMENT_DATES])
    long_form = mat.select("sal_run", "rbd", F.inline(cells))
    return long_form.where(is_present_text("valor") & parse_date("valor").isNull())


def seat_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Course lines whose seat text is present but no number."""
    ficha = _t(spark, folder).table("ficha_cupo")
    return ficha.where(is_present_text("total_cupos") & parse_number("total_cupos").isNull())


LINE_KEYS = tuple(line for line, _ in offer_plan.CATALOGUE_MATCH)


def unmatched_keys(t: TableFolder) -> DataFrame:
    """Match keys of published positive-seat lines that no catalogue course
    has, with the number of such lines."""
    lines = offer_plan.published_lines(t.table("ficha_cupo"), t.table("log_cupo"))
    lines = offer_plan.with_campus(lines, t.table("anexo_sede"))
    lines = offer_plan.with_specialty(offer_plan.positive_seats(lines))
    cat = offer_plan.catalogue_keys(t.table("admi_curso")).drop("cod_curso", "cod_nivel").distinct()
    missing = null_safe_join(lines, cat, offer_plan.CATALOGUE_MATCH, "left_anti")
    return missing.groupBy(*LINE_KEYS).agg(F.count(F.lit(1)).alias("n_lines"))


def unmatched_catalogue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Published positive-seat lines that match no catalogue course, per
    match key."""
    return unmatched_keys(_t(spark, folder))


def catalogue_repair_hints(spark: SparkSession, folder: str) -> DataFrame:
    """For each key that matches no catalogue course, which single part of it
    would give a match if corrected, and how many courses. A key that no single
    correction helps has one row without ``columna``."""
    t = _t(spark, folder)
    courses = offer_plan.catalogue_keys(t.table("admi_curso")).select(
        *[F.col(course).alias(line) for line, course in offer_plan.CATALOGUE_MATCH])
    near = nearly_equal(unmatched_keys(t), courses, LINE_KEYS, "columna", "n_cursos")
    return near.select(*LINE_KEYS, "columna", "n_cursos", "n_lines")


def unknown_grade_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    """Active regular records whose grade has no level, per code pair."""
    t = _t(spark, folder)
    active = roster_plan.active_regular(
        t.table("matricula").select("cod_ens", "cod_gra", "fecha_retiro"))
    grades = t.table("codigos_nivel").select("cod_ens", "cod_gra").distinct()
    missing = null_safe_join(active, grades, ["cod_ens", "cod_gra"], "left_anti")
    return missing.groupBy("cod_ens", "cod_gra").agg(F.count(F.lit(1)).alias("n"))


def orphan_declaration_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Course lines whose declaration id never appears in the log."""
    t = _t(spark, folder)
    lines = t.table("ficha_cupo").where(F.col("id_log_cupo").isNotNull())
    ids = t.table("log_cupo").where(F.col("id_log_cupo").isNotNull()).select("id_log_cupo")
    orphans = semi_join(lines, ids, ["id_log_cupo"], how="left_anti")
    return orphans.groupBy("rbd", "id_log_cupo").agg(F.count(F.lit(1)).alias("n_lines"))


# ---------------------------------------------------------------------------
# Summaries per school and per declaration.


def declaration_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per school: declarations made, published, the winning published id
    and course lines."""
    t = _t(spark, folder)
    pub = offer_plan.published_ids(t.table("log_cupo")).withColumn("_pub", F.lit(True))
    lines = t.table("ficha_cupo").select("rbd", "id_log_cupo")
    flagged = lines.join(pub, "id_log_cupo", "left")
    pub_id = F.when(F.col("_pub"), F.col("id_log_cupo"))
    return flagged.groupBy("rbd").agg(
        F.count_distinct("id_log_cupo").alias("declaraciones"),
        F.count_distinct(pub_id).alias("publicadas"),
        F.max(pub_id).alias("ultima_publicada"),
        F.count(F.lit(1)).alias("lineas"))


def late_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Records registered after the school year ended, per school."""
    mat = _t(spark, folder).table("matricula").select(
        "rbd", "sal_run", parse_date("fecha_incorporacion").alias("f"))
    late = mat.where(F.col("f") > F.lit(f"{RULES.cutoff.year - 1}-12-31").cast("date"))
    return late.groupBy("rbd").agg(
        F.count(F.lit(1)).alias("registros"), F.count_distinct("sal_run").alias("estudiantes"),
        F.min("f").alias("primera"), F.max("f").alias("ultima"))


def enrolment_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct students per school, with its share of all rows."""
    t = _t(spark, folder)
    mat = t.table("matricula").select("rbd", "sal_run")
    total = mat.count()
    per = mat.groupBy("rbd").agg(F.count(F.lit(1)).alias("registros"),
                                 F.count_distinct("sal_run").alias("estudiantes"))
    schools = t.table("coles").select("rbd").distinct().withColumn("participa", F.lit(True))
    joined = per.join(schools, "rbd", "left")
    return joined.select(
        "rbd", "registros", "estudiantes",
        F.coalesce(F.col("participa"), F.lit(False)).alias("participa"),
        (F.col("registros").cast("double") / F.lit(float(total) if total else None)).alias("share"))


def students_in_several_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Students with active regular records at more than one school."""
    mat = _t(spark, folder).table("matricula").select(
        "sal_run", "rbd", "fecha_incorporacion", "fecha_retiro", "cod_ens")
    active = roster_plan.active_regular(mat).where(F.col("sal_run").isNotNull())
    agg = active.groupBy("sal_run").agg(
        F.count_distinct("rbd").alias("n_colegios"), F.count(F.lit(1)).alias("n_registros"),
        F.max("fecha_incorporacion").alias("ultima_incorporacion"))
    return agg.where(F.col("n_colegios") >= 2)


def latest_published_version(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published version time of each (school, declaration); NULL
    when any version of it has no time."""
    log = _t(spark, folder).table("log_cupo")
    return latest_versions(log)


def latest_versions(log: DataFrame) -> DataFrame:
    """Per published (rbd, id_log_cupo): the latest parsed version time, or
    NULL when one of its versions has no time. Shared by the batch query and
    the streaming tracker."""
    pub = log.where(F.col("cargado_vitrina") == RULES.published_flag).select(
        "rbd", "id_log_cupo", parse_update_time("fecha_ultima_actualizacion").alias("t"))
    agg = pub.groupBy("rbd", "id_log_cupo").agg(
        F.max("t").alias("_latest"), F.max(F.col("t").isNull().cast("int")).alias("_untimed"))
    return agg.select("rbd", "id_log_cupo",
                      F.when(F.col("_untimed") == 0, F.col("_latest"))
                      .alias("fecha_ultima_actualizacion"))



def published_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Declaration log rows of published versions (repeats kept)."""
    log = _t(spark, folder).table("log_cupo")
    return log.where(F.col("cargado_vitrina") == RULES.published_flag)


LOOKUP_KEYS = (
    ("anexo_sede", ("id_anexo",)),
    ("admi_curso", offer_plan.CATALOGUE_KEY),
    ("coles", ("rbd",)),
    ("codigos_nivel", ("cod_ens", "cod_gra")),
)


def lookup_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each lookup table of the jobs: its key, its rows, and how many
    key values (NULL included, catalogue specialty cleaned) are held by two
    or more rows. A lookup is valid when that number is 0."""
    t = _t(spark, folder)
    parts = []
    for name, keys in LOOKUP_KEYS:
        df = t.table(name)
        if name == "admi_curso":
            df = offer_plan.catalogue_keys(df)
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(
            F.sum("n").cast("long").alias("n_rows"),
            F.count(F.when(F.col("n") > 1, 1)).cast("long").alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                 "n_rows", "repeated_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
