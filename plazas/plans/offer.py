"""Course offer: which catalogue courses each school offers next year, with
how many seats.

Seat declarations arrive as versioned logs (``log_cupo``) with course lines
(``ficha_cupo``). The offer keeps lines of published declarations, finds the
campus of each line, keeps positive seat counts, matches the line to the
official course catalogue on six keys, keeps schools taking part in the
admission process, and lets the highest declaration id win per course.

Data movement: the four lookup tables are checked and, when their counted
size allows, broadcast; the course lines are then shuffled exactly once, on
the course key, for the survivor step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plazas.functions import catalogue_specialty, parse_number, specialty_code, strict_long
from plazas.operators import checked_lookup, first_per_key, null_safe_join, require_unique
from plazas.operators.checks import lookup_sizes
from plazas.operators.joins import semi_join, sized_broadcast
from plazas.rules import RULES, Rules
from plazas.sources.tables import ORDINAL, TableFolder, require_ordinal

OFFER_KEY = ("rbd", "cod_nivel", "cod_curso")
OFFER_COLUMNS = ("rbd", "cod_nivel", "cod_curso", "total_cupos")

# Keys a course line shares with the catalogue, as (line column, catalogue column).
CATALOGUE_MATCH = (
    ("cod_ens", "cod_ens"),
    ("cod_gra", "cod_gra"),
    ("esp", "cod_esp"),
    ("cod_sede", "cod_sede"),
    ("tipo_alumnado", "cod_genero"),
    ("tipo_jornada", "cod_jor"),
)
CATALOGUE_KEY = tuple(c for _, c in CATALOGUE_MATCH)


def published_ids(log: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Distinct declaration ids published at least once. A version published
    and later unpublished still counts; NULL ids never do."""
    return (log.where((F.col("cargado_vitrina") == rules.published_flag)
                      & F.col("id_log_cupo").isNotNull())
            .select("id_log_cupo").distinct())


def published_lines(ficha: DataFrame, log: DataFrame, rules: Rules = RULES,
                    rows: int | None = None) -> DataFrame:
    """Course lines whose declaration id is published, matched on the id
    alone. Repeated lines are kept. With ``rows`` (the counted published
    ids) the ids are broadcast when within bound."""
    ids = published_ids(log, rules)
    if rows is None:
        return semi_join(ficha, ids, ["id_log_cupo"])
    return ficha.join(sized_broadcast(ids, rows, rules.broadcast_max_bytes), "id_log_cupo", "left_semi")


def annex_lookup(anexo: DataFrame) -> DataFrame:
    return anexo.select(F.col("id_anexo").alias("id_sede_anexo"), "n_correlativo")


def with_campus(lines: DataFrame, anexo: DataFrame, rules: Rules = RULES,
                rows: int | None = None) -> DataFrame:
    """Add ``cod_sede``: the campus number of the line's annex (NULL annex
    matching a NULL annex id), or the main campus when none is found or
    its number is NULL. Fails if an annex id repeats."""
    joined = checked_lookup(lines, annex_lookup(anexo), ["id_sede_anexo"], "anexo_sede",
                            how="left", rows=rows, max_bytes=rules.broadcast_max_bytes)
    return joined.withColumn(
        "cod_sede", F.coalesce(F.col("n_correlativo"), F.lit(rules.default_campus)).cast("long")
    ).drop("n_correlativo")


def with_seats(lines: DataFrame) -> DataFrame:
    """Add ``cupos``, the declared seats as a double, NULL when no number."""
    return lines.withColumn("cupos", parse_number("total_cupos"))


def positive_seats(lines: DataFrame) -> DataFrame:
    """Lines whose seats parse to a number above zero."""
    return with_seats(lines).where(F.col("cupos") > 0)


def with_specialty(lines: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add ``esp``, the cleaned specialty code used to match the catalogue."""
    return lines.withColumn("esp", specialty_code("cod_esp", rules.specialty_sentinels))


def catalogue_keys(admi: DataFrame) -> DataFrame:
    """The catalogue with its specialty cleaned to a number (no number 0)."""
    return admi.select("cod_curso", "cod_nivel", "cod_ens", "cod_gra",
                       catalogue_specialty("cod_esp").alias("cod_esp"),
                       "cod_sede", "cod_genero", "cod_jor")


def match_catalogue(lines: DataFrame, admi: DataFrame, how: str = "inner",
                    rules: Rules = RULES, rows: int | None = None) -> DataFrame:
    """Match cleaned lines to the catalogue on the six keys (NULL equal to
    NULL), adding ``cod_curso`` and ``cod_nivel``. Fails if cleaning makes
    two catalogue courses share their keys."""
    return checked_lookup(lines, catalogue_keys(admi), CATALOGUE_MATCH, "admi_curso",
                          how=how, rows=rows, max_bytes=rules.broadcast_max_bytes)


def participating(lines: DataFrame, coles: DataFrame, rules: Rules = RULES,
                  rows: int | None = None) -> DataFrame:
    """Lines of schools taking part in the admission process. Fails if the
    school list repeats a school."""
    schools = coles.select("rbd")
    if rows is None:
        rows = require_unique(schools, ["rbd"], "coles")
    return null_safe_join(lines, sized_broadcast(schools, rows, rules.broadcast_max_bytes),
                          ["rbd"], "left_semi")


def offer_lookup_sizes(anexo: DataFrame, admi: DataFrame, coles: DataFrame | None = None,
                       log: DataFrame | None = None, rules: Rules = RULES) -> dict[str, int]:
    """Check the offer's lookup tables for repeated keys and count them,
    and the published ids of ``log``, all in one job."""
    lookups = {"anexo_sede": (annex_lookup(anexo), ["id_sede_anexo"]),
               "admi_curso": (catalogue_keys(admi), list(CATALOGUE_KEY))}
    if coles is not None:
        lookups["coles"] = (coles.select("rbd"), ["rbd"])
    counted = {"published_ids": published_ids(log, rules)} if log is not None else None
    return lookup_sizes(lookups, counted)


def matched_lines(log: DataFrame, ficha: DataFrame, anexo: DataFrame, admi: DataFrame,
                  rules: Rules = RULES, sizes: dict[str, int] | None = None) -> DataFrame:
    """Published positive-seat lines with campus and specialty cleaned,
    matched to the catalogue; unmatched lines vanish."""
    sizes = sizes or offer_lookup_sizes(anexo, admi, log=log, rules=rules)
    lines = published_lines(ficha, log, rules, rows=sizes.get("published_ids"))
    lines = with_campus(lines, anexo, rules, rows=sizes["anexo_sede"])
    lines = with_specialty(positive_seats(lines), rules)
    return match_catalogue(lines, admi, rules=rules, rows=sizes["admi_curso"])


def candidate_offer_lines(log: DataFrame, ficha: DataFrame, anexo: DataFrame, admi: DataFrame,
                          coles: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Catalogue-matched lines of participating schools: the lines the
    survivor step chooses from. ``ficha`` must carry the stored ordinal."""
    sizes = offer_lookup_sizes(anexo, admi, coles, log, rules)
    lines = matched_lines(log, ficha, anexo, admi, rules, sizes)
    return participating(lines, coles, rules, rows=sizes["coles"])


def survivor_order() -> list:
    """Highest declaration id first, equal ids to the line stored last."""
    return [F.col("id_log_cupo").desc_nulls_first(), F.col(ORDINAL).desc()]


def build_offer(log: DataFrame, ficha: DataFrame, anexo: DataFrame, admi: DataFrame,
                coles: DataFrame, rules: Rules = RULES) -> DataFrame:
    """The valid offer: one row per (rbd, cod_nivel, cod_curso) with the
    seats of its winning line truncated toward zero. ``ficha`` must carry
    the stored ordinal ``_ord``."""
    require_ordinal(ficha, "course lines (ficha_cupo)")
    lines = candidate_offer_lines(log, ficha, anexo, admi, coles, rules)
    best = first_per_key(lines, OFFER_KEY, survivor_order())
    return best.select(
        strict_long("rbd", "offer line without school").alias("rbd"),
        strict_long("cod_nivel", "offer course without level").alias("cod_nivel"),
        "cod_curso",
        F.col("cupos").cast("long").alias("total_cupos"),
    )


def offer_inputs(tables: TableFolder) -> dict[str, DataFrame]:
    return {
        "log": tables.table("log_cupo"),
        "ficha": tables.table("ficha_cupo", ordered=True),
        "anexo": tables.table("anexo_sede"),
        "admi": tables.table("admi_curso"),
        "coles": tables.table("coles"),
    }


# ---------------------------------------------------------------------------
# Queries over a folder of input tables.


def course_offer(spark: SparkSession, folder: str) -> DataFrame:
    """The valid course offer for next year."""
    return build_offer(**offer_inputs(TableFolder(spark, folder)))


def offer_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The course offer in its published order: by school, then course."""
    return course_offer(spark, folder).orderBy(
        F.col("rbd").asc_nulls_last(), F.col("cod_curso").asc_nulls_last())


def published_declaration_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct declaration ids published at least once."""
    return published_ids(TableFolder(spark, folder).table("log_cupo"))


def published_course_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Course lines of published declarations, unchanged."""
    t = TableFolder(spark, folder)
    return published_lines(t.table("ficha_cupo"), t.table("log_cupo"))


def course_lines_with_campus(spark: SparkSession, folder: str) -> DataFrame:
    """Every course line with its campus number (main campus by default)."""
    t = TableFolder(spark, folder)
    return with_campus(t.table("ficha_cupo"), t.table("anexo_sede")).select(
        "rbd", "id_log_cupo", "id_sede_anexo", "cod_sede")


def positive_seat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Course lines whose declared seats parse to a positive number."""
    lines = positive_seats(TableFolder(spark, folder).table("ficha_cupo"))
    return lines.select("rbd", "id_log_cupo", "cod_ens", "cod_gra", "total_cupos", "cupos")


def catalogue_matched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Published positive-seat lines matched to the catalogue, before the
    participation filter and deduplication."""
    i = offer_inputs(TableFolder(spark, folder))
    lines = matched_lines(i["log"], i["ficha"], i["anexo"], i["admi"])
    return lines.select("rbd", "id_log_cupo", "cod_curso", "cod_nivel", "cupos")


def superseded_course_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue-matched lines of participating schools that lose to
    another line of the same course, with the winner's declaration id.

    The winner of each course comes from a partial aggregation (one row
    per course and task before the shuffle), and every line is then joined
    to its course's winner, so a course holding a huge number of lines is
    never gathered into one task."""
    lines = candidate_offer_lines(**offer_inputs(TableFolder(spark, folder)))
    rank = F.struct(F.col("id_log_cupo"), F.col(ORDINAL))
    winners = lines.groupBy(*OFFER_KEY).agg(F.max(rank).alias("_win"))
    joined = lines.join(winners, list(OFFER_KEY))
    return joined.where(rank != F.col("_win")).select(
        *OFFER_KEY, "id_log_cupo", F.col("cupos").cast("long").alias("cupos"),
        F.col("_win.id_log_cupo").alias("winning_id_log_cupo"))


def participating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue-matched lines of schools taking part in the admission
    process: the lines the survivor step chooses from."""
    lines = candidate_offer_lines(**offer_inputs(TableFolder(spark, folder)))
    return lines.select("rbd", "id_log_cupo", "cod_curso", "cod_nivel", "cupos")


def seat_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How declared seats of each course change from one published
    declaration to the next.

    Lines of published declarations with a seat number (any value, zero
    included), campus and specialty cleaned and matched to the catalogue,
    of participating schools. Per course and declaration the line stored
    last counts; each declaration after the first is listed with the
    previous declaration's id and seats, when the seats differ."""
    i = offer_inputs(TableFolder(spark, folder))
    sizes = offer_lookup_sizes(i["anexo"], i["admi"], i["coles"], i["log"])
    lines = published_lines(i["ficha"], i["log"], rows=sizes["published_ids"])
    lines = with_campus(lines, i["anexo"], rows=sizes["anexo_sede"])
    lines = with_specialty(with_seats(lines).where(F.col("cupos").isNotNull()))
    lines = match_catalogue(lines, i["admi"], rows=sizes["admi_curso"])
    lines = participating(lines, i["coles"], rows=sizes["coles"])
    per_declaration = first_per_key(lines, (*OFFER_KEY, "id_log_cupo"), [F.col(ORDINAL).desc()])
    w = Window.partitionBy(*OFFER_KEY).orderBy("id_log_cupo")
    seq = per_declaration.select(
        *OFFER_KEY, "id_log_cupo", F.col("cupos").alias("cupos"),
        F.lag("id_log_cupo").over(w).alias("id_log_cupo_anterior"),
        F.lag("cupos").over(w).alias("cupos_anteriores"))
    return seq.where(F.col("id_log_cupo_anterior").isNotNull()
                     & (F.col("cupos") != F.col("cupos_anteriores"))).select(
        *OFFER_KEY, "id_log_cupo_anterior", "cupos_anteriores", "id_log_cupo", "cupos",
        (F.col("cupos") - F.col("cupos_anteriores")).alias("cambio"))
