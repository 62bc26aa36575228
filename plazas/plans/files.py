"""File-to-file run: read the nine delimited extracts, build the offer,
then the roster, write both as pipe-separated UTF-8 text, and report row
counts per step.

Each output is materialised once with ``checkpoint()`` in the cluster's
shared checkpoint folder, by a job that also counts its rows; the uniqueness
check and the write then read that copy instead of recomputing the plan, and a
lost executor costs a re-read rather than a rerun. The run stops at the first failure; outputs
already written stay, and a rerun overwrites both.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from plazas.functions import format_count
from plazas.operators import require_unique_output
from plazas.plans import offer as offer_plan
from plazas.plans import reports
from plazas.plans import roster as roster_plan
from plazas.rules import RULES, Rules
from plazas.session import checkpoint_dir, materialise
from plazas.sources.delimited import (
    Layout, inspect_file, normalize_names, read_delimited, read_written, split_header, write_delimited,
)
from plazas.sources.tables import ORDINAL, TableFolder

log = logging.getLogger("plazas")

# Columns each step reads from every extract, and which of them are integers.
FILE_COLUMNS: dict[str, tuple[str, ...]] = {
    "log_cupo": ("rbd", "id_log_cupo", "fecha_ultima_actualizacion", "cargado_vitrina"),
    "ficha_cupo": ("rbd", "id_log_cupo", "id_sede_anexo", "cod_ens", "cod_gra", "cod_esp",
                   "tipo_alumnado", "tipo_jornada", "total_cupos"),
    "anexo_sede": ("id_anexo", "n_correlativo"),
    "admi_curso": ("cod_curso", "cod_nivel", "cod_ens", "cod_gra", "cod_esp", "cod_sede",
                   "cod_genero", "cod_jor"),
    "coles": ("rbd",),
    "matricula": ("sal_run", "rbd", "fecha_incorporacion", "fecha_retiro", "cod_ens", "cod_gra",
                  "sal_fec_nac"),
    "codigos_nivel": ("cod_ens", "cod_gra", "cod_nivel"),
    "fusiones": ("rbd", "rbd_principal"),
    "oferta_test": ("rbd", "cod_nivel"),
}
TEXT_COLUMNS = {"fecha_ultima_actualizacion", "cod_esp", "total_cupos", "fecha_incorporacion",
                "fecha_retiro", "sal_fec_nac"}
ORDERED_FILES = {"ficha_cupo", "matricula"}
# The order in which the offer is published.
OFFER_ORDER = ("rbd", "cod_curso")

# What the survivor step needs from each candidate place.
CANDIDATE_COLUMNS = ("sal_run", RULES.school_column, RULES.level_column, "fecha_incorporacion",
                     ORDINAL)


def read_extract(spark: SparkSession, name: str, layout: Layout, rules: Rules = RULES,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """One extract with the columns the run needs and ``extra`` ones, integers typed."""
    cols = FILE_COLUMNS[name] + extra
    return read_delimited(spark, layout.path, columns=cols,
                          integers=[c for c in cols if c not in TEXT_COLUMNS],
                          rules=rules, ordered=name in ORDERED_FILES, layout=layout)


def inspect_extracts(spark: SparkSession, inputs: Mapping[str, str], rules: Rules = RULES) -> dict[str, Layout]:
    """The layout of each named file; fails at the first that has none."""
    return {name: inspect_file(spark, path, rules, single_column=len(FILE_COLUMNS[name]) == 1)
            for name, path in inputs.items()}


def counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written once to the checkpoint folder, and its rows, counted by
    the job that writes them."""
    rows = Observation()
    written = materialise(df.observe(rows, F.count(F.lit(1)).alias("rows")))
    return written, rows.get["rows"]


def write_output(df: DataFrame, key: Sequence[str], path: str, name: str, rules: Rules = RULES,
                 order: Sequence[str] | None = None) -> int:
    """Write ``df`` sorted by ``order`` (its ``key`` unless given) and return
    its rows. Nothing is written if ``df`` repeats its key."""
    output, rows = counted(df)
    require_unique_output(output, key, name)
    write_delimited(output, path, sep=rules.output_separator,
                    order=[F.col(c).asc_nulls_last() for c in order or key])
    log.info("wrote %s (%s) with %d rows", path, name, rows)
    return rows


def write_roster(mat: DataFrame, codigos: DataFrame, fusiones: DataFrame, offer: DataFrame, path: str,
                 rules: Rules = RULES) -> dict[str, int]:
    """Write the roster, and return how many candidate places it was chosen
    from and how many students it holds. The candidates are written once, so the
    enrolment records are read once."""
    places, candidates = counted(roster_plan.candidate_places(mat, codigos, fusiones, offer, rules)
                                 .select(*CANDIDATE_COLUMNS))
    best = roster_plan.best_places(places, rules).select(*roster_plan.roster_columns(rules))
    return {"enrolment_candidates": candidates, "roster": write_output(best, ["sal_run"], path, "roster", rules)}


def run_files(spark: SparkSession, inputs: Mapping[str, str], out_dir: str,
              rules: Rules = RULES) -> DataFrame:
    """Run offer then roster from delimited files named by table in
    ``inputs``; write ``out_dir/offer`` in order of school and course, and
    ``out_dir/roster`` in order of student. Without an ``oferta_test`` file the
    roster uses the offer just built. Returns one row per step: offer,
    enrolment_raw, enrolment_candidates, roster.
    """
    layouts = inspect_extracts(spark, inputs, rules)
    t = {name: read_extract(spark, name, layout, rules) for name, layout in layouts.items()}
    offer = materialise(offer_plan.build_offer(
        log=t["log_cupo"], ficha=t["ficha_cupo"], anexo=t["anexo_sede"],
        admi=t["admi_curso"], coles=t["coles"], rules=rules))
    steps = {"offer": write_output(offer, offer_plan.OFFER_KEY, f"{out_dir}/offer", "offer", rules, OFFER_ORDER),
             "enrolment_raw": layouts["matricula"].rows}
    steps |= write_roster(t["matricula"], t["codigos_nivel"], t["fusiones"], t.get("oferta_test", offer),
                          f"{out_dir}/roster", rules)
    return spark.createDataFrame(list(steps.items()), "step string, n_rows long")


REPORT_COLUMNS = ("reporte", "posicion", "codigo", "etiqueta", "registros", "registros_label")


def run_reports(spark: SparkSession, inputs: Mapping[str, str], out_dir: str, rules: Rules = RULES) -> DataFrame:
    """The funnel, region and administration reports straight from the
    delimited files of enrolments, levels, mergers and the offer.

    Each report is written to ``out_dir/<report>`` and all their rows are
    returned: ``posicion`` is the row's place in its ``reporte``. The enrolment file
    is parsed once. Each step keeps its rows in a narrow table for the next, and
    the job that writes it counts them, which gives the funnel."""
    layouts = inspect_extracts(spark, inputs, rules)
    t = {name: read_extract(spark, name, layout, rules, reports.ATTRIBUTES if name == "matricula" else ())
         for name, layout in layouts.items()}
    kept = [*CANDIDATE_COLUMNS, *reports.ATTRIBUTES]
    active, n_active = counted(roster_plan.active_regular(t["matricula"], rules))
    places, n_places = counted(roster_plan.places_of_active(
        active, t["codigos_nivel"], t["fusiones"], t["oferta_test"], rules).select(*kept))
    roster, n_students = counted(roster_plan.best_places(places, rules).select("sal_run", *reports.ATTRIBUTES))

    stages = zip(reports.FUNNEL_LABELS, (layouts["matricula"].rows, n_active, n_places, n_students), strict=True)
    funnel = spark.createDataFrame([("embudo", i, None, label, n) for i, (label, n) in enumerate(stages, 1)],
                                   "reporte string, posicion int, codigo long, etiqueta string, registros long")
    regions = reports.by_region(roster).select(
        F.lit("region"), F.col("rank").cast("int"), "cod_region", "region", "estudiantes")
    # Ranks a handful of labels.
    place = F.row_number().over(Window.orderBy(F.desc("total"), "dependencia"))
    administrations = reports.by_administration(roster).select(
        F.lit("dependencia"), place, F.lit(None).cast("long"), "dependencia", "total")
    rows = materialise(funnel.union(regions).union(administrations)
                       .withColumn("registros_label", format_count("registros")).select(*REPORT_COLUMNS))
    for name in ("embudo", "region", "dependencia"):
        write_delimited(rows.where(F.col("reporte") == name).drop("reporte"), f"{out_dir}/{name}",
                        sep=rules.output_separator, single_file=True, order=[F.col("posicion")])
    return rows


def run_offer(spark: SparkSession, folder: str, out_path: str, rules: Rules = RULES) -> int:
    """Build the offer from the tables in ``folder``, check its key, write
    it to ``out_path`` as pipe-separated UTF-8 text and return its rows."""
    offer = offer_plan.build_offer(**offer_plan.offer_inputs(TableFolder(spark, folder)), rules=rules)
    return write_output(offer, offer_plan.OFFER_KEY, out_path, "offer", rules, OFFER_ORDER)


def run_roster(spark: SparkSession, folder: str, out_path: str, offer: DataFrame | None = None,
               rules: Rules = RULES) -> dict[str, int]:
    """Build the roster from the tables in ``folder`` (against ``offer``, or
    the supplied offer table), write it to ``out_path`` and return the numbers
    of enrolment records, candidate places and students."""
    inputs = roster_plan.roster_inputs(TableFolder(spark, folder), offer=offer)
    return {"enrolment_raw": inputs["mat"].count(), **write_roster(**inputs, path=out_path, rules=rules)}


# ---------------------------------------------------------------------------
# Reports on delimited files.


def describe_files(spark: SparkSession, files: Mapping[str, str], rules: Rules = RULES) -> DataFrame:
    """For each named file: the detected separator, the header's width and
    the number of data lines."""
    found = [(name, inspect_file(spark, path, rules)) for name, path in files.items()]
    return spark.createDataFrame([(name, x.sep, len(x.header), x.rows) for name, x in found],
                                 "archivo string, separador string, n_columns int, n_rows long")


def header_report(spark: SparkSession, path: str, rules: Rules = RULES) -> DataFrame:
    """Each header field of a file: position, name as written, normalised
    name. Fails when two names normalise alike."""
    _, raw = split_header(spark, path, rules)
    names = normalize_names(raw, path)
    return spark.createDataFrame([(i + 1, r, n) for i, (r, n) in enumerate(zip(raw, names))],
                                 "position int, raw_name string, name string")


def missing_value_counts(spark: SparkSession, path: str, columns: list[str],
                         rules: Rules = RULES) -> DataFrame:
    """Per column, the fields read as missing (NULL or a missing-value token)."""
    df = read_delimited(spark, path, columns=columns, rules=rules)
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).cast("long").alias("n_null"))
                                 for c in columns]))
    return counts.select(stacked)


def first_record_per_student(records: DataFrame) -> DataFrame:
    """Per student id (NULL ids together), the record stored first, its rank
    among the student's records (always 1) and how many records it has.
    ``records`` must carry ``_ord``."""
    agg = records.groupBy("sal_run").agg(
        F.min_by(F.struct("rbd", "fecha_incorporacion"), F.col(ORDINAL)).alias("_first"),
        F.count(F.lit(1)).alias("n_lines"))
    return agg.select("sal_run", "_first.rbd", "_first.fecha_incorporacion",
                      F.lit(1).alias("line_rank"), "n_lines")


def text_roundtrip(df: DataFrame, path: str, rules: Rules = RULES) -> DataFrame:
    """Write ``df`` with the output settings and read it back as text."""
    write_delimited(df, path, sep=rules.output_separator)
    return read_written(df.sparkSession, path, sep=rules.output_separator)


def csv_sink_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """School names written as pipe-separated UTF-8 text and read back
    unchanged: accents, case, blanks and long names intact."""
    coles = TableFolder(spark, folder).table("coles").select("rbd", "nom_rbd")
    path = f"{checkpoint_dir(spark).rstrip('/')}/school-names-{uuid.uuid4().hex}"
    back = text_roundtrip(coles, path)
    return back.select(F.col("rbd").cast("long").alias("rbd"), "nom_rbd")
