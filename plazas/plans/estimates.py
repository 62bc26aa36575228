"""Approximate profiles for very large enrolment tables.

Distinct students and age quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which combine
partial results per task, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.plans import roster as roster_plan
from plazas.rules import RULES
from plazas.session import checkpoint_dir
from plazas.sources.tables import TableFolder

# Relative standard deviation of the distinct-count sketch; keeps estimates
# well within a few percent.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_students_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct students per region code."""
    mat = TableFolder(spark, folder).table("matricula")
    return mat.groupBy("cod_region").agg(
        F.count(F.lit(1)).alias("registros"),
        F.approx_count_distinct("sal_run", DISTINCT_RSD).alias("estudiantes_aprox"))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count and approximate median and 90th-percentile age per
    current level of eligible records."""
    t = TableFolder(spark, folder)
    e = roster_plan.eligible(t.table("matricula"), t.table("codigos_nivel"))
    q = F.percentile_approx(RULES.age_column, [0.5, 0.9], QUANTILE_ACCURACY)
    agg = e.groupBy("cod_nivel").agg(F.count(F.lit(1)).alias("registros"), q.alias("_q"))
    return agg.select("cod_nivel", "registros", F.col("_q")[0].cast("int").alias("edad_p50"),
                      F.col("_q")[1].cast("int").alias("edad_p90"))


def approx_top_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Schools receiving at least about 1% of guaranteed students.

    Counts per target school are a partial aggregation (one row per school
    per task), so they are exact at no extra cost; the report lists the
    schools at or above 0.75% of the roster, midway between the share that
    must be listed (1%) and the share that must not (0.5%).
    """
    roster = roster_plan.guaranteed_roster(spark, folder)
    per = roster.groupBy(RULES.school_column).agg(F.count(F.lit(1)).alias("estudiantes_aprox"))
    checkpoint_dir(spark)
    per = per.checkpoint()
    total = per.agg(F.sum("estudiantes_aprox")).first()[0] or 0
    return per.where(F.col("estudiantes_aprox") >= F.lit(0.0075 * total))


def lenient_guessed_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse update times with one layout guessed from the first stored
    non-empty value, as a quick exploratory parse would: values in any other
    layout become NULL. Shows how much a guessed layout loses against the
    explicit layout list of ``parse_update_times``."""
    t = TableFolder(spark, folder)
    log = t.table("log_cupo", ordered=True)
    first = (log.where(F.col("fecha_ultima_actualizacion").isNotNull()
                       & (F.trim("fecha_ultima_actualizacion") != ""))
             .orderBy("_ord").select("fecha_ultima_actualizacion").limit(1).collect())
    sample = first[0][0] if first else None
    layout = guess_layout(sample)
    parsed = (F.try_to_timestamp(F.col("fecha_ultima_actualizacion"), F.lit(layout))
              if layout else F.lit(None).cast("timestamp"))
    return log.select("rbd", "id_log_cupo", "cargado_vitrina", "fecha_ultima_actualizacion",
                      F.lit(layout).alias("formato"), parsed.alias("actualizado"))


# Layouts tried, in order, when guessing from one sample value.
GUESS_LAYOUTS = (
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("dd-MM-yyyy HH:mm", r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$"),
    ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
)


def guess_layout(sample: str | None) -> str | None:
    """The first known layout the sample value matches, else None."""
    import re

    if sample is None:
        return None
    for layout, pattern in GUESS_LAYOUTS:
        if re.match(pattern, sample):
            return layout
    return None
