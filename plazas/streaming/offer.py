"""The course offer maintained while declaration lines and log versions
arrive as files, in any order.

Two streaming queries share the work. The first joins the stream of lines with
the stream of published ids; whichever comes first waits in the join's state. It
appends each published line, cleaned and matched to the catalogue, to a Parquet
folder. The second reads that folder as a stream and keeps the winning line of
each course: the highest declaration id, equal ids to the line stored last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plazas.plans import offer as offer_plan
from plazas.rules import RULES, Rules
from plazas.sources.tables import ORDINAL
from plazas.streaming.files import growing_state, keep_table, start, stream_files

PUBLISHED_LINE = "rbd long, cod_nivel long, cod_curso long, id_log_cupo long, total_cupos long, _ord long"


def start_published_lines(spark: SparkSession, log_folder: str, log_schema: StructType,
                          lines_folder: str, lines_schema: StructType, anexo: DataFrame,
                          admi: DataFrame, coles: DataFrame, published: str, checkpoint: str,
                          available_now: bool = True, files_per_batch: int | None = None,
                          rules: Rules = RULES) -> StreamingQuery:
    """Append the lines that may enter the offer to the folder ``published``,
    as soon as their declaration is published. A declaration published in several
    versions repeats its lines, which changes no winner."""
    sizes = offer_plan.offer_lookup_sizes(anexo, admi, coles)  # fails before any batch
    ids = stream_files(spark, log_folder, log_schema, files_per_batch).where(
        F.col("cargado_vitrina") == rules.published_flag).select("id_log_cupo")
    lines = stream_files(spark, lines_folder, lines_schema, files_per_batch)
    lines = offer_plan.with_campus(lines, anexo, rules, rows=sizes["anexo_sede"])
    lines = offer_plan.with_specialty(offer_plan.positive_seats(lines), rules)
    lines = offer_plan.match_catalogue(lines, admi, rules=rules, rows=sizes["admi_curso"])
    lines = offer_plan.participating(lines, coles, rules, rows=sizes["coles"]).select(
        *offer_plan.OFFER_KEY, "id_log_cupo", F.col("cupos").cast("long").alias("total_cupos"), ORDINAL)
    found = lines.join(ids, "id_log_cupo").select(*spark.createDataFrame([], PUBLISHED_LINE).columns)
    with growing_state(spark, log_folder, lines_folder):
        return start(found.writeStream.format("parquet").option("path", published), checkpoint, available_now)


def start_offer_stream(spark: SparkSession, published: str, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the offer table at ``table_path`` from the lines in ``published``."""
    lines = spark.readStream.schema(PUBLISHED_LINE).parquet(published)
    best = lines.groupBy(*offer_plan.OFFER_KEY).agg(
        F.max_by("total_cupos", F.struct("id_log_cupo", ORDINAL)).alias("total_cupos"))
    return keep_table(best, published, table_path, checkpoint, available_now)
