"""The guaranteed roster kept current while enrolment records arrive.

Each micro-batch of records goes through the same rules as the batch
roster (stream-static joins with the fixed lookups), and a streaming
aggregation keeps, per student, the best candidate seen so far: latest
enrolment date, then highest target school, then the record stored first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plazas.plans import roster as roster_plan
from plazas.rules import RULES, Rules
from plazas.sources.tables import ORDINAL
from plazas.streaming.files import keep_table, stream_files


def best_place_so_far(records: DataFrame, codigos: DataFrame, fusiones: DataFrame,
                      offer: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Streaming aggregation: per student id, the best candidate place so
    far. Building the candidates checks the level lookup before the stream
    starts."""
    cands = roster_plan.candidate_places(records, codigos, fusiones, offer, rules)
    school, level = rules.school_column, rules.level_column
    order = F.struct(F.col("fecha_incorporacion").isNull().alias("undated"),
                     (-F.unix_date("fecha_incorporacion")).alias("recency"),
                     (-F.col(school)).alias("school"), F.col(ORDINAL).alias("stored"))
    best = cands.groupBy("sal_run").agg(F.min_by(F.struct(school, level), order).alias("_best"))
    return best.select("sal_run", f"_best.{school}", f"_best.{level}")


def start_roster_stream(spark: SparkSession, records_folder: str, schema: StructType,
                        codigos: DataFrame, fusiones: DataFrame, offer: DataFrame,
                        table_path: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None, rules: Rules = RULES) -> StreamingQuery:
    """Keep the roster table at ``table_path`` from the enrolment files
    arriving in ``records_folder``."""
    records = stream_files(spark, records_folder, schema, files_per_batch).select(
        *roster_plan.ROSTER_INPUT_COLUMNS, ORDINAL)
    return keep_table(best_place_so_far(records, codigos, fusiones, offer, rules), records_folder, table_path,
                      checkpoint, available_now)
