"""Running attrition counts of the roster rules while enrolment records
arrive. The state holds one row per block of 64 neighbouring student ids: three
counts, and a bit for each student with a candidate place, so a student who
arrives again is still one student in the last stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plazas.plans import reports
from plazas.plans import roster as roster_plan
from plazas.rules import RULES, Rules
from plazas.streaming.files import keep_table, stream_files


def by_id_block(each: DataFrame) -> DataFrame:
    """The counts ``s1`` to ``s3`` and the students with ``s3`` of each block of
    64 ids, as bits. Rows without an id are one student in a block of their own."""
    student = F.coalesce(F.expr("shiftleft(1L, cast(sal_run & 63 AS int))"), F.lit(1).cast("long"))
    return each.groupBy(F.shiftright("sal_run", 6).alias("block")).agg(
        *[F.sum(f"s{i}").alias(f"s{i}") for i in (1, 2, 3)],
        F.bit_or(F.when(F.col("s3") > 0, student)).alias("placed"))


def stage_rows(blocks: DataFrame) -> DataFrame:
    """The four funnel rows from the counts of each block of ids."""
    totals = blocks.agg(*[F.coalesce(F.sum(f"s{i}"), F.lit(0)).alias(f"s{i}") for i in (1, 2, 3)],
                          F.coalesce(F.sum(F.bit_count("placed")), F.lit(0)).alias("s4"))
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("stage"), F.lit(label).alias("filtro"), F.col(f"s{i}").alias("registros"))
        for i, label in enumerate(reports.FUNNEL_LABELS, 1)])))


def start_funnel_stream(spark: SparkSession, records_folder: str, schema: StructType,
                        codigos: DataFrame, fusiones: DataFrame, offer: DataFrame,
                        table_path: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None, rules: Rules = RULES) -> StreamingQuery:
    """Keep the funnel's four rows at ``table_path``."""
    def counts(df: DataFrame, *stages) -> DataFrame:
        return df.select("sal_run", *[F.lit(s).cast("int").alias(f"s{i}") for i, s in enumerate(stages, 1)])

    records = stream_files(spark, records_folder, schema, files_per_batch).select(*roster_plan.ROSTER_INPUT_COLUMNS)
    active = F.coalesce(roster_plan.is_active_regular(rules), F.lit(False))
    each = counts(roster_plan.with_parsed_dates(records, rules), 1, active, 0).unionByName(
        counts(roster_plan.candidate_places(records, codigos, fusiones, offer, rules), 0, 0, 1))
    return keep_table(by_id_block(each), records_folder, table_path, checkpoint, available_now, stage_rows)
