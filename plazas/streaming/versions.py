"""Latest published version of each declaration, kept current while log
rows arrive in any order. Nothing is dropped for lateness: a correction
dated months later still updates its declaration."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plazas.plans.audits import latest_versions
from plazas.streaming.files import keep_table, stream_files


def start_version_stream(spark: SparkSession, log_folder: str, schema: StructType,
                         table_path: str, checkpoint: str, available_now: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the table at ``table_path``: one row per published declaration, as
    in the batch query."""
    log = stream_files(spark, log_folder, schema, files_per_batch)
    return keep_table(latest_versions(log), log_folder, table_path, checkpoint, available_now)
