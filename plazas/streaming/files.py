"""Reading arriving files, and keeping a table of current rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from plazas.sources.tables import ORDINAL


def stream_files(spark: SparkSession, folder: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, read with a declared schema and
    the stored position of each row, optionally a bounded number of files per
    micro-batch."""
    reader = spark.readStream.schema(StructType([*schema, StructField(ORDINAL, LongType())]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# A stream keeps the number of its state's partitions for life, so its first start
# plans one for so many rows. On disk, the state is not limited by the executors' memory.
ROWS_PER_PARTITION = 1_000_000
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def growing_state(spark: SparkSession, *folders: str) -> Iterator[None]:
    """Streams started inside keep their state on disk, in as many partitions as
    the rows that have arrived in ``folders`` call for, and never fewer than the
    session's. A restarted stream keeps the store and the partitions it began with."""
    rows = sum(spark.read.schema(f"{ORDINAL} long").parquet(folder).count() for folder in folders)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start with progress kept in ``checkpoint``: process what has arrived
    and stop (``available_now``), or keep running with a one-minute trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def keep_table(current: DataFrame, arriving: str, path: str, checkpoint: str, available_now: bool,
               finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> StreamingQuery:
    """Replace the Parquet table at ``path`` with each micro-batch: all groups
    of the streaming aggregation ``current`` over the folder ``arriving``, brought
    into their final form by ``finish``. A batch that fails halfway is written again after the restart."""
    def replace(df: DataFrame, batch_id: int) -> None:
        finish(df).write.mode("overwrite").parquet(path)

    with growing_state(current.sparkSession, arriving):
        return start(current.writeStream.outputMode("complete").foreachBatch(replace), checkpoint, available_now)
