"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry. Adaptive execution
# coalesces small shuffle partitions, splits skewed ones (one school can hold
# a large share of all enrolment records) and turns joins whose measured side
# is small into broadcasts.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``, which Spark applies when
    the session starts. A local session without one gets a fresh temporary
    folder; on a cluster that would be a folder of one machine, so there the
    setting is required."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="plazas-checkpoint-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def materialise(df):
    """Write ``df`` once to the shared checkpoint folder and read it from
    there afterwards: later actions reuse it, and a lost executor costs a
    re-read instead of a recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "plazas") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", "8g"))
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark
