"""Exact duplicates by whole content, safe when one text fills a third of the rows.

Equal texts are combined three times before anything depends on a single key:
inside each task, then per salted digest, then across salts. Every stage
groups by the full text beside its digest, so equal digests alone never merge
two documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.session import materialise
from plazas.sources.tables import TableFolder


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(documents: DataFrame, salts: int = 32,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (largest id of the equal
    texts, which stays), ``group_size``, ``kept`` and ``digest``.

    NULL text counts as empty, and empty texts are equal to each other. Rows
    that repeat one id all follow that id's decision. Other columns are
    ignored; an empty table gives no rows.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn(
        "digest", digest(F.col("text")))
    # A task holds one salt, so its copies of a text leave it as one row.
    salted = (texts.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "salt", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    classes = materialise(
        salted.groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("text"))
    keys = ["digest"]
    if not classes.groupBy("digest").count().filter("count > 1").isEmpty():
        # Different texts share a digest: tell them apart by the kept text.
        classes = classes.join(texts.select(F.col("doc_id").alias("keep_id"), "digest", "text")
                               .distinct(), ["keep_id", "digest"])
        keys = ["digest", "text"]
    return texts.join(classes, keys).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one exactly, and which row stays."""
    return exact_duplicates(TableFolder(spark, folder)["documents"]).withColumnRenamed(
        "digest", "text_sha256")
