"""From raw documents to packed training sequences.

Each stage takes the documents the one before it kept and returns those it
keeps, with all their columns; the last lays their tokens out in sequences.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.llm.contamination import contaminated
from plazas.llm.exact_duplicates import exact_duplicates
from plazas.llm.filtering import without
from plazas.llm.language import UNDETERMINED, fit_languages, predict_languages
from plazas.llm.near_duplicates import near_duplicates
from plazas.llm.packing import pack_documents
from plazas.session import checkpoint_dir
from plazas.sources.tables import TableFolder


def in_some_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    found = predict_languages(docs, fit_languages(docs))
    return without(docs, found.filter(F.col("lang_pred") == UNDETERMINED))


def once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every distinct text, the one with the largest id."""
    return without(docs, exact_duplicates(docs).filter("NOT kept"))


def not_nearly_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    return without(docs, near_duplicates(docs).filter("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, contaminated(docs, TableFolder(spark, folder)["benchmark"]))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", in_some_language),
    ("exact duplicates", once),
    ("near duplicates", not_nearly_equal),
    ("benchmark items", without_benchmark),
    ("packing", packed),
]


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written, wherever Spark keeps it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder``'s documents. What a stage keeps is
    written as Parquet beside the cluster's checkpoints and read again; it is
    removed once the next stage has written its own. The last of these tables
    stays, as the sequences are computed from it whenever they are read."""
    docs = TableFolder(spark, folder)["documents"]
    kept = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{kept}/{number}")
            docs = spark.read.parquet(f"{kept}/{number}")
            if number:
                remove(spark, f"{kept}/{number - 1}")
    return docs
