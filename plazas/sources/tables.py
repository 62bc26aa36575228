"""Input tables stored as Parquet, one dataset per table name in a folder.

Some rules settle ties by the order in which rows are stored ("the line
stored last wins"). A distributed table has no order of its own, so readers
can attach an ordinal column, ``_ord``, computed at the scan from the file and
the row's position inside it. It is a single bigint, cheap to shuffle, and
comparing it reproduces the stored order however the files are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plazas.rules import RULES

ORDINAL = "_ord"

# Names of the nine raw extracts the jobs read.
INPUT_TABLES = (
    "matricula",
    "log_cupo",
    "ficha_cupo",
    "anexo_sede",
    "admi_curso",
    "codigos_nivel",
    "coles",
    "fusiones",
    "oferta_test",
)

# Rows per file above which the packed ordinal would overflow.
_ROW_BITS = 40


def scan_path(uri: str) -> str:
    """A file URI as ``_metadata.file_path`` spells it: the listing writes
    local files as ``file:///x``, the scan as ``file:/x``."""
    return "file:/" + uri[len("file:///"):] if uri.startswith("file:///") else uri


def input_files(df: DataFrame) -> list[str]:
    """The dataset's files, sorted, spelled as the scan reports them."""
    return sorted(scan_path(f) for f in df.inputFiles())


def _file_rank(spark: SparkSession, files: list[str]) -> DataFrame:
    """Small table ranking the dataset's files by path."""
    ranked = [(path, i) for i, path in enumerate(files)]
    return spark.createDataFrame(ranked, "_file string, _file_rank long")


def file_list_fits(files: list[str], max_bytes: int = RULES.broadcast_max_bytes) -> bool:
    """Whether a table of the file paths (with their ranks) is small enough
    to broadcast: its size is counted from the listing itself."""
    return sum(len(f) + 32 for f in files) <= max_bytes


def with_file_rank(spark: SparkSession, df: DataFrame, files: list[str],
                   name: str = "_file_rank") -> DataFrame:
    """Add ``name``, which orders each row's file among ``files`` (sorted
    paths): the file's rank (bigint) through a broadcast of the file list
    when the listing fits the broadcast bound, else the path itself."""
    if not file_list_fits(files):
        return df.withColumn(name, F.col("_metadata.file_path"))
    tagged = df.withColumn("_file", F.col("_metadata.file_path"))
    return tagged.join(F.broadcast(_file_rank(spark, files).withColumnRenamed("_file_rank", name)),
                       "_file").drop("_file")


def with_stored_order(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Add ``_ord``, the stored position of each row of a Parquet scan.

    With one file the ordinal is the row index within it. With several, the
    files are ranked by path (the order of Spark's ``part-NNNNN`` names) and
    the rank fills the high bits of one bigint; for a listing too large to
    broadcast, the ordinal is the pair (path, row index) instead. The row
    index is a scan metadata column, so filters still reach the reader.
    """
    files = input_files(df)
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(ORDINAL, row_index)
    ranked = with_file_rank(spark, df.withColumn("_row", row_index), files)
    if file_list_fits(files):
        ordinal = F.shiftleft(F.col("_file_rank"), _ROW_BITS) + F.col("_row")
    else:
        ordinal = F.struct(F.col("_file_rank").alias("file"), F.col("_row").alias("row"))
    return ranked.withColumn(ORDINAL, ordinal).drop("_row", "_file_rank")


class TableFolder:
    """The input tables of one admission year, read from ``folder``.

    ``folder/<name>.parquet`` holds table ``name``. Reads are lazy: nothing
    is scanned until a query runs, and only the columns a query uses are read.
    The nine input tables are read with their declared schemas, which spares
    Spark a footer-reading job per table and pins the column types.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, ordered: bool = False, declared: bool = True) -> DataFrame:
        """Table ``name``; with ``ordered`` it carries the ``_ord`` column.
        ``declared=False`` reads the schema stored in the files instead."""
        from plazas.schemas import SCHEMAS

        reader = self.spark.read
        if declared and name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        df = reader.parquet(self.path(name))
        return with_stored_order(self.spark, df) if ordered else df

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def require_ordinal(df: DataFrame, name: str) -> None:
    """Fail early when rows that must be ordered by storage lack ``_ord``."""
    if ORDINAL not in df.columns:
        raise ValueError(f"{name} needs the stored-order column {ORDINAL}: read it with "
                         f"TableFolder.table(..., ordered=True) or read_delimited(..., ordered=True)")
