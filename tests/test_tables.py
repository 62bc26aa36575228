"""Stored order across a multi-file Parquet dataset."""

import tempfile

from pyspark.sql import functions as F

from plazas.sources.tables import ORDINAL, TableFolder, scan_path


def test_ordinal_follows_files_then_rows(spark):
    folder = tempfile.mkdtemp(prefix="plazas-tables-")
    rows = [(i, i % 5) for i in range(600)]
    df = spark.createDataFrame(rows, "pos long, k long")
    # Range partitioning writes part-00000, part-00001, ... in position order.
    df.repartitionByRange(4, "pos").sortWithinPartitions("pos").write.parquet(f"{folder}/t.parquet")
    t = TableFolder(spark, folder).table("t", ordered=True)
    assert len(t.inputFiles()) == 4
    got = [r["pos"] for r in t.orderBy(ORDINAL).select("pos").collect()]
    assert got == list(range(600))
    # Filters still reach the scan with the ordinal attached.
    plan = t.where(F.col("k") == 3)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), EqualTo(k,3)]" in plan


def test_scan_path_spelling():
    assert scan_path("file:///tmp/x/part-0.parquet") == "file:/tmp/x/part-0.parquet"
    assert scan_path("hdfs://nn:8020/x/part-0.parquet") == "hdfs://nn:8020/x/part-0.parquet"


def test_ordinal_without_broadcast_for_large_listings(spark, monkeypatch):
    """When the file listing is too large to broadcast, the ordinal is the
    (path, row) pair and still follows the stored order."""
    from plazas.sources import tables

    folder = tempfile.mkdtemp(prefix="plazas-tables-")
    df = spark.createDataFrame([(i,) for i in range(300)], "pos long")
    df.repartitionByRange(3, "pos").sortWithinPartitions("pos").write.parquet(f"{folder}/t.parquet")
    monkeypatch.setattr(tables, "file_list_fits", lambda files, max_bytes=0: False)
    t = TableFolder(spark, folder).table("t", ordered=True)
    assert [r["pos"] for r in t.orderBy(ORDINAL).select("pos").collect()] == list(range(300))
