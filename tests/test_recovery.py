"""Malformed files and settings must fail, not lose rows."""

import pytest
from pyspark.sql import functions as F

from plazas.functions import parse_date, parse_number, parse_update_time
from plazas.session import checkpoint_dir
from plazas.sources.delimited import preview, read_delimited, write_delimited


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quoted_line_breaks(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text('id|name\n1|"two\nlines"\n2|b\n')
    got = read_delimited(spark, str(path), integers=["id"])
    assert rows(got) == [(1, "two\nlines"), (2, "b")]
    assert [tuple(r) for r in preview(spark, str(path)).collect()] == [(1, "1", "two\nlines"), (2, "2", "b")]
    path.write_text('id|name\n1|"two\nlines"|3\n2|b\n')
    with pytest.raises(Exception, match="a.csv"):
        read_delimited(spark, str(path)).collect()


def test_row_longer_than_header_fails(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("id|name\n1|a|b\n")
    with pytest.raises(Exception, match="long.csv"):
        read_delimited(spark, str(path), columns=["id"]).collect()


def test_parts_are_in_order(spark, tmp_path):
    write_delimited(spark.range(1000).orderBy(F.rand(1)).repartition(8), str(tmp_path / "out"), order=[F.col("id")])
    parts = sorted((tmp_path / "out").glob("part-*"))
    values = [int(x) for p in parts for x in p.read_text().splitlines()[1:]]
    assert values == list(range(1000))


def test_parsers_refuse_near_misses(spark):
    df = spark.createDataFrame([("2018-03-05\n", "2018-03-05 10:20:60", "5\n", "1e30", "5")], "a string, b string, c string, d string, e string")
    got = df.select(parse_date("a"), parse_update_time("b"), parse_number("c"), parse_number("d"), parse_number("e")).first()
    assert tuple(got) == (None, None, None, None, 5.0)


def test_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"
        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session())
