"""Streaming jobs over the hand-worked case, arriving in pieces, with a
stop and restart in the middle: the maintained tables must equal the batch
results, with nothing lost or counted twice."""

import tempfile

from pyspark.sql import functions as F

from plazas import schemas
from plazas.plans import offer as offer_plan
from plazas.plans import reports
from plazas.plans import roster as roster_plan
from plazas.streaming import files
from plazas.streaming.funnel import start_funnel_stream
from plazas.streaming.offer import start_offer_stream, start_published_lines
from plazas.streaming.roster import start_roster_stream
from plazas.streaming.versions import start_version_stream
from tests import golden


def as_table(spark, rows, schema, table, first=0):
    """Rows in the table's declared column order, missing columns NULL, with
    their stored positions from ``first``."""
    df = spark.createDataFrame([(*r, first + i) for i, r in enumerate(rows)], f"{schema}, _ord long")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schemas.SCHEMAS[table]], "_ord")


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(values):
    return sorted(values, key=repr)


def test_roster_stream_with_restart(spark):
    base = tempfile.mkdtemp(prefix="plazas-stream-")
    mat = golden.MATRICULA
    frames = golden.roster_frames(spark)
    args = (schemas.MATRICULA, frames["codigos"], frames["fusiones"], frames["offer"],
            f"{base}/roster", f"{base}/ck")
    # Second half first: arrival order differs from stored order.
    land(as_table(spark, mat[12:], golden.MATRICULA_SCHEMA, "matricula", 12), f"{base}/in")
    start_roster_stream(spark, f"{base}/in", *args, files_per_batch=1).awaitTermination()
    land(as_table(spark, mat[:6], golden.MATRICULA_SCHEMA, "matricula"), f"{base}/in")
    land(as_table(spark, mat[6:12], golden.MATRICULA_SCHEMA, "matricula", 6), f"{base}/in")
    start_roster_stream(spark, f"{base}/in", *args, files_per_batch=1).awaitTermination()
    start_roster_stream(spark, f"{base}/in", *args).awaitTermination()  # nothing new
    assert rows(spark.read.parquet(f"{base}/roster")) == expected(golden.EXPECTED_ROSTER)


def test_funnel_stream_counts_once(spark):
    base = tempfile.mkdtemp(prefix="plazas-stream-")
    frames = golden.roster_frames(spark)
    args = (schemas.MATRICULA, frames["codigos"], frames["fusiones"], frames["offer"],
            f"{base}/funnel", f"{base}/ck")
    land(as_table(spark, golden.MATRICULA[:10], golden.MATRICULA_SCHEMA, "matricula"), f"{base}/in")
    start_funnel_stream(spark, f"{base}/in", *args).awaitTermination()
    land(as_table(spark, golden.MATRICULA[10:16], golden.MATRICULA_SCHEMA, "matricula", 10), f"{base}/in")
    land(as_table(spark, golden.MATRICULA[16:], golden.MATRICULA_SCHEMA, "matricula", 16), f"{base}/in")
    start_funnel_stream(spark, f"{base}/in", *args, files_per_batch=1).awaitTermination()
    start_funnel_stream(spark, f"{base}/in", *args).awaitTermination()
    got = [r["registros"] for r in spark.read.parquet(f"{base}/funnel").orderBy("stage").collect()]
    assert got == golden.EXPECTED_FUNNEL
    assert got == [r["registros"] for r in reports.funnel(**frames).orderBy("stage").collect()]


def test_funnel_state_grows_by_blocks_of_students(spark):
    base = tempfile.mkdtemp(prefix="plazas-stream-")
    frames = golden.roster_frames(spark)
    # Every made-up student, among them one without an id, has the same records, and arrives twice.
    records = as_table(spark, golden.MATRICULA, golden.MATRICULA_SCHEMA, "matricula")
    students = spark.range(-64, 576).union(spark.sql("SELECT CAST(NULL AS bigint)")).toDF("student")
    mat = students.crossJoin(records).withColumn("sal_run", F.col("student")).drop("student")
    for _ in range(2):
        land(mat, f"{base}/in")
    query = start_funnel_stream(spark, f"{base}/in", schemas.MATRICULA, frames["codigos"], frames["fusiones"],
                                frames["offer"], f"{base}/funnel", f"{base}/ck", files_per_batch=1)
    query.awaitTermination()
    got = [r["registros"] for r in spark.read.parquet(f"{base}/funnel").orderBy("stage").collect()]
    assert got == [2 * 641 * n for n in (len(golden.MATRICULA), *golden.EXPECTED_FUNNEL[1:3])] + [641]
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 11


def test_state_lies_on_disk_in_partitions_for_the_rows_that_arrived(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="plazas-stream-")
    frames = golden.roster_frames(spark)
    land(as_table(spark, golden.MATRICULA, golden.MATRICULA_SCHEMA, "matricula"), f"{base}/in")
    settings = dict(spark.conf.getAll)
    monkeypatch.setattr(files, "ROWS_PER_PARTITION", 1)

    def run():
        query = start_roster_stream(spark, f"{base}/in", schemas.MATRICULA, frames["codigos"], frames["fusiones"],
                                    frames["offer"], f"{base}/roster", f"{base}/ck")
        query.awaitTermination()
        assert rows(spark.read.parquet(f"{base}/roster")) == expected(golden.EXPECTED_ROSTER)
        return next(p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"])

    state = run()
    assert state["numShufflePartitions"] == len(golden.MATRICULA) > int(settings["spark.sql.shuffle.partitions"])
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert dict(spark.conf.getAll) == settings
    # More rows later do not change the number of partitions.
    land(as_table(spark, golden.MATRICULA, golden.MATRICULA_SCHEMA, "matricula", 1000), f"{base}/in")
    assert run()["numShufflePartitions"] == len(golden.MATRICULA)


def test_version_stream_keeps_late_rows(spark):
    base = tempfile.mkdtemp(prefix="plazas-stream-")
    log = golden.LOG + [(100, 2, "2019-02-10 08:00:00", 1), (None, 9, "2018-06-01", 1),
                        (None, 9, "2018-07-01", 1), (300, 5, None, 1)]
    args = (schemas.LOG_CUPO, f"{base}/versions", f"{base}/ck")
    land(as_table(spark, log[5:], golden.LOG_SCHEMA, "log_cupo", 5), f"{base}/in")
    start_version_stream(spark, f"{base}/in", *args).awaitTermination()
    land(as_table(spark, log[:5], golden.LOG_SCHEMA, "log_cupo"), f"{base}/in")
    start_version_stream(spark, f"{base}/in", *args).awaitTermination()
    got = {(r["rbd"], r["id_log_cupo"]): r["fecha_ultima_actualizacion"]
           for r in spark.read.parquet(f"{base}/versions").collect()}
    import datetime as dt
    assert got == {(100, 1): dt.datetime(2018, 6, 1, 9), (100, 2): dt.datetime(2019, 2, 10, 8),
                   (200, 3): None, (300, 5): None, (None, 9): dt.datetime(2018, 7, 1)}


def test_offer_stream_lines_before_publication(spark):
    base = tempfile.mkdtemp(prefix="plazas-stream-")
    frames = golden.offer_frames(spark)

    def run():
        start_published_lines(spark, f"{base}/log", schemas.LOG_CUPO, f"{base}/lines", schemas.FICHA_CUPO,
                              frames["anexo"], frames["admi"], frames["coles"], f"{base}/published", f"{base}/ck1",
                              files_per_batch=1).awaitTermination()
        start_offer_stream(spark, f"{base}/published", f"{base}/offer", f"{base}/ck2").awaitTermination()

    land(as_table(spark, [], golden.LOG_SCHEMA, "log_cupo"), f"{base}/log")
    # All lines arrive first, the later ones before the earlier; the log follows in two steps.
    land(as_table(spark, golden.FICHA[6:], golden.FICHA_SCHEMA, "ficha_cupo", 6), f"{base}/lines")
    land(as_table(spark, golden.FICHA[:6], golden.FICHA_SCHEMA, "ficha_cupo"), f"{base}/lines")
    run()
    assert spark.read.schema("rbd long").parquet(f"{base}/published").count() == 0
    land(as_table(spark, golden.LOG[3:], golden.LOG_SCHEMA, "log_cupo", 3), f"{base}/log")
    run()
    land(as_table(spark, golden.LOG[:3], golden.LOG_SCHEMA, "log_cupo"), f"{base}/log")
    run()
    run()  # nothing new
    offer = spark.read.parquet(f"{base}/offer")
    assert rows(offer) == expected(golden.EXPECTED_OFFER) == rows(offer_plan.build_offer(**frames))


def test_tied_records_go_by_stored_position_not_arrival(spark):
    """One student with four equally good records, of made-up grades; the one
    stored first arrives last."""
    base = tempfile.mkdtemp(prefix="plazas-stream-")
    records = [(1, 10, "2018-03-01", None, 110, grade, "2008-01-01") for grade in (3, 1, 4, 2)]
    schema = ("sal_run long, rbd long, fecha_incorporacion string, fecha_retiro string, cod_ens long, cod_gra long, "
              "sal_fec_nac string")
    levels = spark.createDataFrame([(110, g, g) for g in range(1, 5)], "cod_ens long, cod_gra long, cod_nivel long")
    mergers = spark.createDataFrame([], "rbd long, rbd_principal long")
    offer = spark.createDataFrame([(10, g) for g in range(2, 6)], "rbd long, cod_nivel long")
    for i in (2, 3, 1, 0):
        land(as_table(spark, records[i:i + 1], schema, "matricula", i), f"{base}/in")
        start_roster_stream(spark, f"{base}/in", schemas.MATRICULA, levels, mergers, offer, f"{base}/roster",
                            f"{base}/ck").awaitTermination()
    batch = roster_plan.build_roster(as_table(spark, records, schema, "matricula"), levels, mergers, offer)
    assert rows(spark.read.parquet(f"{base}/roster")) == rows(batch) == [(1, 10, 4)]
