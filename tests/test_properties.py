"""Properties over the sf0.01 tables: unique keys, offered places,
independence from partitioning, and a shrinking funnel."""

from pyspark.sql import functions as F

from plazas.plans import offer as offer_plan
from plazas.plans import reports
from plazas.plans import roster as roster_plan
from plazas.sources.tables import TableFolder


def test_output_keys_unique(spark, sf001):
    offer = offer_plan.course_offer(spark, sf001)
    assert offer.groupBy("rbd", "cod_nivel", "cod_curso").count().where("count > 1").isEmpty()
    roster = roster_plan.guaranteed_roster(spark, sf001)
    assert roster.groupBy("sal_run").count().where("count > 1").isEmpty()


def test_every_roster_place_is_offered(spark, sf001):
    roster = roster_plan.guaranteed_roster(spark, sf001)
    pairs = TableFolder(spark, sf001).table("oferta_test").select(
        F.col("rbd").alias("rbd_2019"), F.col("cod_nivel").alias("cod_nivel_2019"))
    assert roster.join(pairs, ["rbd_2019", "cod_nivel_2019"], "left_anti").isEmpty()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}

    def snapshot():
        return (sorted((tuple(r) for r in offer_plan.course_offer(spark, sf001).collect()), key=repr),
                sorted((tuple(r) for r in roster_plan.guaranteed_roster(spark, sf001).collect()), key=repr))

    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        base = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert snapshot() == base
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_funnel_never_rises(spark, sf001):
    counts = [r["registros"] for r in reports.attrition_funnel(spark, sf001).orderBy("stage").collect()]
    assert counts == sorted(counts, reverse=True)
    assert counts[3] == roster_plan.guaranteed_roster(spark, sf001).count()
