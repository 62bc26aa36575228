"""Every guard raises on the input it protects against."""

import pytest
from pyspark.sql import functions as F

from plazas.operators import LookupKeyError, OutputKeyError, require_unique_output
from plazas.plans import offer as offer_plan
from plazas.plans import roster as roster_plan
from tests import golden


@pytest.mark.parametrize("table", ["anexo", "admi", "coles"])
def test_repeated_offer_lookup_key_fails(spark, table):
    frames = golden.offer_frames(spark)
    frames[table] = frames[table].unionByName(frames[table].limit(1))
    with pytest.raises(LookupKeyError):
        offer_plan.build_offer(**frames).collect()


def test_repeated_null_annex_key_fails_even_unused(spark):
    frames = golden.offer_frames(spark)
    frames["anexo"] = spark.createDataFrame([(None, 2), (None, 3), (7, 2)], golden.ANEXO_SCHEMA)
    with pytest.raises(LookupKeyError):
        offer_plan.build_offer(**frames)


def test_catalogue_keys_colliding_after_cleaning_fail(spark):
    frames = golden.offer_frames(spark)
    extra = spark.createDataFrame([(7777, 2, 110, 2, None, 1, 3, 1)], golden.ADMI_SCHEMA)
    frames["admi"] = frames["admi"].unionByName(extra)  # NULL specialty equals '0'
    with pytest.raises(LookupKeyError):
        offer_plan.build_offer(**frames)


def test_catalogue_sentinel_matches_nothing(spark):
    frames = golden.offer_frames(spark)
    frames["admi"] = frames["admi"].withColumn(
        "cod_esp", F.when(F.col("cod_curso") == 1102, F.lit("999")).otherwise(F.col("cod_esp")))
    got = {r["cod_curso"] for r in offer_plan.build_offer(**frames).collect()}
    assert 1102 not in got


def test_repeated_level_key_fails(spark):
    frames = golden.roster_frames(spark)
    frames["codigos"] = frames["codigos"].unionByName(frames["codigos"].limit(1))
    with pytest.raises(LookupKeyError):
        roster_plan.build_roster(**frames).collect()


def test_eligible_record_without_school_fails(spark):
    frames = golden.roster_frames(spark)
    frames["mat"] = frames["mat"].withColumn(
        "rbd", F.when(F.col("sal_run") == 1, F.lit(None).cast("long")).otherwise(F.col("rbd")))
    with pytest.raises(Exception, match="without school"):
        roster_plan.build_roster(**frames).collect()


def test_surviving_course_without_level_fails(spark):
    frames = golden.offer_frames(spark)
    frames["admi"] = frames["admi"].withColumn(
        "cod_nivel", F.when(F.col("cod_curso") == 1005, F.lit(None).cast("long")).otherwise(F.col("cod_nivel")))
    with pytest.raises(Exception, match="without level"):
        offer_plan.build_offer(**frames).collect()


def test_output_key_guard(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (None, 1), (None, 1)], "sal_run long, x long")
    with pytest.raises(OutputKeyError):
        require_unique_output(df, ["sal_run"], "roster")
    require_unique_output(df.where("sal_run = 1 and x = 2"), ["sal_run"], "roster")


def test_withdrawal_sentinels_keep_students_active(spark):
    frames = golden.roster_frames(spark)
    odd = [(90, 100, "2018-03-01", v, 110, 1, "2011-05-10", 13, 1)
           for v in ("9999-12-31", "2018-02-30", "NA", "0", "")]
    frames["mat"] = golden.frame(spark, golden.MATRICULA + odd, golden.MATRICULA_SCHEMA, ordered=True)
    got = roster_plan.build_roster(**frames).where("sal_run = 90").collect()
    assert [tuple(r) for r in got] == [(90, 100, 2)]


def test_seat_text_that_is_no_number_drops_the_line(spark):
    frames = golden.offer_frames(spark)
    lines = [(100, 2, None, 110, 4, "0", 3, 1, v) for v in ("NaN", "5d", "-3", "", None)]
    frames["ficha"] = golden.frame(spark, lines, golden.FICHA_SCHEMA, ordered=True)
    assert offer_plan.build_offer(**frames).count() == 0
