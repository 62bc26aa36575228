"""Column builders on small inputs, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from plazas.functions import (
    administration_label,
    age_at,
    catalogue_specialty,
    format_count,
    parse_date,
    parse_number,
    parse_update_time,
    region_label,
    specialty_code,
)


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_accepts_only_real_ymd_days(spark):
    values = ["2018-3-5", "2018-03-05", "05/03/2018", "2018-02-30", "9999-12-31", "1676-12-31",
              "1677-01-01", "2262-12-31", "NA", "0", "", " 2018-03-05", "2018-03-05 ", None,
              "2016-02-29", "2018-13-01", "20180305", "sin dato"]
    got = one_col(spark, values, parse_date)
    assert got == [dt.date(2018, 3, 5), dt.date(2018, 3, 5), None, None, None, None,
                   dt.date(1677, 1, 1), dt.date(2262, 12, 31), None, None, None, None, None, None,
                   dt.date(2016, 2, 29), None, None, None]


def test_parse_update_time_layouts(spark):
    values = ["2018-07-20 04:33:27", "2018-08-19T21:34:49", "2018-05-26", "05-06-2018 00:15",
              "sin fecha", "", None, "2018-02-30 10:00:00", "2018-05-26 24:00:00", "2018-5-26"]
    got = one_col(spark, values, parse_update_time)
    assert got == [dt.datetime(2018, 7, 20, 4, 33, 27), dt.datetime(2018, 8, 19, 21, 34, 49),
                   dt.datetime(2018, 5, 26), None, None, None, None, None, None, None]
    df = spark.createDataFrame([("2018-05-26",)], "v string")
    assert dict(df.select(parse_update_time("v").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_parse_number_is_strict(spark):
    values = ["40", "0", "-3", "0.5", "28.9", "4e1", "+7", ".5", "5.", "5d", "NaN", "NA", "s/i",
              " ", "", None, "1,5", " 40"]
    got = one_col(spark, values, parse_number)
    assert got == [40.0, 0.0, -3.0, 0.5, 28.9, 40.0, 7.0, 0.5, 5.0, None, None, None, None,
                   None, None, None, None, None]


def test_specialty_codes(spark):
    values = ["41001", "99", "999", "9999", "99999", "x", "S/E", "", None, "0", "99.5", "51002.7"]
    assert one_col(spark, values, specialty_code) == [41001, 0, 0, 0, 0, 0, 0, 0, 0, 0, 99, 51002]
    # The catalogue keeps its sentinels: a catalogue course coded 999 matches no line.
    assert one_col(spark, ["999", None, "", "0", "41001"], catalogue_specialty) == [999, 0, 0, 0, 41001]


def test_age_at_cutoff_compares_month_and_day(spark):
    births = [dt.date(2015, 3, 31), dt.date(2015, 4, 1), dt.date(2016, 2, 29), dt.date(2000, 12, 31), None]
    got = one_col(spark, births, lambda c: age_at(c, dt.date(2019, 3, 31)), "date")
    assert got == [4, 3, 3, 18, None]
    # A 29 February birth at a 28 February cutoff has not had its birthday yet.
    assert one_col(spark, [dt.date(2016, 2, 29)], lambda c: age_at(c, dt.date(2019, 2, 28)), "date") == [2]


def test_labels_and_counts(spark):
    assert one_col(spark, [1, 5, 13, 16, 17, 99, None], region_label, "long") == [
        "Tarapacá", "Valparaíso", "Metropolitana", "Ñuble", None, None, None]
    assert one_col(spark, [1, 2, 3, 4, 5, 6, 9, None], administration_label, "long") == [
        "Municipal", "Municipal", "Part. Subvencionado", "Part. Pagado", "Adm. Delegada", "Slep",
        None, None]
    assert one_col(spark, [2525539, 999, 1000, 0], format_count, "long") == [
        "2.525.539", "999", "1.000", "0"]


def test_birth_bound_equals_age_rule():
    """The constant birth-date bound agrees with the age rule on every day
    around leap years, for several cutoffs and ages."""
    from plazas.functions.age import latest_birth_for_age

    def age(b, c):
        return c.year - b.year - ((b.month, b.day) > (c.month, c.day))

    cutoffs = [dt.date(2019, 3, 31), dt.date(2020, 2, 29), dt.date(2019, 2, 28), dt.date(2021, 1, 1)]
    for c in cutoffs:
        for k in (0, 1, 4, 5):
            bound = latest_birth_for_age(c, k)
            day = dt.date(c.year - k - 2, 1, 1)
            while day <= dt.date(c.year - k + 1, 12, 31):
                assert (day <= bound) == (age(day, c) >= k), (c, k, day)
                day += dt.timedelta(days=1)
