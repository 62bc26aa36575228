"""Approximate reports against exact answers computed by brute force."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb

from plazas.plans import estimates
from plazas.plans import roster as roster_plan


def test_distinct_students_within_five_percent(spark, sf001):
    got = {r["cod_region"]: (r["registros"], r["estudiantes_aprox"])
           for r in estimates.approx_students_by_region(spark, sf001).collect()}
    exact = duckdb.sql(
        f"SELECT cod_region, count(*), count(DISTINCT sal_run) FROM '{sf001}/matricula.parquet' GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for code, rows, students in exact:
        assert got[code][0] == rows
        assert abs(got[code][1] - students) <= 0.05 * students


def test_age_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["cod_nivel"]: r for r in estimates.approx_age_quantiles(spark, sf001).collect()}
    ages = defaultdict(list)
    for r in roster_plan.eligible_enrolments_next_level(spark, sf001).collect():
        ages[r["cod_nivel"]].append(r["edad_2019"])
    assert set(got) == set(ages)
    for level, values in ages.items():
        values.sort()
        n = len(values)
        assert got[level]["registros"] == n
        for q, col in ((0.5, "edad_p50"), (0.9, "edad_p90")):
            v = got[level][col]
            lo = sum(1 for x in values if x < v)   # ranks held by v: lo+1 .. hi
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_schools_bounds(spark, sf001):
    roster = roster_plan.guaranteed_roster(spark, sf001).collect()
    n = len(roster)
    counts = Counter(r["rbd_2019"] for r in roster)
    got = {r["rbd_2019"]: r["estudiantes_aprox"]
           for r in estimates.approx_top_schools(spark, sf001).collect()}
    for school, c in counts.items():
        if c >= 0.01 * n:
            assert school in got
        if c < 0.005 * n:
            assert school not in got
    for school, est in got.items():
        assert abs(est - counts[school]) <= 0.001 * n


def test_guessed_layout_parse(spark, sf001):
    rows = estimates.lenient_guessed_time_parse(spark, sf001).collect()
    layout = rows[0]["formato"]
    python_layout = {"yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
                     "yyyy-MM-dd'T'HH:mm:ss": "%Y-%m-%dT%H:%M:%S",
                     "yyyy-MM-dd": "%Y-%m-%d", "dd-MM-yyyy HH:mm": "%d-%m-%Y %H:%M",
                     "dd/MM/yyyy": "%d/%m/%Y"}[layout]
    for r in rows:
        text = r["fecha_ultima_actualizacion"]
        try:
            want = dt.datetime.strptime(text, python_layout) if text else None
        except ValueError:
            want = None
        assert r["actualizado"] == want, text
    assert estimates.guess_layout("2018-07-20 04:33:27") == "yyyy-MM-dd HH:mm:ss"
    assert estimates.guess_layout("05-06-2018 00:15") == "dd-MM-yyyy HH:mm"
    assert estimates.guess_layout("sin fecha") is None
