"""The roster against a brute-force reading of its rules, on generated
small tables full of edge cases: NULL and repeated student ids, dirty and
impossible dates, ties, merger fan-out and NULL successors."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plazas.plans import roster as roster_plan

REGULAR = {10, 110, 310, 410, 510, 610, 710, 810, 910}
CODIGOS = {(10, 4): -1, (10, 3): -2, (110, 1): 1, (110, 2): 2, (310, 1): 9, (165, 1): 1}
DATE_TEXT = ["2018-03-01", "2018-3-1", "2018-07-15", "01/03/2018", "2018-02-30", "9999-12-31",
             "NA", "", "sin dato", None]
BIRTH_TEXT = ["2015-03-31", "2015-04-01", "2010-05-10", "2016-02-29", "2004-1-9", "1900-01-01",
              "2010-02-30", "", None]
RETIRO_TEXT = [None, None, None, "2018-08-01", "9999-12-31", "2018-02-30", "NA", "0"]


def parse(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    if not 1677 <= y <= 2262:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def brute_force(mat, fusiones, offer):
    pairs = {(r, n) for r, n in offer}
    cands = []
    for ord_, (run, rbd, inc, ret, ens, gra, nac) in enumerate(mat):
        if parse(ret) is not None or ens not in REGULAR:
            continue
        b = parse(nac)
        if b is None or 2019 - b.year - ((b.month, b.day) > (3, 31)) < 4:
            continue
        level = CODIGOS.get((ens, gra))
        if level is None or level < -1:
            continue
        succ = [p for r, p in fusiones if r == rbd]
        for target in ([p if p is not None else rbd for p in succ] or [rbd]):
            if (target, level + 1) in pairs:
                cands.append((run, target, level + 1, parse(inc), ord_))
    best = {}
    for c in cands:
        key = (c[3] is None, -(c[3].toordinal() if c[3] else 0), -c[1], c[4])
        if c[0] not in best or key < best[c[0]][0]:
            best[c[0]] = (key, c)
    return sorted(((c[0], c[1], c[2]) for _, c in best.values()), key=repr)


record = st.tuples(
    st.sampled_from([1, 2, 3, 4, None]), st.sampled_from([100, 200, 300]),
    st.sampled_from(DATE_TEXT), st.sampled_from(RETIRO_TEXT),
    st.sampled_from([10, 110, 310, 165, 910]), st.sampled_from([1, 2, 3, 4]),
    st.sampled_from(BIRTH_TEXT))
merger = st.tuples(st.sampled_from([100, 200, 300]), st.sampled_from([100, 200, 300, None]))
pair = st.tuples(st.sampled_from([100, 200, 300]), st.sampled_from([0, 1, 2, 3, 10]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=25), st.lists(merger, max_size=4),
       st.lists(pair, min_size=1, max_size=8))
def test_roster_matches_brute_force(spark, mat, fusiones, offer):
    mat_df = spark.createDataFrame(
        [r + (i,) for i, r in enumerate(mat)],
        "sal_run long, rbd long, fecha_incorporacion string, fecha_retiro string, cod_ens long, "
        "cod_gra long, sal_fec_nac string, _ord long")
    codigos = spark.createDataFrame([(e, g, n) for (e, g), n in CODIGOS.items()],
                                    "cod_ens long, cod_gra long, cod_nivel long")
    fus = spark.createDataFrame(fusiones, "rbd long, rbd_principal long")
    off = spark.createDataFrame([(r, n, 1, 10) for r, n in offer],
                                "rbd long, cod_nivel long, cod_curso long, total_cupos long")
    got = roster_plan.build_roster(mat_df, codigos, fus, off).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(mat, fusiones, offer)
