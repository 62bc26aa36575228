"""The offer against a brute-force reading of its rules, on generated
small tables: dirty seat and specialty text, NULL shifts and annexes,
unpublished and repeated declarations, ties on the declaration id."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plazas.plans import offer as offer_plan

NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
SEATS = ["30", "0", "0.5", "28.9", "4e1", "-3", "5d", "NaN", "s/i", "", " ", None, "12"]
SPECIALTY = ["0", "", None, "999", "99", "x", "S/E", "41001", "41001.9"]
# Catalogue: (cod_curso, cod_nivel, cod_ens, cod_gra, cod_esp, cod_sede, cod_genero, cod_jor)
CATALOGUE = [
    (1, 1, 110, 1, "0", 1, 3, 1), (2, 1, 110, 1, None, 2, 3, 1), (3, 1, 110, 1, "", 1, 3, None),
    (4, 2, 110, 2, "0", 1, 3, 1), (5, 9, 310, 1, "41001", 1, 3, 1), (6, 9, 310, 1, "999", 1, 3, 2),
    (7, 9, 310, 1, "41001", 3, 3, 1),
]
ANNEXES = [{7: 2, 8: None}, {7: 3, None: 2}]


def num(text):
    if text is None or not re.fullmatch(NUMBER, text):
        return None
    return float(text)


def catalogue_key(esp):
    n = num(esp)
    return math.trunc(n) if n is not None else 0


def brute_force(log, ficha, annex, schools):
    published = {i for _, i, flag in log if flag == 1 and i is not None}
    catalogue = {(e, g, catalogue_key(esp), s, gen, jor): (curso, nivel)
                 for curso, nivel, e, g, esp, s, gen, jor in CATALOGUE}
    best = {}
    for ord_, (rbd, idl, ann, ens, gra, esp, alu, jor, seats) in enumerate(ficha):
        if idl not in published:
            continue
        sede = annex.get(ann) if ann in annex else None
        sede = 1 if sede is None else sede
        cupos = num(seats)
        if cupos is None or not cupos > 0:
            continue
        e = num(esp)
        e = 0.0 if e in (99.0, 999.0, 9999.0, 99999.0) else e
        e = math.trunc(e) if e is not None else 0
        course = catalogue.get((ens, gra, e, sede, alu, jor))
        if course is None or rbd not in schools:
            continue
        key = (rbd, course[1], course[0])
        if key not in best or (idl, ord_) > best[key][0]:
            best[key] = ((idl, ord_), math.trunc(cupos))
    return sorted((k + (v[1],) for k, v in best.items()), key=repr)


line = st.tuples(
    st.sampled_from([100, 200, 300]), st.sampled_from([1, 2, 3, None]),
    st.sampled_from([None, 7, 8, 9]), st.sampled_from([110, 310]), st.sampled_from([1, 2]),
    st.sampled_from(SPECIALTY), st.just(3), st.sampled_from([1, 2, None]), st.sampled_from(SEATS))
log_row = st.tuples(st.sampled_from([100, 200]), st.sampled_from([1, 2, 3, None]),
                    st.sampled_from([0, 1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(log_row, min_size=1, max_size=8), st.lists(line, min_size=1, max_size=25),
       st.sampled_from(ANNEXES))
def test_offer_matches_brute_force(spark, log, ficha, annex):
    schools = {100, 200}
    frames = {
        "log": spark.createDataFrame([(r, i, "2018-06-01", f) for r, i, f in log],
                                     "rbd long, id_log_cupo long, fecha_ultima_actualizacion string, "
                                     "cargado_vitrina long"),
        "ficha": spark.createDataFrame(
            [r + (i,) for i, r in enumerate(ficha)],
            "rbd long, id_log_cupo long, id_sede_anexo long, cod_ens long, cod_gra long, "
            "cod_esp string, tipo_alumnado long, tipo_jornada long, total_cupos string, _ord long"),
        "anexo": spark.createDataFrame(list(annex.items()), "id_anexo long, n_correlativo long"),
        "admi": spark.createDataFrame(CATALOGUE, "cod_curso long, cod_nivel long, cod_ens long, "
                                      "cod_gra long, cod_esp string, cod_sede long, "
                                      "cod_genero long, cod_jor long"),
        "coles": spark.createDataFrame([(s,) for s in schools], "rbd long"),
    }
    got = offer_plan.build_offer(**frames).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(log, ficha, annex, schools)
