"""Near matches, place uptake and gender intake against plain-Python
readings of their rules, on made-up rows."""

import random

import pytest

from plazas.operators import LookupKeyError
from plazas.operators.near_matches import nearly_equal
from plazas.plans.followup import level_progression, place_uptake, places_without_course


def test_near_matches_equal_comparing_every_pair(spark):
    pick = random.Random(2)
    value = lambda: pick.choice([None, 1, 2, 3])
    partners = [(value(), value(), value()) for _ in range(25)]
    rows = {(value(), value(), value()) for _ in range(40)} - set(partners)
    expected = set()
    for row in rows:
        near = [[k for k, a, b in zip("abc", row, partner, strict=True) if a != b] for partner in partners]
        hints = {(*row, k, near.count([k])) for k in "abc" if [k] in near}
        expected |= hints or {(*row, None, 0)}
    schema = "a long, b long, c long"
    found = nearly_equal(spark.createDataFrame(sorted(rows, key=str), schema),
                         spark.createDataFrame(partners, schema), ["a", "b", "c"], "wrong", "n")
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()


LEVELS = [(110, g, g) for g in (1, 2, 3)]


def test_each_place_is_in_one_class(spark):
    pick = random.Random(4)
    roster = [(run, pick.randrange(3), pick.choice([1, 2])) for run in range(60)] + [(None, 1, 1)]
    later = [(pick.choice([None, *range(50)]), pick.randrange(3), 110, pick.choice([1, 2, 9])) for _ in range(80)] * 2
    expected = {}
    for run, school, level in roster:
        if run is None:
            continue
        own = [(rbd, grade) for student, rbd, _, grade in later if student == run]
        place = (0 if (school, level) in own else 1 if school in [rbd for rbd, _ in own] else 2 if own else 3)
        row = expected.setdefault((school, level), [0] * 5)
        row[0] += 1
        row[1 + place] += 1
    inputs = (spark.createDataFrame(roster, "sal_run long, rbd_2019 long, cod_nivel_2019 long"),
              spark.createDataFrame(later, "sal_run long, rbd long, cod_ens long, cod_gra long"))
    levels = "cod_ens long, cod_gra long, cod_nivel long"
    found = place_uptake(*inputs, spark.createDataFrame(LEVELS, levels)).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in found} == expected
    assert all(r.garantizados == r.tomados + r.otro_nivel + r.otro_colegio + r.sin_matricula for r in found)
    with pytest.raises(LookupKeyError, match="codigos_nivel"):
        place_uptake(*inputs, spark.createDataFrame(LEVELS + LEVELS[:1], levels))


def test_places_whose_courses_admit_nobody_of_that_gender(spark):
    # Course 9 is missing from the catalogue; 5 has no intake.
    catalogue = [(1, 1), (2, 2), (3, 3), (4, 2), (5, None)]
    offer = {(10, 1): [1], (10, 2): [2, 4], (10, 3): [1, 2], (10, 4): [1, 3], (10, 5): [2, 9], (10, 6): [2, 5], (10, 7): [4]}
    roster = [(100 * level + gender, 10, level, gender) for level in range(1, 8) for gender in (0, 1, 2)] + [(None, 10, 7, 1)]
    intake = dict(catalogue)
    expected = {(*row, len(offer[row[1:3]])) for row in roster if row[3] in (1, 2)
                and all(intake.get(c) in (1, 2) and intake[c] != row[3] for c in offer[row[1:3]])}
    found = places_without_course(
        spark.createDataFrame(roster, "sal_run long, rbd_2019 long, cod_nivel_2019 long, gen_alu long"),
        spark.createDataFrame([(*k, c) for k, own in offer.items() for c in own], "rbd long, cod_nivel long, cod_curso long"),
        spark.createDataFrame(catalogue, "cod_curso long, cod_genero long"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) == 4


def test_level_progression_broadcasts_no_students(spark, sf001):
    plan = level_progression(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [sal_run" in plan and "BroadcastHashJoin [sal_run" not in plan
