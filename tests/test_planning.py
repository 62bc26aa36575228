"""The review of the merger list, on made-up rows."""

import random

from plazas.plans.planning import merger_list_review, school_moves


def test_merger_review_equals_plain_python(spark):
    pick = random.Random(3)
    active = [(pick.choice([None, *range(60)]), pick.randrange(5)) for _ in range(90)] * 2
    later = [(pick.choice([None, *range(70)]), run % 4 + 3) for run in range(120)] * 2
    mergers = [(0, 3), (0, 3), (1, 1), (2, None), (3, 9), (77, 78)]
    expected = set()
    listed = {(a, b) for a, b in mergers if b is not None and a != b}
    for a, b in listed | {(a, b) for _, a in active for _, b in later if a != b}:
        students = {run for run, school in active if school == a} & {run for run, _ in later} - {None}
        moved, stayed = (len({run for run, school in later if school == x} & students) for x in (b, a))
        seen = moved * 2 > len(students)
        if seen or (a, b) in listed:
            state = "no_listada" if (a, b) not in listed else "confirmada" if seen else "no_observada"
            expected.add((a, b, len(students), moved, stayed, state))
    schema = "sal_run long, rbd long"
    found = school_moves(spark.createDataFrame(active, schema), spark.createDataFrame(later, schema),
                         spark.createDataFrame(mergers, "rbd long, rbd_principal long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_merger_review_never_broadcasts_students(spark, sf001):
    plan = merger_list_review(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [sal_run" in plan and "BroadcastHashJoin [sal_run" not in plan
