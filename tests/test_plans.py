"""Physical plan shape of the main jobs."""

from plazas.plans import offer as offer_plan
from plazas.plans import roster as roster_plan


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_roster_plan(spark, sf001):
    text = plan_text(roster_plan.guaranteed_roster(spark, sf001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEval" not in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    # Filters reach the enrolment scan; lookups are broadcast; the enrolment
    # rows cross the network once, cut to one row per student and task first.
    assert "PushedFilters: [In(cod_ens" in text
    assert text.count("BroadcastHashJoin") == 3
    assert text.count("WindowGroupLimit") == 2
    enrolment_exchanges = [line for line in text.splitlines()
                           if "Exchange hashpartitioning(sal_run" in line]
    assert len(enrolment_exchanges) == 1


def test_offer_plan(spark, sf001):
    text = plan_text(offer_plan.course_offer(spark, sf001))
    assert "PythonUDF" not in text and "NestedLoopJoin" not in text
    assert "WindowGroupLimit" in text
    assert text.count("BroadcastHashJoin") >= 4
