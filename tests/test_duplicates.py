"""Counts of repeated rows."""

from plazas.operators import checks, count_duplicates
from plazas.plans.audits import duplicate_counts


def test_whole_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(checks, "ROWS_PER_TASK", 10)
    rows = [(i % 40, None if i % 3 else "x") for i in range(200)] + [(None, None)] * 5
    counted = count_duplicates(spark.createDataFrame(rows, "a long, b string"))
    assert counted.first().duplicates == len(rows) - len(set(rows))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "21), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 1


def test_duplicate_counts_of_tables_hold_few_rows_at_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(checks, "ROWS_PER_TASK", 1_000)
    plan = duplicate_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # All columns of the enrolments, the course lines and the declaration log.
    assert plan.count("REPARTITION_BY_NUM") == 3
