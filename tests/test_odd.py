"""The small table copy with NULLs, repeated rows and repeated keys, when
it is present beside the scale folders."""

import os

import pytest

from plazas.operators import LookupKeyError
from plazas.plans import audits, offer, reports, roster


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table copy")
    return path


def test_offer_refuses_repeated_catalogue_keys(spark, odd):
    assert audits.check_catalogue_keys(spark, odd).count() > 0
    with pytest.raises(LookupKeyError, match="admi_curso"):
        offer.course_offer(spark, odd)


def test_roster_and_reports_run(spark, odd):
    r = roster.guaranteed_roster(spark, odd)
    assert r.groupBy("sal_run").count().where("count > 1").isEmpty()
    funnel = [x["registros"] for x in reports.attrition_funnel(spark, odd).orderBy("stage").collect()]
    assert funnel == sorted(funnel, reverse=True) and funnel[3] == r.count()


def test_missing_ordinal_is_reported(spark, odd):
    from plazas.sources.tables import TableFolder

    t = TableFolder(spark, odd)
    with pytest.raises(ValueError, match="_ord"):
        roster.build_roster(t.table("matricula"), t.table("codigos_nivel"), t.table("fusiones"),
                            t.table("oferta_test"))
