"""Each query that has a DuckDB statement beside its code returns the same
rows as that statement over the sf0.01 tables."""

import math
from pathlib import Path

import duckdb
import pytest

from plazas.plans import audits, estimates, files, followup, mergers, offer, planning, reports, roster

SQL_FOLDER = Path(offer.__file__).parent / "sql"
TABLES = ("matricula", "log_cupo", "ficha_cupo", "anexo_sede", "admi_curso", "codigos_nivel",
          "coles", "fusiones", "oferta_test", "matricula_2019")
MODULES = (offer, roster, reports, audits, mergers, estimates, files, followup, planning)
RENAMED = {"candidate_places": roster.candidate_places_query}


def query_function(name):
    if name in RENAMED:
        return RENAMED[name]
    for m in MODULES:
        if callable(getattr(m, name, None)):
            return getattr(m, name)
    raise LookupError(name)


def normalise(rows):
    def v(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 9)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_FOLDER.glob("*.sql")))
def test_query_matches_sql(spark, sf001, duck, name):
    got = query_function(name)(spark, sf001).collect()
    want = duck.execute((SQL_FOLDER / f"{name}.sql").read_text()).fetchall()
    assert normalise(got) == normalise(want)
