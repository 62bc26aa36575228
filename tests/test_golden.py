"""The hand-worked case through the offer, the roster and the reports."""

from pyspark.sql import functions as F

from plazas.plans import offer as offer_plan
from plazas.plans import reports
from plazas.plans import roster as roster_plan
from tests import golden


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_offer(spark):
    got = offer_plan.build_offer(**golden.offer_frames(spark))
    assert rows(got) == sorted(golden.EXPECTED_OFFER)
    assert [f.dataType.simpleString() for f in got.schema] == ["bigint"] * 4


def test_offer_sorted_order(spark):
    got = offer_plan.build_offer(**golden.offer_frames(spark)).orderBy("rbd", "cod_curso").collect()
    assert [tuple(r) for r in got] == golden.EXPECTED_OFFER


def test_roster(spark):
    got = roster_plan.build_roster(**golden.roster_frames(spark))
    assert rows(got) == sorted(golden.EXPECTED_ROSTER)


def test_chained_roster_uses_the_built_offer(spark):
    offer = offer_plan.build_offer(**golden.offer_frames(spark))
    frames = golden.roster_frames(spark)
    frames["offer"] = offer
    assert rows(roster_plan.build_roster(**frames)) == sorted(golden.EXPECTED_ROSTER)


def test_funnel(spark):
    got = reports.funnel(**golden.roster_frames(spark)).orderBy("stage").collect()
    assert [r["registros"] for r in got] == golden.EXPECTED_FUNNEL
    assert got[0]["filtro"] == "1. Matrícula Bruta 2018"


def test_region_and_administration_reports(spark):
    extra = ("cod_region", "tipo_dependencia")
    attrs = roster_plan.build_roster(**golden.roster_frames(spark), extra=extra)
    regions = {r["cod_region"]: (r["region"], r["estudiantes"])
               for r in reports.by_region(attrs).collect()}
    # The NULL-region student is not in the region report; unknown code 99 keeps its row.
    assert regions == golden.EXPECTED_REGIONS
    admin = {r["dependencia"]: r["total"] for r in reports.by_administration(attrs).collect()}
    assert admin == golden.EXPECTED_ADMINISTRATION


def test_min_level_rule_isolated(spark):
    """Lowering the minimum level admits student 7 once level -1 is offered."""
    import dataclasses

    from plazas.rules import RULES

    rules = dataclasses.replace(RULES, min_level=-2)
    frames = golden.roster_frames(spark, golden.EXPECTED_OFFER + [(100, -1, 1004, 10)])
    got = roster_plan.build_roster(**frames, rules=rules)
    assert (7, 100, -1) in rows(got)


def test_null_student_ids_form_one_group(spark):
    frames = golden.roster_frames(spark)
    mat = frames["mat"]
    nulls = mat.where(F.col("sal_run").isin(1, 12)).withColumn("sal_run", F.lit(None).cast("long"))
    frames["mat"] = mat.unionByName(nulls.withColumn("_ord", F.col("_ord") + 100))
    got = roster_plan.build_roster(**frames)
    assert got.where(F.col("sal_run").isNull()).count() == 1


def test_jobs_write_their_outputs(spark, tmp_path):
    """Offer and roster jobs over a folder of Parquet tables: key check,
    pipe-separated UTF-8 output with header, counts."""
    from plazas.plans import files
    from plazas.sources.delimited import read_written

    folder = tmp_path / "tables"
    frames = {**golden.offer_frames(spark), **golden.roster_frames(spark)}
    names = {"log": "log_cupo", "ficha": "ficha_cupo", "anexo": "anexo_sede", "admi": "admi_curso",
             "coles": "coles", "mat": "matricula", "codigos": "codigos_nivel",
             "fusiones": "fusiones", "offer": "oferta_test"}
    for key, name in names.items():
        df = frames[key]
        if "_ord" in df.columns:
            df = df.orderBy("_ord").drop("_ord").coalesce(1)
        df.write.parquet(str(folder / f"{name}.parquet"))
    out = tmp_path / "out"
    assert files.run_offer(spark, str(folder), str(out / "offer")) == 6
    counts = files.run_roster(spark, str(folder), str(out / "roster"))
    assert counts == {"enrolment_raw": 23, "enrolment_candidates": 15, "roster": 10}
    back = read_written(spark, str(out / "roster"))
    assert back.columns == ["sal_run", "rbd_2019", "cod_nivel_2019"]
    assert sorted(tuple(int(v) for v in r) for r in back.collect()) == sorted(golden.EXPECTED_ROSTER)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((out / "offer").glob("part-*")))
    assert text.splitlines()[0] == "rbd|cod_nivel|cod_curso|total_cupos"


def test_command_line(spark, tmp_path):
    """The command-line entry writes the offer and both rosters."""
    from plazas.__main__ import main
    from plazas.sources.delimited import read_written

    folder = tmp_path / "tables"
    frames = {**golden.offer_frames(spark), **golden.roster_frames(spark)}
    names = {"log": "log_cupo", "ficha": "ficha_cupo", "anexo": "anexo_sede", "admi": "admi_curso",
             "coles": "coles", "mat": "matricula", "codigos": "codigos_nivel",
             "fusiones": "fusiones", "offer": "oferta_test"}
    for key, name in names.items():
        df = frames[key]
        if "_ord" in df.columns:
            df = df.orderBy("_ord").drop("_ord").coalesce(1)
        df.write.parquet(str(folder / f"{name}.parquet"))
    assert main(["offer", "--tables", str(folder), "--out", str(tmp_path / "offer")], spark) == 0
    assert main(["roster", "--tables", str(folder), "--out", str(tmp_path / "r1")], spark) == 0
    assert main(["roster", "--tables", str(folder), "--out", str(tmp_path / "r2"), "--built-offer"],
                spark) == 0
    assert read_written(spark, str(tmp_path / "offer")).count() == 6
    for out in ("r1", "r2"):
        got = sorted(tuple(int(v) for v in r) for r in read_written(spark, str(tmp_path / out)).collect())
        assert got == sorted(golden.EXPECTED_ROSTER)
