"""Delimited files: separators, headers, missing tokens, typing, order.
Files are written by the tests with made-up rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plazas.plans import files
from plazas.plans import roster as roster_plan
from plazas.sources.delimited import (
    DelimitedFileError,
    detect_separator,
    inspect_file,
    preview,
    read_delimited,
    read_written,
    write_delimited,
    written_lines,
)
from plazas.sources.tables import ORDINAL
from tests import golden


def write(folder, name, text, encoding="latin-1"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="plazas-test-")


def test_separator_is_first_that_splits_header(spark, folder):
    assert detect_separator(spark, write(folder, "a.csv", "a|b\n1|2\n")) == "|"
    assert detect_separator(spark, write(folder, "b.csv", "a;b,c\n1;2,3\n")) == ";"
    assert detect_separator(spark, write(folder, "c.csv", "a,b\n1,2\n")) == ","
    one = write(folder, "d.csv", "only\n1\n")
    with pytest.raises(DelimitedFileError, match="d.csv"):
        detect_separator(spark, one)
    with pytest.raises(DelimitedFileError, match="missing.csv"):
        detect_separator(spark, os.path.join(folder, "missing.csv"))


def test_single_column_file_is_read_when_its_column_is_named(spark, folder):
    path = write(folder, "one.csv", "Only\n1\n2\n")
    assert sorted(r.only for r in read_delimited(spark, path, ["only"], integers=["only"]).collect()) == [1, 2]
    with pytest.raises(DelimitedFileError, match="other"):
        read_delimited(spark, path, ["other"])
    with pytest.raises(DelimitedFileError, match="no separator"):
        read_delimited(spark, path)


def test_headers_are_normalised_and_collisions_fail(spark, folder):
    path = write(folder, "coles.csv", "RBD , Nombre\n100,Escuela Ñandú\n200,  Liceo Peñón \n")
    df = read_delimited(spark, path, integers=["rbd"])
    assert df.columns == ["rbd", "nombre"]
    # Latin-1 decoding keeps accents; blanks around values are kept.
    assert sorted(tuple(r) for r in df.collect()) == [(100, "Escuela Ñandú"), (200, "  Liceo Peñón ")]
    clash = write(folder, "clash.csv", "rbd, RBD \n1,2\n")
    with pytest.raises(DelimitedFileError, match="normalise"):
        read_delimited(spark, clash)


def test_missing_tokens_and_typed_columns(spark, folder):
    text = "id|t\n1|NA\n2|\n3|null\n4| \n5|\"\"\n6|x\n|N/A\n"
    path = write(folder, "t.csv", text)
    got = sorted(read_delimited(spark, path, integers=["id"]).collect(), key=lambda r: (r[0] is None, r[0]))
    assert [(r["id"], r["t"]) for r in got] == [
        (1, None), (2, None), (3, None), (4, " "), (5, None), (6, "x"), (None, None)]
    raw = read_delimited(spark, path, missing_tokens=None).where("id = '5'").collect()
    assert raw[0]["t"] == ""  # a quoted empty field is the empty string
    bad = write(folder, "bad.csv", "rbd|x\n12|a\nabc|b\n")
    with pytest.raises(Exception, match="non-integer"):
        read_delimited(spark, bad, integers=["rbd"]).collect()
    with pytest.raises(DelimitedFileError, match="lacks column"):
        read_delimited(spark, path, columns=["id", "nope"])


def test_scan_parses_only_the_wanted_columns(spark, folder):
    path = write(folder, "wide.csv", "a|b|c|d\n" + "1|x|y|z\n" * 50)
    df = read_delimited(spark, path, columns=["c", "a"], integers=["a"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<a:string,c:string>" in plan
    assert {tuple(r) for r in df.collect()} == {("y", 1)} and df.count() == 50


@pytest.mark.parametrize(("row", "width"), [
    ("1|2", 2), ("1|2|3", 3), ('"1|2"|3', 2), ('"a ""b|"" c"|""', 2), ('5" pipe|x', 2), ('say "a|b" now|c', 3),
    ('"a|b', None), ("ñ|é", 2), ('""|""|""', 3)])
def test_rows_that_do_not_fit_the_header_fail(spark, folder, row, width):
    path = write(folder, "w.csv", f"a|b\n1|2\n{row}\n\n3|4\n")
    if width == 2:
        assert inspect_file(spark, path).rows == 3
        assert read_delimited(spark, path, columns=["b"], missing_tokens=None).count() == 3
    else:
        with pytest.raises(DelimitedFileError, match="w.csv"):
            read_delimited(spark, path, columns=["a"])


def test_line_breaks_in_one_file_only_cost_that_file_its_splits(spark, folder):
    plain = inspect_file(spark, write(folder, "plain.csv", 'a|b\n1|"x"\n'))
    broken = inspect_file(spark, write(folder, "broken.csv", 'a|b\n1|"x\ny"\n2|z\n'))
    assert (plain.multiline, plain.rows) == (False, 1) and (broken.multiline, broken.rows) == (True, 2)


def test_written_lines_are_numbered_over_all_parts(spark, folder):
    out = os.path.join(folder, "lines")
    write_delimited(spark.range(500).selectExpr("id", "if(id % 9 = 0, null, id) AS v").repartition(7), out,
                    order=[F.col("id")])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("200b", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, written_lines(spark, out).collect())) == [
                (i + 1, f"{i}|{'' if i % 9 == 0 else i}") for i in range(500)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quoted_separators_and_quotes(spark, folder):
    path = write(folder, "q.csv", 'a|b\n1|"x|y"\n2|"say ""hi"""\n')
    got = dict((r["a"], r["b"]) for r in read_delimited(spark, path).collect())
    assert got == {"1": "x|y", "2": 'say "hi"'}


def test_stored_order_survives_any_split(spark, folder):
    lines = "".join(f"{i % 7}|{i}|r{i}\n" for i in range(3000))
    path = write(folder, "m.csv", "sal_run|rbd|fecha_incorporacion\n" + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            df = read_delimited(spark, path, integers=["sal_run", "rbd"], ordered=True)
            first = {r["sal_run"]: r["rbd"] for r in files.first_record_per_student(df).collect()}
            assert first == {k: k for k in range(7)}
            order = [r["rbd"] for r in df.orderBy(ORDINAL).select("rbd").collect()]
            assert order == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_preview_takes_first_lines(spark, folder):
    path = write(folder, "p.csv", "A|B\n" + "".join(f"{i}|v{i}\n" for i in range(9)))
    got = preview(spark, path, 5).collect()
    assert [(r["line"], r["a"], r["b"]) for r in got] == [(i + 1, str(i), f"v{i}") for i in range(5)]


def test_sink_roundtrip_keeps_text(spark, folder):
    rows = [(1, "Ñuñoa  "), (2, "  ÁÉÍÓÚ"), (3, ""), (4, None), (5, 'a|b "c"'), (6, "x" * 500)]
    df = spark.createDataFrame(rows, "rbd long, nom string")
    out = os.path.join(folder, "out")
    write_delimited(df, out)
    write_delimited(df, out)  # overwriting
    back = read_written(spark, out)
    assert sorted((int(r["rbd"]), r["nom"]) for r in back.collect()) == rows


def test_full_run_from_files(spark, folder):
    """The golden case as delimited files through the file-to-file run."""
    def csv(name, header, rows, sep):
        def cell(v):
            return "" if v is None else str(v)
        body = "".join(sep.join(cell(v) for v in r) + "\n" for r in rows)
        return write(folder, name, header + "\n" + body)

    paths = {
        "log_cupo": csv("log.csv", "rbd|id_log_cupo|fecha_ultima_actualizacion|cargado_vitrina",
                        golden.LOG, "|"),
        "ficha_cupo": csv("ficha.csv", "rbd;id_log_cupo;id_sede_anexo;cod_ens;cod_gra;cod_esp;"
                          "tipo_alumnado;tipo_jornada;total_cupos", golden.FICHA, ";"),
        "anexo_sede": csv("anexo.csv", "id_anexo,n_correlativo", golden.ANEXO, ","),
        "admi_curso": csv("admi.csv", "cod_curso;cod_nivel;cod_ens;cod_gra;cod_esp;cod_sede;"
                          "cod_genero;cod_jor", golden.ADMI, ";"),
        "coles": csv("coles.csv", "RBD , Nombre", golden.COLES, ","),
        "matricula": csv("mat.csv", "sal_run|rbd|fecha_incorporacion|fecha_retiro|cod_ens|cod_gra|"
                         "sal_fec_nac|cod_region|tipo_dependencia", golden.MATRICULA, "|"),
        "codigos_nivel": csv("cod.csv", "cod_ens,cod_gra,cod_nivel", golden.CODIGOS, ","),
        "fusiones": csv("fus.csv", "rbd,rbd_principal", golden.FUSIONES, ","),
        "oferta_test": csv("oferta.csv", "rbd|cod_nivel|cod_curso|total_cupos",
                           golden.EXPECTED_OFFER, "|"),
    }
    out = os.path.join(folder, "run")
    steps = {r["step"]: r["n_rows"] for r in files.run_files(spark, paths, out).collect()}
    assert steps == {"offer": 6, "enrolment_raw": 23, "enrolment_candidates": 15, "roster": 10}
    offer = read_written(spark, f"{out}/offer")
    assert offer.columns == ["rbd", "cod_nivel", "cod_curso", "total_cupos"]
    assert sorted(tuple(int(v) for v in r) for r in offer.collect()) == sorted(golden.EXPECTED_OFFER)
    roster = read_written(spark, f"{out}/roster")
    assert sorted(tuple(int(v) for v in r) for r in roster.collect()) == sorted(golden.EXPECTED_ROSTER)
    assert roster.columns == roster_plan.roster_columns()

    # Without a supplied offer the roster rests on the one just built.
    del paths["oferta_test"]
    again = files.run_files(spark, paths, out)
    assert {r["step"]: r["n_rows"] for r in again.collect()} == steps
    lines = [r.texto for r in written_lines(spark, f"{out}/offer").orderBy("linea").collect()]
    assert lines == ["|".join(map(str, r)) for r in sorted(golden.EXPECTED_OFFER, key=lambda r: (r[0], r[2]))]


def test_sink_roundtrip_random_text(spark, folder):
    """Made-up text with separators, quotes, blanks, accents and line breaks
    comes back unchanged; NULL and the empty string stay distinct."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list('aZ09 |;,"\\\'ñÑáé\n\t#'))
    texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12)), min_size=1, max_size=15)
    counter = iter(range(10**6))

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(texts)
    def check(values):
        rows = [(i, v) for i, v in enumerate(values)]
        out = os.path.join(folder, f"rt{next(counter)}")
        write_delimited(spark.createDataFrame(rows, "rbd long, nom string"), out)
        back = {int(r["rbd"]): r["nom"] for r in read_written(spark, out).collect()}
        assert back == dict(rows)

    check()


def test_file_ordinal_is_compact(spark, folder):
    """The stored-order column carries numbers only, so it is cheap to shuffle."""
    path = write(folder, "o.csv", "a|b\n1|x\n2|y\n")
    df = read_delimited(spark, path, ordered=True)
    assert dict(df.dtypes)[ORDINAL] == "struct<file:bigint,split:bigint,line:bigint>"


def test_integers_are_matched_once_and_before_the_missing_tokens(spark, folder):
    path = write(folder, "a.csv", "a|b\n12.0|x\n-1|x\nNA|x\n+7|x\n|x\n")
    df = read_delimited(spark, path, columns=["a"], integers=["a"])
    assert [r.a for r in df.collect()] == [12, -1, None, 7, None]
    # Each repetition costs time on every field of a large file.
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("RLIKE"), plan.count("INSET"), plan.count("regexp")) == (1, 1, 0)
    coded = read_delimited(spark, path, columns=["a"], integers=["a"], missing_tokens=["-1", "NA", ""])
    assert [r.a for r in coded.collect()] == [12, None, None, 7, None]
