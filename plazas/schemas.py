"""Declared schemas of the raw extracts, for readers that must not infer
(streaming sources, typed scans). Every id and code is a bigint; text the
jobs parse is kept as a string."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, LongType() if kind == "bigint" else StringType(), True))
    return StructType(fields)


MATRICULA = _schema(
    "sal_run bigint, agno bigint, rbd bigint, fecha_incorporacion string, fecha_retiro string, "
    "cod_ens bigint, cod_gra bigint, sal_fec_nac string, gen_alu bigint, cod_region bigint, "
    "cod_com_rbd bigint, tipo_dependencia bigint")
MATRICULA_2019 = _schema(
    "sal_run bigint, agno bigint, rbd bigint, fecha_incorporacion string, fecha_retiro string, "
    "cod_ens bigint, cod_gra bigint")
LOG_CUPO = _schema(
    "rbd bigint, id_log_cupo bigint, fecha_ultima_actualizacion string, cargado_vitrina bigint")
FICHA_CUPO = _schema(
    "rbd bigint, id_log_cupo bigint, id_sede_anexo bigint, cod_ens bigint, cod_gra bigint, "
    "cod_esp string, tipo_alumnado bigint, tipo_jornada bigint, total_cupos string")
ANEXO_SEDE = _schema("id_anexo bigint, rbd bigint, n_correlativo bigint, nom_anexo string")
ADMI_CURSO = _schema(
    "cod_curso bigint, cod_nivel bigint, cod_ens bigint, cod_gra bigint, cod_esp string, "
    "cod_sede bigint, cod_genero bigint, cod_jor bigint, nom_curso string")
CODIGOS_NIVEL = _schema("cod_ens bigint, cod_gra bigint, cod_nivel bigint, desc_grado string")
COLES = _schema("rbd bigint, nom_rbd string, cod_region bigint, cod_depe bigint, cod_com bigint")
FUSIONES = _schema("rbd bigint, rbd_principal bigint")
OFERTA = _schema("rbd bigint, cod_nivel bigint, cod_curso bigint, total_cupos bigint")

SCHEMAS = {
    "matricula": MATRICULA,
    "matricula_2019": MATRICULA_2019,
    "log_cupo": LOG_CUPO,
    "ficha_cupo": FICHA_CUPO,
    "anexo_sede": ANEXO_SEDE,
    "admi_curso": ADMI_CURSO,
    "codigos_nivel": CODIGOS_NIVEL,
    "coles": COLES,
    "fusiones": FUSIONES,
    "oferta_test": OFERTA,
}
