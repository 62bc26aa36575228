"""A small hand-worked case: one row per rule, expected results derived by
hand from the rules. All rows are made up for the test."""

LOG = [  # rbd, id_log_cupo, fecha_ultima_actualizacion, cargado_vitrina
    (100, 1, "2018-06-01 09:00:00", 1),
    (100, 1, "2018-06-02 09:00:00", 0),   # unpublished later but still counts
    (100, 2, "2018-05-01 09:00:00", 1),   # higher id with an earlier time
    (200, 3, "sin fecha", 1),             # a bad time does not matter
    (200, 4, "2018-06-01 09:00:00", 0),   # never published
    (300, 5, "2018-06-01 09:00:00", 1),
]
LOG_SCHEMA = "rbd long, id_log_cupo long, fecha_ultima_actualizacion string, cargado_vitrina long"

FICHA = [  # rbd, id_log_cupo, id_sede_anexo, cod_ens, cod_gra, cod_esp, tipo_alumnado, tipo_jornada, total_cupos
    (100, 2, None, 110, 2, "999", 3, 1, "35"),    # sentinel becomes 0, the higher id wins
    (100, 1, None, 110, 2, "0", 3, 1, "30"),      # superseded
    (100, 1, None, 10, 5, None, 3, 1, "20"),      # survives the zero below
    (100, 2, None, 10, 5, "0", 3, 1, "0"),        # no seats
    (100, 2, None, 110, 3, "0", 3, None, "15"),   # NULL shift matches NULL
    (100, 2, None, 110, 4, "0", 3, 1, "0.5"),     # passes the filter, written as 0
    (200, 3, 7, 110, 2, "0", 3, 1, "40"),         # campus 2
    (200, 3, 8, 110, 3, "0", 3, 1, "25"),         # unknown annex gives campus 1, loses the tie
    (200, 3, 8, 110, 3, "0", 3, 1, "28.9"),       # stored last wins
    (200, 3, None, 110, 4, "0", 3, 1, "s/i"),     # seats not numeric
    (200, 4, None, 110, 4, "0", 3, 1, "30"),      # not published
    (200, 3, None, 110, 8, "0", 3, 1, "30"),      # not in the catalogue
    (300, 5, None, 110, 2, "0", 3, 1, "30"),      # school not participating
]
FICHA_SCHEMA = ("rbd long, id_log_cupo long, id_sede_anexo long, cod_ens long, cod_gra long, "
                "cod_esp string, tipo_alumnado long, tipo_jornada long, total_cupos string")

ANEXO = [(7, 2)]
ANEXO_SCHEMA = "id_anexo long, n_correlativo long"

ADMI = [  # cod_curso, cod_nivel, cod_ens, cod_gra, cod_esp, cod_sede, cod_genero, cod_jor
    (1005, 0, 10, 5, None, 1, 3, 1),
    (1102, 2, 110, 2, "0", 1, 3, 1),
    (2102, 2, 110, 2, "0", 2, 3, 1),
    (1103, 3, 110, 3, "0", 1, 3, 1),
    (9103, 3, 110, 3, "0", 1, 3, None),
    (1104, 4, 110, 4, "0", 1, 3, 1),
]
ADMI_SCHEMA = ("cod_curso long, cod_nivel long, cod_ens long, cod_gra long, cod_esp string, "
               "cod_sede long, cod_genero long, cod_jor long")

COLES = [(100, "Escuela Ñandú"), (200, "Liceo Peñón")]
COLES_SCHEMA = "rbd long, nombre string"

EXPECTED_OFFER = [
    (100, 0, 1005, 20), (100, 2, 1102, 35), (100, 4, 1104, 0), (100, 3, 9103, 15),
    (200, 3, 1103, 28), (200, 2, 2102, 40),
]

CODIGOS = [(10, 3, -2), (10, 4, -1), (110, 1, 1), (110, 2, 2), (110, 8, 8), (165, 1, 1)]
CODIGOS_SCHEMA = "cod_ens long, cod_gra long, cod_nivel long"

FUSIONES = [(150, 100), (140, 150), (160, 100), (160, 200)]
FUSIONES_SCHEMA = "rbd long, rbd_principal long"

MATRICULA = [  # sal_run, rbd, fecha_incorporacion, fecha_retiro, cod_ens, cod_gra, sal_fec_nac, cod_region, tipo_dependencia
    (1, 100, "2018-03-01", None, 110, 1, "2011-05-10", 13, 1),          # plain case
    (2, 100, "2018-03-01", "2018-08-01", 110, 1, "2011-05-10", 13, 1),  # withdrawn
    (3, 100, "2018-03-01", "01/08/2018", 110, 1, "2011-05-10", 13, 2),  # bad withdrawal date: active
    (4, 100, "2018-03-01", None, 165, 1, "1990-01-01", 13, 1),          # not regular education
    (5, 100, "2018-03-01", None, 10, 4, "2015-03-31", 13, 1),           # turns 4 on the cutoff
    (6, 100, "2018-03-01", None, 10, 4, "2015-04-01", 13, 1),           # one day too young
    (7, 100, "2018-03-01", None, 10, 3, "2014-12-01", 13, 1),           # level below -1
    (8, 150, "2018-03-01", None, 110, 1, "2011-05-10", 5, 3),           # school merged into 100
    (9, 140, "2018-03-01", None, 110, 1, "2011-05-10", 5, 3),           # one hop ends at 150, no offer
    (10, 100, "2018-03-01", None, 110, 8, "2004-02-29", 13, 1),         # next level not offered
    (11, 200, "2018-03-01", None, 110, 2, "2010-05-10", 8, 3),          # older record
    (11, 100, "2018-07-01", None, 110, 1, "2010-05-10", 13, 1),         # newer record wins
    (12, 100, "2018-03-01", None, 110, 1, "2011-05-10", 13, 1),         # same date
    (12, 200, "2018-03-01", None, 110, 1, "2011-05-10", 8, 3),          # higher school wins
    (13, 100, "2018-03-01", None, 110, 1, "2011-05-10", 13, 1),         # older but has a place
    (13, 300, "2018-07-01", None, 110, 1, "2011-05-10", 8, 3),          # newer with no offer
    (14, 200, None, None, 110, 1, "2011-05-10", 8, 3),                  # NULL date loses
    (14, 100, "2018-03-01", None, 110, 1, "2011-05-10", 13, 1),         # wins
    (15, 100, "2018-03-01", None, 110, 1, None, 13, 1),                 # no birth date
    (16, 100, "2018-03-01", None, 110, 9, "2004-01-01", 13, 1),         # unknown grade
    (17, 200, "2018-03-01", None, 110, 2, "2010-05-10", 99, 9),         # first stored wins, unknown codes
    (17, 200, "2018-03-01", None, 110, 1, "2010-05-10", 8, 3),          # loses the tie
    (18, 160, "2018-03-01", None, 110, 1, "2011-05-10", 5, 3),          # two successors, higher wins
]
MATRICULA_SCHEMA = ("sal_run long, rbd long, fecha_incorporacion string, fecha_retiro string, "
                    "cod_ens long, cod_gra long, sal_fec_nac string, cod_region long, "
                    "tipo_dependencia long")

EXPECTED_ROSTER = [
    (1, 100, 2), (3, 100, 2), (5, 100, 0), (8, 100, 2), (11, 100, 2), (12, 200, 2),
    (13, 100, 2), (14, 100, 2), (17, 200, 3), (18, 200, 2),
]
EXPECTED_FUNNEL = [23, 21, 15, 10]
EXPECTED_REGIONS = {13: ("Metropolitana", 6), 5: ("Valparaíso", 2), 8: ("Biobío", 1), 99: (None, 1)}
EXPECTED_ADMINISTRATION = {"Municipal": 6, "Part. Subvencionado": 3}


def frame(spark, rows, schema, ordered=False):
    """DataFrame of ``rows``; with ``ordered`` the list position is the
    stored ordinal ``_ord``."""
    if ordered:
        rows = [tuple(r) + (i,) for i, r in enumerate(rows)]
        schema = schema + ", _ord long"
    return spark.createDataFrame(rows, schema)


def offer_frames(spark):
    return {
        "log": frame(spark, LOG, LOG_SCHEMA),
        "ficha": frame(spark, FICHA, FICHA_SCHEMA, ordered=True),
        "anexo": frame(spark, ANEXO, ANEXO_SCHEMA),
        "admi": frame(spark, ADMI, ADMI_SCHEMA),
        "coles": frame(spark, COLES, COLES_SCHEMA),
    }


def roster_frames(spark, offer_rows=EXPECTED_OFFER):
    return {
        "mat": frame(spark, MATRICULA, MATRICULA_SCHEMA, ordered=True),
        "codigos": frame(spark, CODIGOS, CODIGOS_SCHEMA),
        "fusiones": frame(spark, FUSIONES, FUSIONES_SCHEMA),
        "offer": spark.createDataFrame(offer_rows, "rbd long, cod_nivel long, cod_curso long, total_cupos long"),
    }
