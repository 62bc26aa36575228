"""Code-to-label maps of the reports and count formatting."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of Chile's sixteen regions, by official region code.
REGION_LABELS: dict[int, str] = {
    1: "Tarapacá",
    2: "Antofagasta",
    3: "Atacama",
    4: "Coquimbo",
    5: "Valparaíso",
    6: "O'Higgins",
    7: "Maule",
    8: "Biobío",
    9: "Araucanía",
    10: "Los Lagos",
    11: "Aysén",
    12: "Magallanes",
    13: "Metropolitana",
    14: "Los Ríos",
    15: "Arica y Parinacota",
    16: "Ñuble",
}

# Labels of the school administration types; codes 1 and 2 share a label.
ADMINISTRATION_LABELS: dict[int, str] = {
    1: "Municipal",
    2: "Municipal",
    3: "Part. Subvencionado",
    4: "Part. Pagado",
    5: "Adm. Delegada",
    6: "Slep",
}


def _map_label(c: Column | str, labels: dict[int, str]) -> Column:
    code = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*chain.from_iterable(
        (F.lit(k).cast("long"), F.lit(v)) for k, v in labels.items()))
    return F.try_element_at(mapping, code.cast("long"))


def region_label(c: Column | str) -> Column:
    """Region name of a code; unknown codes and NULL give NULL."""
    return _map_label(c, REGION_LABELS)


def administration_label(c: Column | str) -> Column:
    """Administration label of a code; unknown codes and NULL give NULL."""
    return _map_label(c, ADMINISTRATION_LABELS)


def format_count(c: Column | str) -> Column:
    """Whole number with '.' between thousands, e.g. 2525539 -> '2.525.539'."""
    n = F.col(c) if isinstance(c, str) else c
    return F.translate(F.format_number(n, 0), ",", ".")
