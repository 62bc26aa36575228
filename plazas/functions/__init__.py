"""Column builders: lenient parsing of dirty text, age, labels and formatting.

Every function returns a ``Column`` made of Spark's built-in expressions, so
it runs inside whole-stage code generation with no Python in the data path.
"""

from plazas.functions.age import age_at, latest_birth_for_age
from plazas.functions.labels import (
    ADMINISTRATION_LABELS,
    REGION_LABELS,
    administration_label,
    format_count,
    region_label,
)
from plazas.functions.parsing import (
    catalogue_specialty,
    is_present_text,
    parse_date,
    parse_number,
    parse_update_time,
    specialty_code,
    strict_long,
)

__all__ = [
    "ADMINISTRATION_LABELS",
    "REGION_LABELS",
    "administration_label",
    "age_at",
    "catalogue_specialty",
    "format_count",
    "is_present_text",
    "latest_birth_for_age",
    "parse_date",
    "parse_number",
    "parse_update_time",
    "region_label",
    "specialty_code",
    "strict_long",
]
