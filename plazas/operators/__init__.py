"""Reusable DataFrame operators: checked joins, survivor selection,
integrity checks, counting and merger-graph resolution."""

from plazas.operators.checks import (
    LookupKeyError,
    OutputKeyError,
    count_duplicates,
    repeated_keys,
    require_unique,
    require_unique_output,
    table_shape,
)
from plazas.operators.counts import ranked_counts, value_counts
from plazas.operators.joins import checked_lookup, null_safe_join, sized_broadcast
from plazas.operators.survivors import first_per_key

__all__ = [
    "LookupKeyError",
    "OutputKeyError",
    "checked_lookup",
    "count_duplicates",
    "first_per_key",
    "null_safe_join",
    "ranked_counts",
    "repeated_keys",
    "require_unique",
    "require_unique_output",
    "sized_broadcast",
    "table_shape",
    "value_counts",
]
