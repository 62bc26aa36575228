"""Joins where NULL keys match each other, and checked broadcasting.

The raw extracts use NULL as a real key value ("main campus", "no shift"),
and the rules expect NULL to match NULL. ``null_safe_join`` compares keys with
``<=>``, which Spark still executes as a hash join. ``checked_lookup`` adds
the many-to-one guarantee: it fails when the lookup side repeats a key, and
broadcasts that side only when the rows the same check has counted, times the
row width, fit the configured byte bound. Larger lookups fall back to a shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plazas.operators.checks import require_unique
from plazas.rules import RULES

KeyPairs = Sequence[tuple[str, str]]


def _pairs(on: Sequence[str] | KeyPairs) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in on]


# Bytes assumed for the variable part of a value that is not fixed-width
# (Spark's own default size for strings and binaries).
_VARIABLE_BYTES = 20
_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
          T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def row_width(df: DataFrame) -> int:
    """Bytes per row in Spark's binary row format: an 8-byte slot per
    column plus an estimate for the variable part of non-fixed types."""
    width = 8
    for f in df.schema.fields:
        width += 8 + (0 if isinstance(f.dataType, _FIXED) else _VARIABLE_BYTES)
    return width


def sized_broadcast(df: DataFrame, rows: int, max_bytes: int = RULES.broadcast_max_bytes) -> DataFrame:
    """Mark ``df`` for broadcast when its counted ``rows`` times its row
    width fit in ``max_bytes``; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if rows * row_width(df) <= max_bytes else df


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str] | KeyPairs,
                   how: str = "inner") -> DataFrame:
    """Join on ``on`` (names, or (left, right) name pairs) with NULL equal to
    NULL. The right side's key columns are dropped from the result."""
    pairs = _pairs(on)
    tmp = {r: f"__k{i}" for i, (_, r) in enumerate(pairs)}
    right_r = right.withColumnsRenamed(tmp)
    cond = reduce(lambda a, b: a & b,
                  [left[lc].eqNullSafe(right_r[tmp[rc]]) for lc, rc in pairs])
    joined = left.join(right_r, cond, how)
    if how in ("left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti"):
        return joined
    return joined.drop(*tmp.values())


def checked_lookup(left: DataFrame, lookup: DataFrame, on: Sequence[str] | KeyPairs,
                   name: str, how: str = "inner", rows: int | None = None,
                   max_bytes: int = RULES.broadcast_max_bytes) -> DataFrame:
    """Many-to-one join of ``left`` with ``lookup`` (NULL equal to NULL).

    Unless the caller has already checked the lookup (passing its ``rows``
    from ``lookup_sizes``), one small job runs first: it raises
    ``LookupKeyError`` if any key, NULL included, is held by two rows (even
    one no left row uses), and its row count decides the broadcast.
    """
    pairs = _pairs(on)
    if rows is None:
        rows = require_unique(lookup, [r for _, r in pairs], name)
    return null_safe_join(left, sized_broadcast(lookup, rows, max_bytes), pairs, how)


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str] | KeyPairs,
              how: str = "left_semi", null_safe: bool = False) -> DataFrame:
    """Semi or anti join against the distinct keys of ``right``. No hint:
    Catalyst broadcasts the keys when their estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
    re-plans with the measured size; otherwise both sides shuffle."""
    pairs = _pairs(on)
    keys = right.select(*[r for _, r in pairs]).distinct()
    if null_safe:
        return null_safe_join(left, keys, pairs, how)
    cond = reduce(lambda a, b: a & b, [left[lc] == keys[rc] for lc, rc in pairs])
    return left.join(keys, cond, how)
