"""Completed age at a cutoff date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_birth_for_age(cutoff: dt.date, years: int) -> dt.date:
    """The last birth date with at least ``years`` completed years at
    ``cutoff``: the same month and day ``years`` earlier, or 28 February
    when the cutoff is a 29 February and that year has none. A filter on
    ``birth <= latest_birth_for_age(...)`` equals ``age_at(...) >= years``
    and reads the birth date once."""
    year = cutoff.year - years
    try:
        return dt.date(year, cutoff.month, cutoff.day)
    except ValueError:
        return dt.date(year, 2, 28)


def age_at(birth: Column | str, cutoff: dt.date) -> Column:
    """Completed years at ``cutoff``: the difference of the years, minus one
    when the birthday (month, day) falls after the cutoff's. NULL in, NULL
    out. Comparing month and day keeps 29 February births exact, which
    ``months_between`` or day counts do not."""
    b = F.col(birth) if isinstance(birth, str) else birth
    pending = (F.month(b) > cutoff.month) | (
        (F.month(b) == cutoff.month) & (F.dayofmonth(b) > cutoff.day))
    return (F.lit(cutoff.year) - F.year(b) - pending.cast("int")).cast("int")
