"""Strict parsers for the dirty text columns of the raw extracts.

The extracts mix several layouts, sentinels and words into date, time and
number columns. Each parser accepts exactly one documented layout and gives
NULL for anything else, never an error, so a bad value only removes or
demotes its own row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazas.rules import RULES

# Year-month-day with a four-digit year and one- or two-digit month and day.
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"

# Date, optionally followed by a time after a blank or a 'T'.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d))?\z"

# Optionally signed decimal with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, first_year: int = RULES.first_year,
               last_year: int = RULES.last_year) -> Column:
    """Parse ``yyyy-M-d`` text to a date; other text, impossible days and
    years outside ``[first_year, last_year]`` give NULL. Blanks are not
    trimmed.

    The pattern guard admits only the documented layout; Spark's own
    string-to-date cast then does the calendar check. Both are cheap, and
    the year range is compared on the four-digit text, so the expression
    stays small wherever Catalyst copies it into a filter."""
    text = _col(c)
    year = F.substring(text, 1, 4)
    valid = (text.rlike(DATE_PATTERN) & (year >= F.lit(f"{first_year:04d}"))
             & (year <= F.lit(f"{last_year:04d}")))
    return F.when(valid, text.try_cast("date"))


def parse_update_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd``
    (midnight) to a timestamp without time zone; anything else, including
    impossible instants, gives NULL."""
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_PATTERN, i)

    def clock(i: int) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")), F.lit("0")).cast("int")

    built = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        clock(4), clock(5), clock(6).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(TIME_PATTERN), built)


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal or exponent number, else
    NULL. 'NaN', '5d', blanks and words are no number, nor is one too large
    for a bigint: no count or code of the extracts is that large, and callers
    cast the result to one."""
    text = _col(c)
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < F.lit(2.0 ** 63)), number)


def is_present_text(c: Column | str) -> Column:
    """True when the text is non-NULL and not empty after trimming blanks."""
    text = _col(c)
    return text.isNotNull() & (F.trim(text) != "")


def specialty_code(c: Column | str,
                   sentinels: Iterable[int] = RULES.specialty_sentinels) -> Column:
    """Specialty of a course line: the number truncated to an integer, the
    'no specialty' sentinels and text that is no number giving 0."""
    number = parse_number(c)
    cleaned = F.when(number.isin([float(s) for s in sentinels]), F.lit(0.0)).otherwise(number)
    return F.coalesce(cleaned, F.lit(0.0)).cast("long")


def catalogue_specialty(c: Column | str) -> Column:
    """Specialty of a catalogue course: the number truncated to an integer,
    no number giving 0. Sentinels are kept, so a catalogue course coded 999
    matches no course line."""
    return F.coalesce(parse_number(c), F.lit(0.0)).cast("long")


def strict_long(c: Column | str, message: str) -> Column:
    """Cast to bigint (truncating toward zero), raising ``message`` when the
    value is missing. The error lives inside the value, so it fires whenever
    the value is used and cannot be pruned away."""
    value = _col(c)
    return F.when(value.isNull(), F.raise_error(F.lit(message)).cast("long")).otherwise(
        value.cast("long"))
