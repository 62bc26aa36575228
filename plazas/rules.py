"""Parameters of the admission rules, gathered in one immutable object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Every constant the offer and roster rules depend on.

    The defaults describe the 2019 admission round; pass a modified copy
    (``dataclasses.replace(RULES, min_age=5)``) to study another rule set.
    """

    # Roster rules.
    cutoff: dt.date = dt.date(2019, 3, 31)
    min_age: int = 4
    regular_education: tuple[int, ...] = (10, 110, 310, 410, 510, 610, 710, 810, 910)
    min_level: int = -1
    promotion: int = 1
    target_year: int = 2019

    # Offer rules.
    published_flag: int = 1
    default_campus: int = 1
    specialty_sentinels: tuple[int, ...] = (99, 999, 9999, 99999)

    # Dates outside these years are treated as missing (the span of
    # nanosecond-precision timestamps), so sentinels like 9999-12-31 are no date.
    first_year: int = 1677
    last_year: int = 2262

    # Delimited files.
    separators: tuple[str, ...] = ("|", ";", ",")
    input_encoding: str = "ISO-8859-1"
    output_separator: str = "|"

    # A lookup table is broadcast only when its counted rows times its row
    # width stay within this many bytes; larger ones are joined with a shuffle.
    broadcast_max_bytes: int = 128 * 1024 * 1024

    @property
    def school_column(self) -> str:
        return f"rbd_{self.target_year}"

    @property
    def level_column(self) -> str:
        return f"cod_nivel_{self.target_year}"

    @property
    def age_column(self) -> str:
        return f"edad_{self.target_year}"


RULES = Rules()
