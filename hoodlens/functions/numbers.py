"""Typed reading of numbers kept as text in the inspection export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoodlens.schemas import DECIMAL_12_8

# An integer as text: optional sign, then digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal(12,8) as text: optional sign, at most 4 integer and 8 fraction digits.
DECIMAL_12_8_PATTERN = r"^[+-]?([0-9]{1,4}(\.[0-9]{0,8})?|\.[0-9]{1,8})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """The integer the text spells (sign and digits, within int range), else NULL."""
    t = _col(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def spells_int(c: str | Column) -> Column:
    """True when the text is an integer within int range."""
    return parse_int(c).isNotNull()


def parse_decimal_12_8(c: str | Column) -> Column:
    """The text as decimal(12,8) when it fits 4 integer and 8 fraction digits."""
    t = _col(c)
    return F.when(t.rlike(DECIMAL_12_8_PATTERN), t.try_cast(DECIMAL_12_8))
