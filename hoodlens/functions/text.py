"""Text normalisation used for grouping and matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed when a label is trimmed: space, tab, line feed, carriage return.
WHITESPACE = " \t\n\r"


def lower_text(c: str | Column) -> Column:
    """Unicode lower-casing (``lower`` keeps accents and inner white space)."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def trim_whitespace(c: str | Column) -> Column:
    """Strip spaces, tabs and line breaks from both ends."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def trim_spaces(c: str | Column) -> Column:
    """Strip only the space character from both ends."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(" "))


def label(c: str | Column) -> Column:
    """A category label: the token trimmed of white space and lower-cased."""
    return F.lower(trim_whitespace(c))


def neighbourhood_keys() -> list[Column]:
    """A neighbourhood: lower-cased city, state and postal code of a listing."""
    return [
        F.lower("city").alias("city"),
        F.lower("state").alias("state"),
        F.lower("postal_code").alias("postal_code"),
    ]
