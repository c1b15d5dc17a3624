"""Parsing of packed check-in strings.

A check-in row packs many local visit times into one string, separated by a
comma and any white space after it.  A token is a visit time only when it is a
real calendar time written exactly as ``yyyy-MM-dd HH:mm:ss``; anything else
(other patterns, month 13, February 30) is not a time.  Times carry no zone, so
they are ``timestamp_ntz`` and nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma plus any white space after it separates visit times.
VISIT_SEPARATOR = r",\s*"
# The accepted text form of a local time; seconds above 59 are refused here.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def split_visits(date: str | Column = "date") -> Column:
    """Array of raw visit tokens; NULL for a NULL string, ``[""]`` for ``""``."""
    return F.split(F.col(date) if isinstance(date, str) else date, VISIT_SEPARATOR)


def parse_local_time(token: str | Column) -> Column:
    """The token as ``timestamp_ntz`` if it is a valid calendar time, else NULL.

    The pattern admits only the exact text form; the cast then rejects
    impossible dates and times (February 30, month 13, hour 24).
    """
    t = F.col(token) if isinstance(token, str) else token
    return F.when(t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def visit_summary_columns(date: str | Column = "date") -> list[Column]:
    """Per check-in row: its valid times' count, least and greatest.

    Works on the packed array with higher-order functions, so the largest
    table is summarised without exploding it into one row per visit.
    """
    times = F.filter(F.transform(split_visits(date), parse_local_time), lambda x: x.isNotNull())
    return [
        F.coalesce(F.array_size(times), F.lit(0)).cast("long").alias("times"),
        F.array_min(times).alias("first_time"),
        F.array_max(times).alias("last_time"),
    ]
