"""Shared column expressions on hand-picked tricky inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hoodlens.functions import (
    label, parse_decimal_12_8, parse_int, parse_local_time, split_visits, visit_summary_columns,
)

TIME_CASES = [
    ("2019-01-01 00:00:00", dt.datetime(2019, 1, 1)),
    ("2016-02-29 23:59:59", dt.datetime(2016, 2, 29, 23, 59, 59)),
    ("2019-02-29 08:15:00", None),
    ("2019-02-30 08:15:00", None),
    ("2019-13-01 10:00:00", None),
    ("2019-01-01 24:00:00", None),
    ("2019-01-01 23:59:60", None),
    ("2019-1-01 00:00:00", None),
    ("2019-01-01T00:00:00", None),
    ("2019-01-01", None),
    (" 2019-01-01 00:00:00", None),
    ("2019-01-01 00:00:00\n", None),
    ("not-a-date", None),
    ("N/A", None),
    ("??", None),
    ("", None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_parse_local_time(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES] + [("2019-03-10 02:30:00",)], "t string")
        got = [r[0] for r in df.select(parse_local_time("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    # A wall-clock time inside a daylight-saving gap is still that wall-clock time.
    assert got == [e for _, e in TIME_CASES] + [dt.datetime(2019, 3, 10, 2, 30)]


def test_split_visits_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a, b,c,  d, ",), ("",), (None,)], "date string")
    got = [r[0] for r in df.select(split_visits("date")).collect()]
    assert got == [["a", "b", "c", "d", ""], [""], None]


def test_visit_summary(spark):
    df = spark.createDataFrame([("2019-01-01 03:00:00, bad,2019-01-01 01:00:00",), ("",), (None,)],
                               "date string")
    got = [tuple(r) for r in df.select(*visit_summary_columns("date")).collect()]
    assert got == [(2, dt.datetime(2019, 1, 1, 1), dt.datetime(2019, 1, 1, 3)),
                   (0, None, None), (0, None, None)]


def test_parse_int(spark):
    cases = [("5", 5), ("+5", 5), ("-1", -1), ("007", 7), (" 5", None), ("5 ", None), ("NA", None),
             ("1.0", None), ("2147483647", 2147483647), ("2147483648", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    assert [r[0] for r in df.select(parse_int("v")).collect()] == [e for _, e in cases]


def test_parse_decimal(spark):
    cases = [("36.16891214", Decimal("36.16891214")), ("-115.10780314", Decimal("-115.10780314")),
             ("1234.5", Decimal("1234.50000000")), ("12345.1", None), ("1.123456789", None),
             ("abc", None), ("", None), (".5", Decimal("0.50000000"))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    assert [r[0] for r in df.select(parse_decimal_12_8("v")).collect()] == [e for _, e in cases]


def test_label_trims_white_space_and_lowers(spark):
    df = spark.createDataFrame([(" Bars",), ("BARS\t",), ("Cafés",), (" ",)], "t string")
    assert [r[0] for r in df.select(label(F.col("t"))).collect()] == ["bars", "bars", "cafés", ""]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_seconds_between_is_wall_clock(spark, session_zone):
    from hoodlens.operators.checkins import seconds_between
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([("2016-03-12 23:07:13", "2016-03-13 02:29:23"),
                                    ("2016-11-06 00:30:00", "2016-11-06 03:30:00")], "a string, b string")
        ts = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        got = [r[0] for r in ts.select(seconds_between("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [12130, 10800]
