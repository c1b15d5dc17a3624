"""Round trips of the raw-file readers against plain-Python parsing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import os
import zipfile

import duckdb
import pytest

from hoodlens import schemas
from hoodlens.sources import archives, feed, tables
from tests.conftest import data_root


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _python_records(content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        text = z.read(archives.MEMBER).decode("utf-8-sig")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=";")
    header = next(reader)
    out = []
    for rec in reader:
        if not rec:
            continue
        row = dict(zip(header, rec))
        out.append(tuple((row.get(c) or None) for c in schemas.INSPECTION_COLUMNS))
    return out


def test_archive_csv_quoting_and_header_binding(spark):
    # Made-up export: columns out of order, quoted delimiters, line breaks and quotes.
    header = list(reversed(schemas.INSPECTION_COLUMNS))
    lines = [";".join(header)]
    first = dict.fromkeys(header, "")
    first.update(permit_number="PR0000001", restaurant_name='"Joe;s ""Best"" Diner"',
                 location_name='"Food\r\nCourt"', zip_code="89101 ")
    second = dict.fromkeys(header, "")
    second.update(permit_number="PR0000002", restaurant_name="Plain", current_grade="a")
    lines.append(";".join(first[c] for c in header))
    lines.append(";".join(second[c] for c in header))
    content = _zip({archives.MEMBER: ("\r\n".join(lines) + "\n").encode("utf-8"),
                    "readme.txt": b"made up"})
    df = spark.createDataFrame([("a.zip", dt.date(2019, 7, 1), dt.datetime(2019, 7, 1, 3), content)],
                               schemas.INSPECTION_ARCHIVE)
    got = archives.read_inspection_archives(df).collect()
    assert len(got) == 2
    by_permit = {r["permit_number"]: r for r in got}
    assert by_permit["PR0000001"]["restaurant_name"] == 'Joe;s "Best" Diner'
    assert by_permit["PR0000001"]["location_name"] == "Food\r\nCourt"
    assert by_permit["PR0000001"]["zip_code"] == "89101 "
    assert by_permit["PR0000001"]["facility_id"] is None
    assert by_permit["PR0000002"]["current_grade"] == "a"


def test_archives_round_trip_real_table(spark):
    folder = os.path.join(data_root(), "sf0.001")
    raw = tables.read_inspection_archive(spark, folder).collect()
    expected = []
    for r in raw:
        expected += [(r["archive_name"], r["ds"]) + rec for rec in _python_records(r["content"])]
    got = archives.read_inspection_archives(tables.read_inspection_archive(spark, folder)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_distinct_archives_skips_redelivery(spark):
    folder = os.path.join(data_root(), "sf0.001")
    all_archives = tables.read_inspection_archive(spark, folder)
    kept = {r["archive_name"] for r in archives.distinct_archives(all_archives).collect()}
    names = {r["archive_name"] for r in all_archives.collect()}
    assert kept == {n for n in names if not n.endswith("_resent.zip")}


def _python_land(line: str):
    """Brute-force reading of one feed line by the declared rules."""
    def no_constants(name):
        raise ValueError(name)
    try:
        obj = json.loads(line, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("business_id"), str):
        return None

    def string(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def number(k):
        v = obj.get(k)
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def whole(k):
        v = obj.get(k)
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        if isinstance(v, float) and not (math.isfinite(v) and v.is_integer()):
            return None
        return int(v)

    return (string("business_id"), string("name"), string("address"), string("city"),
            string("state"), string("postal_code"), number("latitude"), number("longitude"),
            number("stars"), whole("review_count"), string("categories"))


FEED_LINES = [
    # Made-up feed lines covering the malformed cases.
    '{"business_id": "x1", "name": "Se\\u00f1or Taco", "stars": 4.5, "review_count": 12}',
    '{"review_count": 12.0, "business_id": "x2", "stars": "4", "postal_code": 89118}',
    '{"business_id": "x3", "review_count": 12.5, "latitude": 36, "is_open": 1, "attributes": {"a": 1}}',
    '{"business_id": "x4", "name": null}',
    '{"business_id": "x4", "name": null}',
    '{"business_id": 5}',
    '{"business_id": "x5", "name": "cut',
    "",
    "   ",
    "null",
    "[]",
    "﻿{}",
    '{"name": "no id"}',
]


def test_feed_landing_matches_python(spark):
    df = spark.createDataFrame(list(enumerate(FEED_LINES)), schemas.BUSINESS_FEED)
    accepted, rejected = feed.land_business_feed(df)
    got = {r["line_no"]: tuple(r)[1:] for r in accepted.collect()}
    expected = {i: _python_land(line) for i, line in enumerate(FEED_LINES)}
    assert got == {i: v for i, v in expected.items() if v is not None}
    assert {r["line_no"] for r in rejected.collect()} == {i for i, v in expected.items() if v is None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_landing_real_table(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip("folder not present")
    lines = duckdb.sql(f"SELECT line_no, line FROM read_parquet('{path}/business_feed.parquet')").fetchall()
    expected = {n: _python_land(line) for n, line in lines}
    accepted, rejected = feed.land_business_feed(tables.read_business_feed(spark, path))
    got = {r["line_no"]: tuple(r)[1:] for r in accepted.collect()}
    assert got == {n: v for n, v in expected.items() if v is not None}
    assert rejected.count() == sum(v is None for v in expected.values())


def test_archive_files_read_like_the_archive_table(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    raw_rows = tables.read_inspection_archive(spark, folder).collect()
    for r in raw_rows:
        (tmp_path / r["archive_name"]).write_bytes(r["content"])
    (tmp_path / "notes.txt").write_text("not an archive")
    files = archives.read_archive_files(spark, str(tmp_path))
    assert sorted((r["archive_name"], r["ds"]) for r in files.collect()) == \
        sorted((r["archive_name"], r["ds"]) for r in raw_rows)
    from_files = archives.read_inspection_archives(files).collect()
    from_table = archives.read_inspection_archives(tables.read_inspection_archive(spark, folder)).collect()
    assert sorted(map(tuple, from_files), key=repr) == sorted(map(tuple, from_table), key=repr)


def test_store_inspection_snapshots_is_idempotent(spark, tmp_path):
    from hoodlens.plans import jobs
    folder = os.path.join(data_root(), "sf0.001")
    spark.conf.set("spark.hoodlens.publish.dir", str(tmp_path / "published"))
    try:
        first = sorted(map(tuple, jobs.store_inspection_snapshots(spark, folder).collect()), key=repr)
        second = sorted(map(tuple, jobs.store_inspection_snapshots(spark, folder).collect()), key=repr)
    finally:
        spark.conf.unset("spark.hoodlens.publish.dir")
    assert first == second
    expected = []
    for r in tables.read_inspection_archive(spark, folder).collect():
        if not r["archive_name"].endswith("_resent.zip"):
            expected += [rec + (r["ds"],) for rec in _python_records(r["content"])]
    assert first == sorted(expected, key=repr)
