"""Taking in deliveries: feeds, check-in chunks, inspections and archives, also more than once."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from hoodlens import schemas
from hoodlens.operators import checkins, inspections, listings
from hoodlens.plans import jobs
from hoodlens.sinks import ParquetTables
from hoodlens.sources import archives, feed
from tests import fixtures

DAY = fixtures.DAY


def _feed(spark, *lines):
    return feed.land_business_feed(spark.createDataFrame(list(enumerate(lines)), schemas.BUSINESS_FEED))[0]


def test_merging_takes_the_latest_line_and_keeps_the_rest(spark, tmp_path):
    news = _feed(spark, '{"business_id": "b1", "stars": 1, "name": "old"}', '{"business_id": "b1", "stars": 2.5}',
                 '{"business_id": "new", "review_count": 12.0}')
    store = ParquetTables(str(tmp_path))
    store.overwrite("listing", fixtures.business(spark).union(fixtures.business(spark)))
    for _ in range(2):  # the second time the table is merged into itself
        store.update("listing", listings.merge_feed(store.read(spark, "listing"), news))
    got = {r.business_id: r for r in store.read(spark, "listing").collect()}
    assert set(got) == {"b1", "b2", "b3", "b4", "b5", "new"}
    assert (got["b1"].stars, got["b1"].name, got["new"].review_count) == (2.5, None, 12)
    assert {tuple(got[r[0]]) for r in fixtures.BUSINESS_ROWS[1:]} == set(fixtures.BUSINESS_ROWS[1:])
    assert listings.feed_changes(news, store.read(spark, "listing")).isEmpty()


def test_whole_numbers_are_told_exactly(spark):
    values = {"12.0000000000000000000001": None, "12.000": 12, "1.2e1": 12, "1.25e1": None, "-3": -3, "0.5": None, '"4"': None, "1e30": None}
    got = _feed(spark, *[f'{{"business_id": "b", "review_count": {v}}}' for v in values])
    assert [r.review_count for r in got.orderBy("line_no").collect()] == list(values.values())


def test_chunks_delivered_again_add_nothing(spark, tmp_path):
    first = [("b1", "2019-01-01 00:00:00, 2019-01-01 00:00:00,N/A,"), ("b1", "2019-01-02 00:00:00"), ("b2", None), ("b2", "")]
    later = [first[0], ("b2", first[1][1]), ("b1", "2019-01-02 00:00:00, ")]
    store = ParquetTables(str(tmp_path))
    for delivery, visits in ((first + first[:1], 3), (first[::-1], 3), (later, 5), (first + later, 5)):
        landed, invalid = checkins.landed_visits(checkins.delivered_chunks(spark.createDataFrame(delivery, schemas.CHECKIN)))
        store.append_new("invalid", invalid, "chunk")
        assert store.append_new("visits", landed, "chunk").count() == visits
    assert [(r.business_id, r.token) for r in store.read(spark, "invalid").collect()] == [("b1", "N/A")]


def test_landing_again_gives_the_same_table(spark, sf_small):
    once = jobs.land_checkins(spark, sf_small).count()
    assert jobs.land_checkins(spark, sf_small).count() == once > 0


def test_rejected_permits_name_every_broken_rule(spark):
    good = dict(facility_id="FA0000001", PE="12", search_text="taco", city_name="RENO", latitude="36.5", date_current="2019-01-02 03:04:05")
    # Made-up permits: one good, one that breaks three rules, and one with a fault in each type.
    permits = {"PR1": good, "PR2": good | {"facility_id": None, "address": "x" * 36, "PE": "twelve"},
               "PR3": good | {"latitude": "12345.0", "date_current": "2019-02-30 00:00:00", "city_id": "9999999999"}}
    rows = [(*(({"permit_number": k} | v).get(c) for c in schemas.INSPECTION_COLUMNS), DAY) for k, v in permits.items()]
    accepted, rejected = inspections.load_inspections(spark.createDataFrame(rows + rows, schemas.INSPECTION))
    (row,) = accepted.collect()
    assert (row.permit_number, row.PE, row.city_id, row.current_demerits) == ("PR1", 12, 0, None)
    assert row.date_current == dt.datetime(2019, 1, 2, 3, 4, 5) and accepted.columns == schemas.INSPECTION_COLUMNS
    broken = {r.permit_number: {tuple(b) for b in r.broken} for r in rejected.collect()}
    assert broken == {"PR2": {("not_null", "facility_id"), ("max_length", "address"), ("type", "PE")},
                      "PR3": {("type", "latitude"), ("type", "date_current"), ("type", "city_id")}}
    assert rejected.where("PE = 'twelve'").count() == 1


def _archive(permits: str | None, note: str = "") -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        if permits is not None:
            z.writestr(zipfile.ZipInfo(archives.MEMBER), "permit_number;address\r\n" + "".join(f"{p};x\r\n" for p in permits.split()))
        z.writestr(zipfile.ZipInfo("readme.txt"), note)
    return content.getvalue()


def test_report_shows_missing_repeated_and_copied_archives(spark):
    day, at = (lambda d: dt.date(2019, 7, d)), (lambda d: dt.datetime(2019, 7, d, 5))
    rows = [("a", day(1), at(1), _archive("P1 P2")), ("b", day(1), at(2), _archive("P2 P3")), ("b2", day(1), at(9), _archive("P2 P3")),
            ("c", day(3), at(4), _archive("P1 P2", "another day's file")), ("d", day(3), at(3), _archive(None)),
            ("e", day(4), at(4), _archive(None))]
    got = archives.delivery_report(spark.createDataFrame(rows, schemas.INSPECTION_ARCHIVE)).orderBy("ds")
    assert list(map(tuple, got.collect())) == [
        (day(1), 2, 1, at(1), at(9), 3, 1), (day(2), 0, 0, None, None, 0, 0), (day(3), 2, 0, at(3), at(4), 2, 1),
        (day(4), 1, 0, at(4), at(4), 0, 0)]
    assert archives.delivery_report(spark.createDataFrame([], schemas.INSPECTION_ARCHIVE)).collect() == []


def test_an_emptied_day_keeps_no_rows(spark, tmp_path):
    path, at = str(tmp_path), dt.datetime(2019, 7, 1)
    for permits, count in (("P1 P2", 3), (None, 1)):
        rows = [("a", dt.date(2019, 7, 1), at, _archive(permits)), ("b", dt.date(2019, 7, 2), at, _archive("P1"))]
        spark.createDataFrame(rows, schemas.INSPECTION_ARCHIVE).write.mode("overwrite").parquet(f"{path}/inspection_archive.parquet")
        assert jobs.store_inspection_snapshots(spark, path).count() == count


def test_sql_text_leaves_the_users_views(spark, sf_small):
    spark.range(3).createOrReplaceTempView("business")
    got = jobs.sql_over_views(spark, sf_small, ds="2019-06-17", sql="SELECT DISTINCT r.ds, (SELECT count(*) FROM business) AS n FROM restaurant r")
    assert [r.ds for r in got.collect()] == [dt.date(2019, 6, 17)] and got.first().n > 3
    assert jobs.permits_and_listings_by_zip(spark, sf_small).count() > 0
    assert spark.table("business").count() == 3
    spark.catalog.dropTempView("business")
