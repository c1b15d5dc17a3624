"""Inputs at the edges of the readers and writers, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from hoodlens import schemas
from hoodlens.operators import checkins, inspections, matching
from hoodlens.sinks import ParquetTables
from hoodlens.sources.archives import MEMBER, read_inspection_archives
from hoodlens.sources.feed import land_business_feed
from hoodlens.sources.raw import read_inspection_csv
from hoodlens.streaming.refresh import NightlyRefresh

DAY = dt.date(2019, 7, 1)


def _archive(text: str) -> bytes:
    """A ZIP archive with made-up inspection records."""
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        z.writestr(MEMBER, text.encode())
    return raw.getvalue()


def _archives(spark, *texts: str):
    rows = [(f"a{i}.zip", DAY, dt.datetime(2019, 7, 1, i), _archive(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "archive_name string, ds date, received_at timestamp_ntz, content binary")


def test_archive_keeps_lone_carriage_returns_and_long_fields(spark):
    long = "x" * 200_000
    text = f'permit_number;search_text;address\r\nPR1;a\rb;"c\r\nd"\r\nPR2;{long};\n'
    got = read_inspection_archives(_archives(spark, text)).select("permit_number", "search_text", "address").collect()
    assert sorted(map(tuple, got)) == [("PR1", "a\rb", "c\r\nd"), ("PR2", long, None)]


def test_refresh_survives_a_first_archive_without_records(spark, tmp_path):
    business = spark.createDataFrame([], schemas.BUSINESS)
    published = ParquetTables(str(tmp_path / "out"))
    job = NightlyRefresh(business, ParquetTables(str(tmp_path / "state")), published)
    job.apply(_archives(spark, "permit_number;facility_id\r\n"), 0)
    assert published.read(spark, "health_grade").count() == 0
    job.apply(_archives(spark, "permit_number;facility_id\r\nPR1;F1\r\n"), 1)
    assert published.read(spark, "health_grade").count() == 1


def test_days_that_lose_all_rows_become_empty(spark, tmp_path):
    store = ParquetTables(str(tmp_path))
    d1, d2 = DAY, dt.date(2019, 7, 2)
    rows = lambda *r: spark.createDataFrame(list(r), "v int, ds date")
    assert store.overwrite_partitions("t", rows(), "ds", days=[d1]).count() == 0
    store.overwrite_partitions("t", rows((1, d1), (2, d2)), "ds", days=[d1, d2])
    assert [tuple(r) for r in store.overwrite_partitions("t", rows(), "ds", days=[d1]).collect()] == [(2, d2)]


def test_filled_days_are_replaced_and_the_others_become_empty(spark, tmp_path):
    store = ParquetTables(str(tmp_path))
    d1, d2, d3 = DAY, dt.date(2019, 7, 2), dt.date(2019, 7, 3)
    rows = lambda *r: spark.createDataFrame(list(r), "v int, ds date")
    store.overwrite_partitions("t", rows((1, d1), (2, d2), (3, d3)), "ds")
    got = store.overwrite_partitions("t", rows((4, d1)), "ds", days=[d1, d2], filled={d1})
    assert sorted(map(tuple, got.collect())) == [(3, d3), (4, d1)]


def test_pairs_of_a_large_chain_are_shared_out_over_tasks(spark):
    days = [DAY, dt.date(2019, 7, 2)]
    business = spark.createDataFrame(
        [(f"b{i}", "Taco Hut", f"{i} Main St", "Reno", "NV", "89501", None, None, 4.0, i, None) for i in range(20)]
        + [("c", "Lone Grill", "1 Far Ln", "Reno", "NV", "89501", None, None, 4.0, 1, None)] * 2, schemas.BUSINESS)
    permit = lambda ds, number, name: {"ds": ds, "permit_number": number, "restaurant_name": name, "zip_code": "89501",
                                       "current_grade": "A", "current_demerits": number}
    inspection = spark.createDataFrame(
        [permit(ds, str(n), "TACO HUT") for ds in days for n in range(30)]
        + [permit(DAY, "99", "Lone Grill")] * 2 + [permit(DAY, "98", "Unlisted")], schemas.INSPECTION)
    assert matching.pairs_by_day(business, inspection) == {days[0]: 604, days[1]: 600}
    pairs = matching.grade_review_backfill(business, inspection, slice_pairs=100)
    got = pairs.select("ds", "address", "current_demerits", F.spark_partition_id().alias("task")).collect()
    expected = [(ds, f"{i} Main St", n) for ds in days for i in range(20) for n in range(30)] + [(DAY, "1 Far Ln", 99)] * 4
    assert sorted((r.ds, r.address, r.current_demerits) for r in got) == sorted(expected)
    assert len({r.task for r in got if r.ds == DAY and r.address == "0 Main St"}) > 1


def test_feed_accepts_only_lines_that_are_one_object(spark):
    lines = ['{"business_id":"a","review_count":12.0}', '{"business_id":"a"} garbage', '{"business_id":"a"}{"x":1}',
             '{"business_id":"a"},', '{"business_id":"a"},{"x":1}', '{"business_id":"a"}]', "",
             '{"business_id":"b","review_count":12.00000000000000000001}']
    feed = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    accepted, rejected = land_business_feed(feed)
    assert sorted((r.line_no, r.review_count) for r in accepted.collect()) == [(0, 12), (7, None)]
    assert sorted(r.line_no for r in rejected.collect()) == [1, 2, 3, 4, 5, 6]


def test_csv_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("permit_number;facility_id\nP1;F1\n" * 1)
    (tmp_path / "b.csv").write_text("facility_id;permit_number\nF2;P2\n")
    with pytest.raises(Exception, match="header"):
        read_inspection_csv(spark, str(tmp_path)).collect()


def _days(spark, *rows):
    """Inspection rows of ``(permit, day of July, grade)``."""
    frame = spark.createDataFrame([(p, dt.date(2019, 7, d), g) for p, d, g in rows],
                                  "permit_number string, ds date, current_grade string")
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schemas.INSPECTION])


def test_snapshot_diff_compares_with_the_day_before(spark):
    rows = _days(spark, ("P1", 1, "A"), ("P1", 2, "B"), ("P2", 2, "A"), ("P3", 3, "A"))
    got = inspections.snapshot_diff(rows, ds_new="2019-07-02").collect()
    assert sorted(map(tuple, got)) == [("P1", "changed"), ("P2", "added")]


def test_grade_history_breaks_where_a_permit_skips_a_day(spark):
    rows = _days(spark, ("P1", 1, "A"), ("P1", 2, "A"), ("P1", 4, "A"), ("P2", 1, "A"), ("P2", 3, "A"), ("P2", 4, "B"))
    got = inspections.permit_grade_history(rows).select(
        "permit_number", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "current_grade", "is_current").collect()
    assert sorted(map(tuple, got)) == [("P1", 1, 2, "A", False), ("P1", 4, 4, "A", True), ("P2", 1, 1, "A", False),
                                       ("P2", 3, 3, "A", False), ("P2", 4, 4, "B", True)]


def test_rating_by_grade_averages_pairs(spark):
    pairs = spark.createDataFrame([("A", 4.0, 3), ("A", 2.0, 5), ("B", 1.0, None)],
                                  "current_grade string, stars double, current_demerits int")
    got = matching.rating_by_grade(pairs).collect()
    assert sorted(map(tuple, got)) == [("A", 2, 3.0, 4.0), ("B", 1, 1.0, None)]


def test_gaps_scan_the_check_ins_once(spark, sf_small):
    gaps = checkins.checkin_gaps(spark.read.schema(schemas.CHECKIN).parquet(f"{sf_small}/checkin.parquet"))
    gaps.collect()
    plan = gaps._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 or "ReusedExchange" in plan
