"""Laws the reports must satisfy, checked on the test tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from hoodlens.operators import categories, checkins, matching
from hoodlens.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_checkins_ignore_row_and_token_order(spark, folder):
    checkin = tables.read_checkin(spark, folder)
    # Reverse the tokens of every chunk and scramble the rows over more partitions.
    scrambled = (checkin.withColumn("date", F.array_join(F.reverse(F.split("date", r",\s*")), ", "))
                 .repartition(13, F.rand(7)))
    a = checkins.checkin_gap_totals(checkin).collect()
    b = checkins.checkin_gap_totals(scrambled).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_gaps_telescope_to_last_minus_first(spark, folder):
    checkin = tables.read_checkin(spark, folder)
    sums = (checkins.checkin_gaps(checkin).groupBy("business_id")
            .agg(F.sum("gap_seconds").alias("s"), F.count("gap_seconds").alias("n")))
    totals = checkins.checkin_gap_totals(checkin)
    joined = totals.join(sums, "business_id", "full_outer")
    bad = joined.where(~F.col("gap_seconds").eqNullSafe(F.coalesce("s", F.lit(0)))
                       | ~F.col("gap_count").eqNullSafe(F.col("n")))
    assert bad.count() == 0


def test_published_average_is_24_times_hours(spark, folder):
    business, checkin = tables.read_business(spark, folder), tables.read_checkin(spark, folder)
    a = {tuple(r[:3]): r[3] for r in checkins.avg_checkin(business, checkin, 150, False).collect()}
    b = {tuple(r[:3]): r[3] for r in checkins.avg_checkin(business, checkin, 3600, False).collect()}
    assert a.keys() == b.keys()
    for k, v in b.items():
        assert (v is None and a[k] is None) or math.isclose(a[k], 24 * v, rel_tol=1e-12)


def test_hours_ignore_categories(spark, folder):
    business, checkin = tables.read_business(spark, folder), tables.read_checkin(spark, folder)
    relabelled = business.withColumn("categories", F.lit("Anything, Else"))
    a = checkins.avg_checkin(business, checkin, 3600, False).collect()
    b = checkins.avg_checkin(relabelled, checkin, 3600, False).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_category_tokens_restore_the_string(spark, folder):
    business = (tables.read_business(spark, folder).where(F.col("categories").isNotNull())
                .withColumn("row_id", F.monotonically_increasing_id()))
    exploded = business.select("row_id", "categories", F.posexplode(F.split("categories", ",")))
    rebuilt = (exploded.groupBy("row_id", "categories")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "col"))),
                                             lambda s: s["col"]), ",").alias("rebuilt")))
    assert rebuilt.where(F.col("rebuilt") != F.col("categories")).count() == 0
    n_tokens = categories.explode_categories(business.drop("row_id")).count()
    assert n_tokens == exploded.count()


def test_unmatched_review_extends_review(spark, folder):
    business, inspection = tables.read_business(spark, folder), tables.read_inspection(spark, folder)
    plain = matching.grade_review(business, inspection).collect()
    kept = matching.grade_review(business, inspection, keep_unmatched=True)
    graded = kept.where(F.col("current_grade").isNotNull()).collect()
    assert sorted(map(tuple, plain), key=repr) == sorted(map(tuple, graded), key=repr)


def test_frequent_businesses_meet_the_share(spark, folder):
    checkin = tables.read_checkin(spark, folder)
    exact = {r["business_id"]: r["checkins"] for r in checkins.checkin_gap_totals(checkin).collect()}
    total = sum(exact.values())
    got = {r["business_id"]: r["checkins"] for r in checkins.frequent_checkin_businesses(checkin).collect()}
    assert {b for b, c in exact.items() if c >= 0.01 * total} <= got.keys()
    assert all(exact[b] >= 0.009 * total and abs(c - exact[b]) <= 0.001 * total for b, c in got.items())
    assert len(got) <= 111


def test_approx_distinct_within_ten_percent(spark, folder):
    business = tables.read_business(spark, folder)
    labelled = business.select("business_id", F.explode(categories.clean_labels()).alias("category"))
    exact = {r[0]: r[1] for r in labelled.groupBy("category")
             .agg(F.count_distinct("business_id")).collect()}
    got = {r[0]: r[1] for r in categories.approx_distinct_businesses_by_category(business).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())


def test_gap_quantiles_rank_within_one_percent(spark, folder):
    business, checkin = tables.read_business(spark, folder), tables.read_checkin(spark, folder)
    listed = checkin.join(checkins.listing_neighbourhoods(business), "business_id")
    gaps = checkins.gaps_from_times(checkins.visit_times(listed, *checkins.NEIGHBOURHOOD),
                                    *checkins.NEIGHBOURHOOD)
    exact = {}
    for r in gaps.where(F.col("gap_seconds").isNotNull()).collect():
        exact.setdefault((r["city"], r["state"], r["postal_code"]), []).append(r["gap_seconds"])
    for r in checkins.approx_gap_quantiles_by_zip(business, checkin).collect():
        values = sorted(exact.get((r["city"], r["state"], r["postal_code"]), []))
        assert r["gaps"] == len(values)
        if not values:
            assert r["median_gap_hours"] is None and r["p90_gap_hours"] is None
            continue
        for q, got in ((0.5, r["median_gap_hours"]), (0.9, r["p90_gap_hours"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v / 3600 == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values)


def test_gap_buckets_do_not_change_gaps(spark, folder):
    checkin = tables.read_checkin(spark, folder)
    by_day = checkins.checkin_gaps(checkin, bucket="day")
    by_hour = checkins.checkin_gaps(checkin, bucket="hour")
    assert by_day.exceptAll(by_hour).count() == 0 and by_hour.exceptAll(by_day).count() == 0


@pytest.mark.parametrize("report", ["checkin_gaps", "checkin_gap_totals", "checkins_by_hour",
                                    "monthly_checkins", "avg_checkin_hours"])
def test_time_reports_ignore_session_zone(spark, folder, report):
    from hoodlens.plans import jobs
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, report)(spark, folder).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = getattr(jobs, report)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(map(tuple, utc), key=repr) == sorted(map(tuple, local), key=repr)


@pytest.mark.parametrize("report", ["checkin_gap_totals", "orphan_checkins", "avg_checkin",
                                    "business_agg_all_listings", "conform_inspection"])
def test_reports_ignore_ansi_mode(spark, report):
    from hoodlens.plans import jobs
    folder = os.path.join(data_root(), "odd" if os.path.isdir(os.path.join(data_root(), "odd"))
                          else "sf0.01")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = getattr(jobs, report)(spark, folder).collect()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = getattr(jobs, report)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert sorted(map(tuple, strict), key=repr) == sorted(map(tuple, lenient), key=repr)
