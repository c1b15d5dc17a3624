"""The published outputs and their variants on the hand-made neighbourhood."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoodlens.operators import categories, checkins, inspections, matching, profile
from tests import fixtures


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.business(spark), fixtures.checkin(spark), fixtures.inspection(spark)


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_business_agg_keeps_untrimmed_tokens_and_repeats(tables):
    business, _, _ = tables
    got = rows(categories.business_agg(business), "city", "categories", "state", "postal_code",
               "AverageReview", "AverageStars", "TotalReview", "BusinessCount")
    assert got == sorted([
        ("las vegas", "restaurants", "nv", "89101", 20.0, 3.5, 40, 2),
        ("las vegas", " bars", "nv", "89101", 10.0, 4.0, 10, 1),
        ("henderson", "nail salons", "nv", "89002", 8.0, 2.5, 8, 1),
        ("henderson", " bars", "nv", "89002", 8.0, 2.5, 16, 1),
        ("toronto", "bars", "on", "M5V 1A1", 2.0, 4.5, 2, 1),
    ])


def test_business_agg_clean_merges_labels(tables):
    business, _, _ = tables
    got = rows(categories.business_agg(business, clean_categories=True),
               "city", "categories", "TotalReview", "BusinessCount")
    assert ("henderson", "bars", 8, 1) in got
    assert ("las vegas", "bars", 10, 1) in got
    assert all(not c.startswith(" ") for _, c, _, _ in got)


def test_business_agg_all_listings_keeps_uncategorised(tables):
    business, _, _ = tables
    got = rows(categories.business_agg(business, keep_uncategorized=True),
               "city", "categories", "TotalReview")
    assert ("las vegas", None, 5) in got


def test_avg_checkin_as_published(tables):
    business, checkin, _ = tables
    got = rows(checkins.avg_checkin(business, checkin), "city", "state", "postal_code", "avg_hour")
    assert got == sorted([("las vegas", "nv", "89101", 57.6), ("henderson", "nv", "89002", None),
                          ("toronto", "on", "m5v 1a1", 0.0)], key=_key)


def test_avg_checkin_hours_counts_each_business_once(tables):
    business, checkin, _ = tables
    got = rows(checkins.avg_checkin(business, checkin, 3600, False), "city", "avg_hour")
    assert dict(got) == {"las vegas": 4.75, "henderson": None, "toronto": 0.0}


def test_grade_review_loose_and_strict(tables):
    business, _, inspection = tables
    loose = rows(matching.grade_review(business, inspection), "name", "address", "current_grade",
                 "current_demerits")
    assert loose == sorted([("taco hut", "1 Main St", "A", 3), ("taco hut", "1 Main St", "B", 15),
                            ("taco hut", "2 Oak Ave", "A", 3), ("taco hut", "2 Oak Ave", "B", 15)])
    strict = rows(matching.grade_review(business, inspection, strict=True), "name", "address",
                  "current_grade", "current_demerits")
    assert strict == sorted([("taco hut", "1 Main St", "A", 3), ("taco hut", "2 Oak Ave", "B", 15),
                             ("noodle bar", "4 Pine St", "A", 0)])


def test_grade_review_unmatched_keeps_nevada_rows(tables):
    business, _, inspection = tables
    got = matching.grade_review(business, inspection, keep_unmatched=True).collect()
    assert len(got) == 6
    assert sorted(r["name"] for r in got if r["current_grade"] is None) == ["clip joint", "noodle bar"]


def test_neighborhood_profile(tables):
    business, checkin, inspection = tables
    got = rows(profile.neighborhood_profile(business, checkin, inspection), "city", "state",
               "postal_code", "business_count", "restaurant_count", "bar_count", "salon_count",
               "avg_stars", "avg_checkin_hours", "graded_permits", "avg_demerits")
    assert got == sorted([
        ("las vegas", "nv", "89101", 3, 2, 1, 0, 4.0, 4.75, 2, 9.0),
        ("henderson", "nv", "89002", 1, 0, 1, 1, 2.5, None, 1, 0.0),
    ], key=_key)


def test_checkin_gaps_pool_and_sort(tables):
    _, checkin, _ = tables
    got = {r["business_id"]: r for r in checkins.checkin_gap_totals(checkin).collect()}
    assert got["b1"]["checkins"] == 3 and got["b1"]["gap_seconds"] == 10800
    assert got["b4"]["checkins"] == 1 and got["b4"]["avg_gap_hours"] is None
    assert got["b5"]["gap_seconds"] == 0 and got["b5"]["avg_gap_hours"] == 0.0
    gaps = sorted(r["gap_seconds"] for r in checkins.checkin_gaps(checkin).collect()
                  if r["business_id"] == "b1" and r["gap_seconds"] is not None)
    assert gaps == [3600, 7200]


def test_match_clusters_join_businesses_and_permits_of_one_name_and_zip(tables):
    business, _, inspection = tables
    got = rows(matching.match_clusters(business, inspection), "node_id", "node_type", "cluster_id", "cluster_size")
    assert got == [
        ("PR0000001", "permit", "PR0000001", 4), ("PR0000002", "permit", "PR0000001", 4),
        ("PR0000003", "permit", "PR0000003", 2), ("b1", "business", "PR0000001", 4),
        ("b2", "business", "PR0000001", 4), ("b3", "business", "PR0000003", 2)]


def test_rating_by_grade_averages_matched_pairs(tables):
    business, _, inspection = tables
    got = rows(matching.rating_by_grade(matching.grade_review(business, inspection)),
               "current_grade", "matches", "avg_stars", "avg_demerits")
    assert got == [("A", 2, 3.5, 3.0), ("B", 2, 3.5, 15.0)]


def test_permit_grade_history_splits_at_changes_and_absences(spark):
    # No snapshot exists for the 29th, so the 30th directly follows the 28th.
    first, second, last = (dt.date(2019, 6, d) for d in (27, 28, 30))
    changed = F.when(F.col("permit_number") == "PR0000002", "A").otherwise(F.col("current_grade"))
    snapshots = (fixtures.inspection(spark, first)
                 .union(fixtures.inspection(spark, second).where("permit_number <> 'PR0000004'"))
                 .union(fixtures.inspection(spark, last).withColumn("current_grade", changed)))
    got = rows(inspections.permit_grade_history(snapshots), "permit_number", "valid_from", "valid_to",
               "current_grade", "is_current")
    assert got == [
        ("PR0000001", first, last, "A", True),
        ("PR0000002", first, second, "B", False), ("PR0000002", last, last, "A", True),
        ("PR0000003", first, last, None, True),
        ("PR0000004", first, first, "A", False), ("PR0000004", last, last, "A", True)]
