"""Reports on rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hoodlens import schemas
from hoodlens.operators import categories, checkins, inspections, listings, matching, profile
from tests import fixtures
from tests.compare import diff_rows

FIRST, SECOND = dt.date(2019, 6, 28), dt.date(2019, 6, 30)
NEW_YEAR = dt.date(2019, 1, 1)
VEGAS, HENDERSON, TORONTO = ("las vegas", "nv", "89101"), ("henderson", "nv", "89002"), ("toronto", "on", "m5v 1a1")


def permits(spark, *rows):
    """Inspection rows from ``(day, permit_number, other columns by name)``."""
    values = [{"permit_number": number, **others, "ds": day} for day, number, others in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in schemas.INSPECTION.fieldNames()) for v in values], schemas.INSPECTION)


def same(df, expected):
    problems = diff_rows(df.collect(), expected)
    assert not problems, "\n".join(problems)


@pytest.fixture(scope="module")
def town(spark):
    return fixtures.business(spark), fixtures.checkin(spark), fixtures.inspection(spark)


@pytest.fixture(scope="module")
def flawed(spark):
    """A permit that keeps all constraints, its copy, one with flaws in many columns, and an empty row."""
    good = {"facility_id": "FA0000001", "PE": "1001", "search_text": "x", "city_name": "Reno", "city_id": "-7", "restaurant_name": "é" * 75,
            "latitude": "1234.12345678", "longitude": "-115", "date_current": "2020-02-29 23:59:59", "current_demerits": "+7"}
    flaws = {"facility_id": "FA0000002", "PE": "12a", "search_text": "", "city_name": "R" * 36, "city_id": "2147483648", "zip_code": "89101-12345",
             "latitude": "36.123456789", "longitude": "12345.0", "date_current": "2019-02-29 00:00:00", "date_previous": "2019-02-28",
             "current_grade": "ABC", "current_demerits": ""}
    return permits(spark, (FIRST, "PR0000001", good), (FIRST, "PR0000001", good), (FIRST, "PR00000002", flaws), (SECOND, None, {}))


def test_audit_counts_every_broken_constraint(flawed):
    got = {(r.ds, r.rule, r.column_name): r.violations for r in inspections.audit_inspection(flawed).collect()}
    broken = [(FIRST, "primary_key", "permit_number"), *[(FIRST, "max_length", c) for c in ("permit_number", "city_name", "zip_code", "current_grade")],
              *[(FIRST, "type", c) for c in ("PE", "city_id", "latitude", "longitude", "date_current", "date_previous", "current_demerits")],
              *[(SECOND, "not_null", c) for c in ("permit_number", "facility_id", "PE", "search_text", "city_name")]]
    assert {k: n for k, n in got.items() if n} == dict.fromkeys(broken, 1)
    assert len(got) == 2 * (5 + 13 + 7 + 1)  # rules that nothing breaks are listed too


def test_conform_keeps_rows_and_reads_declared_types(flawed):
    typed = ["PE", "city_id", "latitude", "longitude", "date_current", "date_previous", "current_demerits"]
    got = inspections.conform_inspection(flawed)
    assert got.columns == flawed.columns
    good = (1001, -7, Decimal("1234.12345678"), Decimal("-115.00000000"), dt.datetime(2020, 2, 29, 23, 59, 59), None, 7)
    nothing = (None, 0, None, None, None, None, None)
    assert sorted(map(tuple, got.select("permit_number", *typed).collect()), key=str) == sorted(
        [("PR0000001", *good), ("PR0000001", *good), ("PR00000002", *nothing), (None, *nothing)], key=str)
    texts = [c for c in schemas.INSPECTION_COLUMNS if c not in typed]
    same(got.select(texts), flawed.select(texts).collect())


def test_inspection_days(spark):
    days = permits(
        spark, (FIRST, "P1", {"current_grade": " a", "current_demerits": "3", "zip_code": " 89101-1234"}),
        (FIRST, "P2", {"current_grade": "B", "current_demerits": "15"}), (FIRST, "P3", {"zip_code": "89101"}),
        (FIRST, "P5", {"current_grade": "A", "zip_code": "89101", "address": "closed since"}),
        (SECOND, "P1", {"current_grade": "A", "current_demerits": "4"}), *[(SECOND, "P2", {"current_grade": "C", "current_demerits": "x"})] * 2,
        (SECOND, "P3", {"current_grade": "A", "current_demerits": "+5"}), (SECOND, "P4", {"current_grade": "A"}))
    same(inspections.grade_changes(days), [("P2", SECOND, FIRST, "B", "C", 15, None), ("P3", SECOND, FIRST, None, "A", None, 5)])
    same(inspections.grade_counts_by_day(days), [(FIRST, "A", 2), (FIRST, "B", 1), (FIRST, None, 1), (SECOND, "A", 3), (SECOND, "C", 1)])
    same(inspections.grade_distribution_by_zip(days, FIRST), [("89101", "A", 2), (None, "B", 1), ("89101", None, 1)])
    same(inspections.latest_permit_state(days).select("permit_number", "current_grade", "address", "first_seen", "last_seen"), [
        ("P1", "A", None, FIRST, SECOND), ("P2", "C", None, FIRST, SECOND), ("P3", "A", None, FIRST, SECOND),
        ("P4", "A", None, SECOND, SECOND), ("P5", "A", "closed since", FIRST, FIRST)])


def test_visits(town):
    business, visits, _ = town
    same(checkins.bad_checkin_tokens(visits), [("b4", "not-a-date")])
    same(checkins.orphan_checkins(business, visits), [("b9", 1, 2)])
    # New Year's Day of 2019 was a Tuesday.
    same(checkins.checkins_by_hour(business, visits), [
        (*VEGAS, 2, 0, 3), (*VEGAS, 2, 1, 1), (*VEGAS, 2, 3, 1), (*VEGAS, 2, 6, 1), (*VEGAS, 2, 10, 1), (*HENDERSON, 2, 0, 1), (*TORONTO, 2, 0, 2)])
    same(checkins.monthly_checkins(visits), [
        ("b1", NEW_YEAR, 3), ("b2", NEW_YEAR, 2), ("b3", NEW_YEAR, 2), ("b4", NEW_YEAR, 1), ("b5", NEW_YEAR, 2), ("b9", NEW_YEAR, 2)])
    at = lambda hour: dt.datetime(2019, 1, 1, hour)
    same(checkins.checkin_activity_by_zip(business, visits), [
        (*VEGAS, 3, 7, at(0), at(10)), (*HENDERSON, 1, 1, at(0), at(0)), (*TORONTO, 1, 2, at(0), at(0))])


def test_businesses_and_their_permits(spark, town):
    business, _, inspection = town
    same(matching.demerits_by_category(business, inspection), [("restaurants", 2, 2, 9.0), ("bars", 2, 2, 1.5), ("nail salons", 1, 1, 0.0)])
    same(matching.stars_demerits_correlation(business, inspection), [("las vegas", 2, -1.0), ("henderson", 1, None)])
    same(matching.chain_collisions(business, inspection), [("taco hut", "89101", 2, 2)])
    ghost = permits(spark, *[(fixtures.DAY, "PR9", {"restaurant_name": "Taco Hut", "address": "9 Gone Rd", "zip_code": "89101"})] * 2)
    same(matching.orphan_permits(business, inspection.union(ghost)), [("PR9", "Taco Hut", "9 Gone Rd", "89101")])
    grill = ("b6", "Lone Grill", "6 Far Ln", "Reno", "Nv", "89501", 39.5, -119.8, 4.0, 1, "Grills,  restaurants ")
    same(matching.unmatched_restaurants(business.union(spark.createDataFrame([grill, grill], schemas.BUSINESS)), inspection),
         [("b6", "Lone Grill", "6 Far Ln", "89501")])
    earlier = fixtures.inspection(spark, FIRST).where("permit_number = 'PR0000001'")
    pairs = matching.grade_review_backfill(business, inspection.union(earlier)).select("ds", "address", "current_grade")
    same(pairs, [(day, address, grade) for day, grades in ((FIRST, "A"), (fixtures.DAY, "AB")) for address in ("1 Main St", "2 Oak Ave") for grade in grades])


def test_listings(spark, town):
    business = town[0]
    repeated = business.union(business.where("business_id = 'b1'"))
    same(categories.distinct_listings(repeated), fixtures.BUSINESS_ROWS)
    same(categories.category_label_variants(repeated), [("bars", 3, 3), ("restaurants", 1, 2), ("nail salons", 1, 1)])
    same(categories.top_categories_by_city(repeated), [
        ("las vegas", "nv", 1, "restaurants", 2), ("las vegas", "nv", 2, "bars", 1), ("henderson", "nv", 1, "bars", 1),
        ("henderson", "nv", 2, "nail salons", 1), ("toronto", "on", 1, "bars", 1)])
    same(listings.top_rated_by_postal_code(repeated), [
        ("89101", 1, "b3", "Clip Joint", 5.0, 5), ("89101", 2, "b1", "Taco Hut", 4.0, 10), ("89101", 3, "b2", "TACO HUT", 3.0, 30),
        ("89002", 1, "b4", "Noodle Bar", 2.5, 8), ("M5V 1A1", 1, "b5", "Taco Hut", 4.5, 2)])
    same(listings.weighted_stars_by_zip(repeated), [(*VEGAS, 3, 45, 155 / 45), (*HENDERSON, 1, 8, 2.5), (*TORONTO, 1, 2, 4.5)])
    broken = {"repeated_row": 1, "state_format": 1, "categories_missing": 1}
    rules = ["repeated_row", "state_format", "postal_code_format", "coordinates_missing", "coordinates_zero", "stars_range",
             "review_count_missing", "categories_missing"]
    same(listings.business_validation(repeated), [(rule, broken.get(rule, 0)) for rule in rules])
    groups = [("las vegas", "restaurants", "nv", "89101", 20.0, 3.5, 40, 2), ("las vegas", " bars", "nv", "89101", 10.0, 4.0, 10, 1),
              ("henderson", "nail salons", "nv", "89002", 8.0, 2.5, 8, 1), ("henderson", " bars", "nv", "89002", 8.0, 2.5, 16, 1),
              ("toronto", "bars", "on", "M5V 1A1", 2.0, 4.5, 2, 1)]
    same(categories.business_agg(business, grain="postal_code"), groups)
    same(categories.business_agg(business, grain="city"), [g[:3] + g[4:] for g in groups])


def test_feed_changes_compare_the_latest_line(spark, town):
    b1, b2, b3 = (list(row) for row in fixtures.BUSINESS_ROWS[:3])
    renamed, moved = b1[:1] + ["Other"] + b1[2:], b1[:2] + ["7 New St"] + b1[3:8] + [4.5] + b1[9:]
    lines = [(1, *renamed), (5, *moved), (2, *b2), (3, "b7", *b3[1:])]
    same(listings.feed_changes(spark.createDataFrame(lines, schemas.BUSINESS_FEED_LANDED), town[0]),
         [("b1", "changed", ["address", "stars"]), ("b7", "new", [])])


def test_neighbourhoods(spark, town):
    business, visits, inspection = town
    same(profile.grade_mix_by_neighbourhood(business, inspection), [(*VEGAS, "A", 1), (*VEGAS, "B", 1), (*HENDERSON, "A", 1)])
    earlier = fixtures.inspection(spark, FIRST).where("permit_number = 'PR0000001'")
    same(profile.grade_trend_by_neighbourhood(business, inspection.union(earlier)), [
        (*VEGAS, FIRST, "A", 1), (*VEGAS, fixtures.DAY, "A", 1), (*VEGAS, fixtures.DAY, "B", 1), (*HENDERSON, fixtures.DAY, "A", 1)])
    same(profile.monthly_checkins_by_neighbourhood(business, visits), [
        (*VEGAS, NEW_YEAR, 7, 3), (*HENDERSON, NEW_YEAR, 1, 1), (*TORONTO, NEW_YEAR, 2, 1)])
    same(profile.category_mix_by_neighbourhood(business), [
        (*VEGAS, "restaurants", 2, 3.5), (*VEGAS, "bars", 1, 4.0), (*HENDERSON, "nail salons", 1, 2.5), (*HENDERSON, "bars", 1, 2.5),
        (*TORONTO, "bars", 1, 4.5)])
    same(profile.checkin_share_by_category(business, visits), [
        (*VEGAS, "restaurants", 5, 5 / 7), (*VEGAS, "bars", 3, 3 / 7), (*HENDERSON, "nail salons", 1, 1.0), (*HENDERSON, "bars", 1, 1.0),
        (*TORONTO, "bars", 2, 1.0)])
    # The last permit's ZIP+4 equals no postal code.
    same(matching.permit_match_history(business, inspection), [
        (f"PR000000{i}", fixtures.DAY, n) for i, n in ((1, 2), (2, 2), (3, 1), (4, 0))])
