"""The walking-distance map, reactions to inspections, and the run from deliveries."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from hoodlens import schemas
from hoodlens.operators import listings, profile, reactions, walking
from hoodlens.plans import jobs
from hoodlens.sources import archives, feed, tables
from tests import fixtures
from tests.compare import diff_rows


def _metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2))


def _permits(spark, rows, day=fixtures.DAY):
    return spark.createDataFrame([(*(r.get(c) for c in schemas.INSPECTION_COLUMNS), day) for r in rows], schemas.INSPECTION)


def test_map_equals_all_distances(spark):
    rng = random.Random(4)
    corners = [(35.0, -120.0), (42.0, -114.0), (42.004, -117.0), (36.1, -115.1), (34.95, -115.0), (0.0, 0.0)]
    points = [(lat + rng.uniform(-0.02, 0.02), lon + rng.uniform(-0.02, 0.02)) for lat, lon in corners for _ in range(9)]
    shops = [(f"b{i}", "n", "a", "c", "AZ", "z", lat, lon, [4.0, 2.5, None][i % 3], 1, ["Bars, Restaurants", "Nail Salons", None][i % 3])
             for i, (lat, lon) in enumerate(points)] + [("x", "n", "a", "c", "NV", "z", None, -115.0, 1.0, 1, "Bars")]
    permits = [{"permit_number": f"P{i}", "latitude": f"{lat:.8f}", "longitude": f"{lon:.8f}", "current_grade": ["A", None][i % 4 == 0],
                "current_demerits": ["3", "NA"][i % 2]} for i, (lat, lon) in enumerate(points[::-1])]
    expected = defaultdict(lambda: ([], []))
    for y in range(3500, 4201):
        for x in range(-12000, -11399):
            for shop in shops:
                if shop[6] is not None and abs(shop[6] - y / 100) < 0.02 and _metres(shop[6], shop[7], y / 100, x / 100) <= 1000:
                    expected[y / 100, x / 100][0].append(shop)
            for p in permits:
                lat, lon = float(p["latitude"]), float(p["longitude"])
                if p["current_grade"] and abs(lat - y / 100) < 0.02 and _metres(lat, lon, y / 100, x / 100) <= 1000:
                    expected[y / 100, x / 100][1].append(p)
    mean = lambda values: sum(values) / len(values) if values else None
    rows = [(*spot, len(s), *[sum(kind in (b[10] or "") for b in s) for kind in ("Restaurants", "Bars", "Salons")],
             mean([b[8] for b in s if b[8]]), len(p), mean([3 for q in p if q["current_demerits"] == "3"])) for spot, (s, p) in expected.items()]
    got = walking.walking_distance_map(spark.createDataFrame(shops + shops[:4], schemas.BUSINESS), _permits(spark, permits + permits[:4]))
    assert len(rows) > 30 and not diff_rows(got.collect(), rows)


def test_visits_before_and_after_an_inspection(spark):
    place = {"restaurant_name": "Taco Hut", "address": "1 Main St", "zip_code": "89101"}
    permits = [place | {"permit_number": "P1", "current_grade": " a", "date_current": "2019-03-10 09:00:00", "previous_grade": "B",
                        "date_previous": "2019-01-02 00:00:00"},  # too close to the first visit
               place | {"permit_number": "P2", "current_grade": "A", "date_current": "2019-03-10 23:00:00", "previous_grade": "A",
                        "date_previous": "2019-03-10 01:00:00"},
               place | {"permit_number": "P3", "current_grade": "C", "date_current": "soon", "previous_grade": "", "date_previous": "2019-03-10 01:00:00"}]
    visits = ["2019-01-01", "2019-02-09", "2019-02-10", "2019-03-09", "2019-03-10", "2019-03-11", "2019-04-07", "2019-04-08", "2019-06-01"]
    chunk = ("b1", ",".join(f"{v} 12:00:00" for v in visits) + ",2019-03-11 12:00:00")
    got = reactions.visits_around_inspections(fixtures.business(spark), spark.createDataFrame([chunk, chunk, ("b2", None)], schemas.CHECKIN),
                                              _permits(spark, permits + permits[:1]))
    # Each of the two permits: two visits in the 28 days before, three after.
    assert [tuple(r) for r in got.select("grade", "inspections", "visits_before", "visits_after").collect()] == [("A", 2, 4, 6)]


def test_run_from_deliveries_uses_the_updated_inputs(spark, sf_small):
    got = [jobs.publish_from_deliveries(spark, sf_small).collect() for _ in range(2)]
    accepted, _ = feed.land_business_feed(tables.read_business_feed(spark, sf_small))
    listing = listings.merge_feed(tables.read_business(spark, sf_small), accepted)
    permits = archives.read_inspection_archives(archives.distinct_archives(tables.read_inspection_archive(spark, sf_small)))
    expected = profile.neighborhood_profile(listing, tables.read_checkin(spark, sf_small), permits, dt.date(2019, 7, 3))
    assert got[0] and not diff_rows(got[0], got[1]) and not diff_rows(got[0], expected.collect())
