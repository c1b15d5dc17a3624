"""Missing cities, states and postal codes are taken from the nearest agreeing business."""

from __future__ import annotations

import itertools
import random

from hoodlens import schemas
from hoodlens.operators import repair
from hoodlens.operators.walking import EARTH_METRES
from tests.compare import diff_rows
from tests.test_walks_and_reactions import _metres


def _listing(spark, places):
    return spark.createDataFrame([(f"b{i:03}", "n", "a", *place, 4.0, 1, None) for i, place in enumerate(places)], schemas.BUSINESS)


def _locations(df):
    return [tuple(r) for r in df.orderBy("business_id").select("city", "state", "postal_code").collect()]


def test_worked_cases(spark):
    degree = 180 / 3.141592653589793 / EARTH_METRES  # a metre to the north, in degrees
    places = [
        (" Reno\t", "NV", "89501-1234", 39.5, -119.8),
        ("Sparks", "nv ", "89431", 39.5, -119.7),
        (None, "NV", "89431", 39.5, -119.8),          # the nearest has another postal code
        ("", None, " ", 39.5, -119.79),               # lacks everything
        ("Reno", None, "89431", 39.5, -119.8),        # agrees with nobody in both
        (None, "NV", None, 0.0, 0.0),                 # nowhere
        (None, "NV", None, None, -119.8),
        ("Paris", "NV", "1", 91.0, 0.0),              # gives nothing
        ("Paris", None, None, 48.9, 2.4),
        ("Suva", "fj", "1", -18.0, 179.99), ("Apia", "ws", "2", -18.0, -179.0), (None, None, None, -18.0, -179.99),  # date line
        ("Tie B", "tt", "1", 10 + 5.2 * degree, 10.0), ("Tie C", "tt", "2", 10 - 4.8 * degree, 10.0), (None, "tt", None, 10.0, 10.0),
    ]
    listing = _listing(spark, places)
    got = repair.repair_locations(listing.union(listing))
    assert _locations(got) == [
        ("reno", "nv", "89501"), ("sparks", "nv", "89431"), ("sparks", "nv", "89431"), ("reno", "nv", "89501"),
        ("reno", None, "89431"), (None, "nv", None), (None, "nv", None), ("paris", "nv", "1"), ("paris", None, None),
        ("suva", "fj", "1"), ("apia", "ws", "2"), ("suva", "fj", "1"),
        ("tie b", "tt", "1"), ("tie c", "tt", "2"), ("tie b", "tt", "1")]  # both are 5 metres away
    assert not diff_rows(repair.repair_locations(got).collect(), got.collect())
    assert repair.repair_locations(listing.limit(0)).isEmpty()


def test_equals_all_distances(spark):
    rng = random.Random(8)
    centres = [(36.1, -115.2), (36.1001, -115.2), (89.99, 10.0), (-89.99, 0.0), (0.0, 180.0), (0.0, -180.0), (45.0, 7.0)]
    places = []
    for _ in range(400):
        (lat, lon), spread = rng.choice(centres), rng.choice([0.0, 0.0001, 0.01, 1.0])
        lat, lon = lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)
        value = lambda names: rng.choice([*names, None])
        places.append((value("abc"), value("xyz"), value("12"), max(-90.0, min(90.0, lat)), max(-180.0, min(180.0, lon))))
    expected = []
    for place in places:
        agreeing = [(round(_metres(*place[3:], *d[3:])), i) for i, d in enumerate(places)
                    if None not in d[:3] and all(p in (None, v) for p, v in zip(place[:3], d[:3]))]
        expected.append(places[min(agreeing)[1]][:3] if agreeing else place[:3])
    assert sum(e != p[:3] for e, p in itertools.zip_longest(expected, places)) > 100
    assert _locations(repair.repair_locations(_listing(spark, places))) == expected
