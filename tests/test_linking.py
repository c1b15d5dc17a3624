"""Linking permits to listings against a comparison of every pair of names."""

from __future__ import annotations

import random

import pytest

from hoodlens import schemas
from hoodlens.operators import linking
from tests import fixtures


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _clean(text):
    return " ".join((text or "").lower().split())


def _misspelt(rng, name):
    letters = list(name)
    for _ in range(rng.randint(0, 1 + len(name) // 5)):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", " ", "饭"])
    return "".join(letters)


@pytest.fixture(scope="module")
def made_up():
    """Listings and permits with odd names, crowded and quiet addresses, ties and gaps."""
    rng = random.Random(3)
    stems = ["a", "Bo", "Taco", "Noodle Bar", "Café del Sol", "饭店 Golden Dragon", "The Very Long Name of a Resort Casino", "   ", None]
    streets = ["1 Main St", "1 MAIN ST, Ste 4", " 2  Oak Ave ", "3 Elm Rd", "", None, ", Ste 3"]
    zips = ["89101", "89101-1234", " 89102", "", None]
    listings = [(f"b{i:03}", stem and _misspelt(rng, stem), rng.choice(streets), "Las Vegas", rng.choice(["NV", "nv", "NV ", "AZ"]),
                 rng.choice(zips), None, None, 3.0, 1, None) for i, stem in enumerate(rng.choice(stems) for _ in range(260))]
    permits = [(f"PR{i:07}", stem and _misspelt(rng, stem), rng.choice(streets), rng.choice(zips))
               for i, stem in enumerate(rng.choice(stems) for _ in range(200))]
    return listings + listings[:9], permits + permits[:9]


def _expected(listings, permits, least):
    def place(name, address, zip_code):
        return _clean(name), _clean((address or "").split(",")[0]), (zip_code or "").strip(" ")[:5]
    found = {}
    for permit, name, address, zip_code in permits:
        name, *where = place(name, address, zip_code)
        for business_id, other, address, _, state, postal_code, *_ in listings:
            other, *there = place(other, address, postal_code)
            if state.lower() == "nv" and where == there and name and other and all(where):
                alike = 1 - _distance(name, other) / max(len(name), len(other))
                if alike >= least:
                    found[permit] = min(found.get(permit, (0, "")), (-alike, business_id))
    return {k: (b, -s) for k, (s, b) in found.items()}


@pytest.mark.parametrize("crowded", [0, 5, 1000])
@pytest.mark.parametrize("least", [0.8, 0.6, 1.0])
def test_links_equal_all_pairs(spark, made_up, crowded, least):
    listings, permits = made_up
    rows = []
    for number, name, address, zip_code in permits:
        values = dict.fromkeys(schemas.INSPECTION_COLUMNS) | {
            "permit_number": number, "restaurant_name": name, "address": address, "zip_code": zip_code}
        rows.append((*(values[c] for c in schemas.INSPECTION_COLUMNS), fixtures.DAY))
    found = linking.link_permits_to_listings(
        spark.createDataFrame(listings, schemas.BUSINESS), spark.createDataFrame(rows, schemas.INSPECTION),
        similarity=least, crowded=crowded).collect()
    expected = _expected(listings, permits, least)
    assert len(found) == len(expected) > 5
    assert {r.permit_number: (r.business_id, pytest.approx(r.similarity)) for r in found} == expected


def test_misspelt_name_and_other_suite(spark):
    listings = [("b1", "Golden Dragon", "9 Fir St, Ste 2", "Reno", "NV", "89501", None, None, 4.0, 1, None)]
    values = dict.fromkeys(schemas.INSPECTION_COLUMNS) | {
        "permit_number": "PR1", "restaurant_name": "GOLDEN  DRAGN ", "address": "9 FIR ST, STE 7", "zip_code": "89501-0001"}
    permits = [(*(values[c] for c in schemas.INSPECTION_COLUMNS), fixtures.DAY)]
    found = linking.link_permits_to_listings(spark.createDataFrame(listings, schemas.BUSINESS),
                                             spark.createDataFrame(permits, schemas.INSPECTION)).collect()
    assert [tuple(r) for r in found] == [("PR1", "b1", pytest.approx(12 / 13))]
