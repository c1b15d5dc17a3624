"""Randomised feed lines against a brute-force reading with Python's json module."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hoodlens import schemas
from hoodlens.sources import feed
from tests.test_sources import _python_land

FIELDS = ["business_id", "name", "address", "city", "state", "postal_code", "latitude",
          "longitude", "stars", "review_count", "categories"]
BIGINT = 2 ** 63
# Made-up JSON values of every kind for the declared fields.
scalar = st.one_of(
    st.none(), st.booleans(),
    st.integers(-(2 ** 70), 2 ** 70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(st.characters(blacklist_categories=("Cs",)), max_size=8),
)
value = st.one_of(scalar, st.lists(scalar, max_size=2), st.dictionaries(st.text(max_size=3), scalar, max_size=2))
record = st.dictionaries(st.sampled_from(FIELDS + ["is_open", "hours"]), value, max_size=8)


def _expected(line: str):
    row = _python_land(line)
    if row is None:
        return None
    review_count = row[9]
    if review_count is not None and not -BIGINT <= review_count < BIGINT:
        row = row[:9] + (None,) + row[10:]
    return row


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(record, st.booleans(), st.booleans()), min_size=1, max_size=30))
def test_landing_matches_python(spark, records):
    lines = []
    for rec, with_id, ascii_only in records:
        if with_id:
            rec = {**rec, "business_id": rec.get("business_id") if isinstance(rec.get("business_id"), str) else "b"}
        lines.append(json.dumps(rec, ensure_ascii=ascii_only))
    df = spark.createDataFrame(list(enumerate(lines)), schemas.BUSINESS_FEED)
    accepted, rejected = feed.land_business_feed(df)
    got = {r["line_no"]: tuple(r)[1:] for r in accepted.collect()}
    expected = {i: _expected(line) for i, line in enumerate(lines)}
    assert got == {i: v for i, v in expected.items() if v is not None}
    assert {r["line_no"] for r in rejected.collect()} == {i for i, v in expected.items() if v is None}
