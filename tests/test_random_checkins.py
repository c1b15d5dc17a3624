"""Randomised check-in chunks against a brute-force Python computation."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hoodlens import schemas
from hoodlens.operators import checkins

BASE = dt.datetime(2019, 1, 1)
# Made-up visit tokens: valid times (often repeated), malformed text and empties.
token = st.one_of(
    st.integers(0, 200).map(lambda m: (BASE + dt.timedelta(hours=m * 7)).strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["not-a-date", "2019-02-30 08:15:00", "??", ""]),
)
separator = st.sampled_from([", ", ",", ",  "])
chunk = st.tuples(st.sampled_from(["hot", "b1", "b2", "b3"]),
                  st.one_of(st.none(), st.lists(token, min_size=0, max_size=6), st.just([])),
                  separator)
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$")


def _pack(chunks):
    rows = []
    for business, tokens, sep in chunks:
        date = None if tokens is None else sep.join(tokens)
        rows.append((business, date))
    return rows


def _brute(rows):
    times = {}
    for business, date in rows:
        if date is None:
            continue
        for tok in re.split(r",\s*", date):
            if TIME.match(tok):
                try:
                    parsed = dt.datetime.strptime(tok, "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    continue
                times.setdefault(business, []).append(parsed)
    gaps = {}
    for business, ts in times.items():
        ts.sort()
        gaps[business] = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
    return times, gaps


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(chunk, min_size=1, max_size=25))
def test_gaps_match_brute_force(spark, chunks):
    rows = _pack(chunks)
    df = spark.createDataFrame(rows, schemas.CHECKIN)
    times, gaps = _brute(rows)
    for bucket in ("day", "hour"):
        got = {}
        for r in checkins.checkin_gaps(df, bucket=bucket).collect():
            if r["gap_seconds"] is not None:
                got.setdefault(r["business_id"], []).append(r["gap_seconds"])
        assert {b: sorted(v) for b, v in got.items()} == {b: sorted(v) for b, v in gaps.items() if v}
    totals = {r["business_id"]: (r["checkins"], r["gap_seconds"]) for r in
              checkins.checkin_gap_totals(df).collect()}
    assert totals == {b: (len(ts), int((max(ts) - min(ts)).total_seconds())) for b, ts in times.items()}
