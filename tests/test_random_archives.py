"""Randomised establishment exports written into ZIP archives and read back."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hoodlens import schemas
from hoodlens.sources import archives

# Made-up field text: delimiters, quotes, both line-break styles and non-ASCII letters.
field = st.text(st.sampled_from(list("ab ;\"\r\nÉ7-")), max_size=6)
record = st.lists(field, min_size=len(schemas.INSPECTION_COLUMNS),
                  max_size=len(schemas.INSPECTION_COLUMNS))


def _archive(rows) -> bytes:
    text = io.StringIO(newline="")
    writer = csv.writer(text, delimiter=";", lineterminator="\r\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow(schemas.INSPECTION_COLUMNS)
    writer.writerows(rows)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(archives.MEMBER, text.getvalue().encode("utf-8"))
    return buf.getvalue()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(record, min_size=1, max_size=5), min_size=1, max_size=3))
def test_archive_records_round_trip(spark, batches):
    rows = [(f"a{i}.zip", dt.date(2019, 7, 1 + i), dt.datetime(2019, 7, 1 + i), _archive(recs))
            for i, recs in enumerate(batches)]
    df = spark.createDataFrame(rows, schemas.INSPECTION_ARCHIVE)
    got = sorted((tuple(r) for r in archives.read_inspection_archives(df).collect()), key=repr)
    # A record whose fields are all empty is written as a blank-looking line of delimiters,
    # which still has fields; every field reads back as NULL when empty.
    expected = sorted(((f"a{i}.zip", dt.date(2019, 7, 1 + i)) + tuple(v or None for v in rec)
                       for i, recs in enumerate(batches) for rec in recs), key=repr)
    assert got == expected
