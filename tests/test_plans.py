"""Shape of the physical plans: no Python on the hot path, no all-pairs joins,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from hoodlens.plans import jobs
from hoodlens.reference_sql import reference_sql
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that write before returning; their plans are checked through the operators instead.
SKIP = {"publish_all", "publish_files", "jdbc_overwrite", "latest_grade_stream",
        "avg_checkin_hours_stream", "land_business_feed", "bad_checkin_tokens", "orphan_checkins",
        "business_agg", "avg_checkin", "health_grade", "grade_review", "grade_review_backfill"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(reference_sql()) - SKIP))
def test_no_python_and_no_all_pairs(spark, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not [n for n in PYTHON_NODES + ALL_PAIRS if n in text], text


def test_snapshot_day_is_pushed_to_the_scan(spark):
    from hoodlens.operators.inspections import health_grade
    from hoodlens.sources import tables
    text = plan_text(health_grade(tables.read_inspection(spark, os.path.join(data_root(), "sf0.001"))))
    assert "PushedFilters: [IsNotNull(ds), EqualTo(ds," in text


def test_listing_scan_reads_only_needed_columns(spark):
    from hoodlens.operators.categories import business_agg
    from hoodlens.sources import tables
    text = plan_text(business_agg(tables.read_business(spark, os.path.join(data_root(), "sf0.001"))))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "name" not in schema_line and "address" not in schema_line


def test_stored_snapshots_prune_on_day(spark, tmp_path):
    from hoodlens.operators.inspections import health_grade
    from hoodlens.sources import raw, tables
    stored = raw.land(tables.read_inspection(spark, os.path.join(data_root(), "sf0.001")),
                      str(tmp_path / "snapshots"), "ds")
    text = plan_text(health_grade(stored, "2019-06-30"))
    assert "PartitionFilters: [isnotnull(ds" in text and "(ds#" in text
