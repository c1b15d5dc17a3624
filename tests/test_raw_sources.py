"""Raw delivery formats: JSON Lines and the ';' CSV export, landed and read back."""

from __future__ import annotations

import datetime as dt
import os

from hoodlens import schemas
from hoodlens.sources import raw, tables
from tests.compare import diff_rows
from tests.conftest import data_root


def test_business_and_checkin_json_round_trip(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    business = tables.read_business(spark, folder)
    business.write.json(str(tmp_path / "business"))
    assert not diff_rows(raw.read_business_json(spark, str(tmp_path / "business")).collect(),
                         business.collect())
    checkin = tables.read_table(spark, folder, "checkin")
    checkin.write.json(str(tmp_path / "checkin"))
    assert not diff_rows(raw.read_checkin_json(spark, str(tmp_path / "checkin")).collect(),
                         checkin.collect())


def test_corrupt_json_line_becomes_nulls(spark, tmp_path):
    path = tmp_path / "b.json"
    # Made-up listing lines; the second is cut short.
    path.write_text('{"business_id": "x1", "stars": 4.0}\n{"business_id": "x2", "sta\n')
    got = raw.read_business_json(spark, str(path)).collect()
    assert len(got) == 2 and got[0]["business_id"] == "x1" and got[1]["business_id"] is None


def test_inspection_csv_binds_by_header_and_keeps_text(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    day = tables.read_inspection(spark, folder).where("ds = DATE'2019-06-30'")
    expected = day.select(*schemas.INSPECTION_COLUMNS).collect()
    shuffled = list(reversed(schemas.INSPECTION_COLUMNS))
    (day.select(*shuffled).coalesce(1).write.option("header", "true").option("sep", ";")
     .option("quote", '"').option("escape", '"').option("quoteAll", "false")
     .option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(str(tmp_path / "export")))
    got = raw.read_inspection_csv(spark, str(tmp_path / "export"), dt.date(2019, 6, 30))
    assert got.columns == schemas.INSPECTION_COLUMNS + ["ds"]
    assert not diff_rows(got.drop("ds").collect(), expected)


def test_land_partitioned_replaces_only_its_days(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    inspection = tables.read_inspection(spark, folder)
    target = str(tmp_path / "landed")
    raw.land(inspection, target, "ds")
    one_day = inspection.where("ds = DATE'2019-06-30'")
    landed = raw.land(one_day, target, "ds")
    assert landed.count() == inspection.count()
