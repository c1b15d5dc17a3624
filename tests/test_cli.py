"""The command line lists reports and writes one to Parquet."""

from __future__ import annotations

import os

from hoodlens.__main__ import main
from tests.conftest import data_root


def test_list_names_every_report(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "neighborhood_profile" in out and "publish_all" in out


def test_report_written_to_parquet(spark, tmp_path):
    target = str(tmp_path / "rating")
    main(["rating_by_grade", os.path.join(data_root(), "sf0.001"), "--output", target])
    assert spark.read.parquet(target).columns == ["current_grade", "matches", "avg_stars", "avg_demerits"]
