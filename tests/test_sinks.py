"""Table stores: Parquet folders with partition overwrite, and JDBC."""

from __future__ import annotations

import datetime as dt
import uuid

from hoodlens.sinks import JdbcTables, ParquetTables

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_partition_overwrite_replaces_only_given_days(spark, tmp_path):
    store = ParquetTables(str(tmp_path))
    d1, d2 = dt.date(2019, 7, 1), dt.date(2019, 7, 2)
    store.overwrite_partitions("t", spark.createDataFrame([(1, d1), (2, d2)], "v int, ds date"), "ds")
    store.overwrite_partitions("t", spark.createDataFrame([(3, d2)], "v int, ds date"), "ds")
    got = sorted((r["v"], r["ds"]) for r in store.read(spark, "t").collect())
    assert got == [(1, d1), (3, d2)]
    store.overwrite_partitions("t", spark.createDataFrame([(3, d2)], "v int, ds date"), "ds")
    assert sorted((r["v"], r["ds"]) for r in store.read(spark, "t").collect()) == got


def test_jdbc_overwrite_and_truncate(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex[:8]};create=true"
    store = JdbcTables(url, {"driver": DERBY})
    first = spark.createDataFrame([("a", 1.5, 2)], "city string, avg_hour double, n bigint")
    assert store.overwrite("hourly", first).count() == 1
    second = spark.createDataFrame([("b", 2.5, 3), ("c", None, 4)], "city string, avg_hour double, n bigint")
    assert sorted(r["city"] for r in store.overwrite("hourly", second).collect()) == ["b", "c"]
    keep = JdbcTables(url, {"driver": DERBY}, truncate=True)
    assert keep.overwrite("hourly", first).count() == 1


def test_jdbc_tables_are_read_in_partitions(spark):
    store = JdbcTables(f"jdbc:derby:memory:test{uuid.uuid4().hex[:8]};create=true", {"driver": DERBY}, num_partitions=4)
    rows = [(f"c{i}", i if i % 10 else None) for i in range(100)]
    read = store.overwrite("counts", spark.createDataFrame(rows, "city string, n bigint"))
    parts = read.rdd.glom().map(len).collect()
    assert len(parts) == 4 and min(parts) > 10 and sorted(map(tuple, read.collect())) == sorted(rows)


def test_publish_all_through_configured_jdbc(spark):
    import os

    from hoodlens.plans import jobs
    from tests.conftest import data_root

    url = f"jdbc:derby:memory:pub{uuid.uuid4().hex[:8]};create=true"
    spark.conf.set("spark.hoodlens.publish.jdbc.url", url)
    spark.conf.set("spark.hoodlens.publish.jdbc.driver", DERBY)
    try:
        counts = {r["table_name"]: r["rows"] for r in
                  jobs.publish_all(spark, os.path.join(data_root(), "sf0.001")).collect()}
        store = JdbcTables(url, {"driver": DERBY})
        assert {name: store.read(spark, name).count() for name in counts} == counts
    finally:
        spark.conf.unset("spark.hoodlens.publish.jdbc.url")
        spark.conf.unset("spark.hoodlens.publish.jdbc.driver")


def test_published_files_keep_declared_types(spark, tmp_path):
    import os

    from hoodlens import schemas
    from hoodlens.plans import jobs
    from tests.conftest import data_root

    spark.conf.set("spark.hoodlens.publish.dir", str(tmp_path))
    try:
        counts = {r["table_name"]: r["rows"] for r in
                  jobs.publish_files(spark, os.path.join(data_root(), "sf0.001")).collect()}
    finally:
        spark.conf.unset("spark.hoodlens.publish.dir")
    declared = {
        "business_agg": schemas.BUSINESS_AGG,
        "avg_checkin": schemas.AVG_CHECKIN,
        "health_grade": schemas.INSPECTION_RAW,
        "grade_review": schemas.GRADE_REVIEW,
    }
    for name, schema in declared.items():
        written = spark.read.parquet(str(tmp_path / "files" / name))
        assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in schema]
        assert written.count() == counts[name]
