"""Scans of the raw delivery formats and landing them as typed Parquet tables.

* Listings and check-ins arrive as JSON Lines.  They are read with the declared
  schema, never an inferred one; a line that does not parse becomes a row of
  NULLs under Spark's permissive mode, so one bad line does not stop a load.
* The inspection export is a ``;``-separated CSV with a header row.  Its columns
  are bound by header name and kept as text (an explicit CSV schema would bind
  by position), with empty fields as NULL.  Quoted fields may hold line breaks,
  so each file is parsed whole by one task (``multiLine``).

``land`` writes any of them as Parquet so later jobs get columnar scans with
pushed filters and pruned columns.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodlens import schemas


def read_business_json(spark: SparkSession, path: str) -> DataFrame:
    """Listings from JSON Lines, with the declared schema."""
    return spark.read.schema(schemas.BUSINESS).json(path)


def read_checkin_json(spark: SparkSession, path: str) -> DataFrame:
    """Packed check-ins from JSON Lines, with the declared schema."""
    return spark.read.schema(schemas.CHECKIN).json(path)


def read_inspection_csv(spark: SparkSession, path: str, ds: datetime.date | str | None = None) -> DataFrame:
    """The inspection export as its 20 text columns, bound by header name.

    With ``ds`` the rows are tagged with that snapshot day.  Columns missing from
    the header are NULL; extra columns are dropped.  Files of one folder must have
    the same header: one that differs fails the job rather than being misread.
    """
    raw = (spark.read.option("header", "true").option("sep", ";").option("quote", '"')
           .option("escape", '"').option("multiLine", "true").option("inferSchema", "false").option("enforceSchema", "false")
           .csv(path))
    present = set(raw.columns)
    cols = [F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c)
            for c in schemas.INSPECTION_COLUMNS]
    out = raw.select(*cols)
    if ds is not None:
        out = out.withColumn("ds", F.lit(ds).cast("date"))
    return out


def land(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing only its partitions when partitioned)."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views so reports can also be written in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
