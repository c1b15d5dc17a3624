"""Scans of the landed input tables with their declared schemas.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder.  Reading with an explicit schema skips inference and lets Catalyst push
column pruning and filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hoodlens import schemas

_SCHEMAS: dict[str, T.StructType] = {
    "business": schemas.BUSINESS,
    "business_feed": schemas.BUSINESS_FEED,
    "checkin": schemas.CHECKIN,
    "inspection": schemas.INSPECTION,
    "inspection_archive": schemas.INSPECTION_ARCHIVE,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business")


def read_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_feed")


def read_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkin")


def read_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspection")


def read_inspection_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspection_archive")
