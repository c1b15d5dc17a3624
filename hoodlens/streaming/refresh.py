"""Incremental nightly refresh from arriving inspection archives.

Archives arrive as rows of a file stream.  Each micro-batch:

1. fingerprints its archives (SHA-256 of the bytes) and drops those whose bytes
   were already applied in an earlier batch, or earlier in this batch by arrival
   time: a re-delivered archive changes nothing;
2. parses the remaining archives and writes their records to a snapshot table
   partitioned by day and archive, replacing only those partitions;
3. records the applied archives in a ledger partitioned by batch id;
4. republishes ``health_grade`` and ``grade_review`` for the greatest day seen
   so far, unless a newer day has already been published.

Every write replaces exactly the partitions or tables the batch owns, so a batch
replayed after a failure rewrites the same data; the stream checkpoint records
which files were consumed, so a restart neither loses nor repeats archives.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoodlens import schemas
from hoodlens.operators.matching import grade_review
from hoodlens.sinks import ParquetTables
from hoodlens.sources.archives import read_inspection_archives
from hoodlens.streaming.common import path_exists


#: Records of all days; a table without records has no files to take a schema from.
SNAPSHOTS = T.StructType([T.StructField(c, T.StringType()) for c in schemas.INSPECTION_COLUMNS]
                         + [T.StructField("ds", T.DateType()), T.StructField("archive_name", T.StringType())])


class NightlyRefresh:
    """Applies archive micro-batches to a snapshot table and republishes the newest day.

    ``state`` holds the snapshot records, the ledger and the publish marker;
    ``published`` receives ``health_grade`` and ``grade_review``.
    """

    def __init__(self, business: DataFrame, state: ParquetTables, published: ParquetTables):
        self.business = business
        self.state = state
        self.published = published

    def _read_if_exists(self, spark: SparkSession, name: str) -> DataFrame | None:
        if path_exists(spark, self.state.path(name)):
            return self.state.read(spark, name)
        return None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prints = batch.select("archive_name", "ds", "received_at",
                              F.sha2("content", 256).alias("digest"))
        ledger = self._read_if_exists(spark, "ledger")
        if ledger is not None:
            earlier = ledger.where(F.col("batch_id") < batch_id).select("digest")
            prints = prints.join(earlier, "digest", "left_anti")
        fresh = (prints.groupBy("digest")
                 .agg(F.min_by(F.struct("archive_name", "ds", "received_at"),
                               F.struct("received_at", "archive_name")).alias("a"))
                 .select("digest", "a.*")
                 .withColumn("batch_id", F.lit(batch_id).cast("long")))
        fresh = fresh.cache()
        try:
            chosen = batch.join(fresh.select("archive_name"), "archive_name", "left_semi")
            records = read_inspection_archives(chosen).select(
                *schemas.INSPECTION_COLUMNS, "ds", "archive_name")
            self.state.overwrite_partitions("snapshots", records, "ds", "archive_name")
            self.state.overwrite_partitions("ledger", fresh, "batch_id")
        finally:
            fresh.unpersist()
        self._publish(spark, batch_id)

    def _publish(self, spark: SparkSession, batch_id: int) -> None:
        ledger = self._read_if_exists(spark, "ledger")
        if ledger is None:
            return
        ledger = ledger.where(F.col("batch_id") <= batch_id)
        newest = ledger.agg(F.max("ds")).first()[0]
        if newest is None:
            return
        marker = self._read_if_exists(spark, "published_day")
        if marker is not None:
            done = marker.where(F.col("batch_id") < batch_id).agg(F.max("ds")).first()[0]
            if done is not None and newest < done:
                return
        day = (self.state.read(spark, "snapshots", SNAPSHOTS).where(F.col("ds") == F.lit(newest))
               .select(*schemas.INSPECTION_COLUMNS, "ds"))
        self.published.overwrite("health_grade", day.select(*schemas.INSPECTION_COLUMNS))
        self.published.overwrite("grade_review", grade_review(self.business, day, newest))
        marker_row = spark.createDataFrame([(newest, batch_id)], "ds date, batch_id long")
        self.state.overwrite_partitions("published_day", marker_row, "batch_id")


def refresh_writer(archive_stream: DataFrame, refresh: NightlyRefresh):
    """The streaming writer; run it with ``run_available`` or ``start``."""
    return archive_stream.writeStream.foreachBatch(refresh.apply)


def refresh_folders(publish_dir: str, state_dir: str, key: str) -> tuple[str, str, str]:
    """(published folder, state folder, stream checkpoint) for one archive source."""
    return (posixpath.join(publish_dir, "nightly_refresh", key),
            posixpath.join(state_dir, "nightly_refresh", key, "tables"),
            posixpath.join(state_dir, "nightly_refresh", key, "checkpoint"))
