"""Reading the establishment CSV out of nightly ZIP archives.

Spark has no ZIP reader, so this is the one operator that runs Python on the
executors: ``mapInArrow`` receives archive rows in Arrow batches, opens each
archive from its bytes, streams the member through the standard CSV reader
(quoted fields may hold the delimiter, doubled quotes and line breaks) and yields
Arrow batches of records.  Each archive is handled by one task and is never
gathered on the driver.  Input batches are capped by
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by default), so a batch
holds a few archives; memory per task is one batch plus one output batch.
"""

from __future__ import annotations

import csv
import functools
import hashlib
import io
import sys
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoodlens.schemas import INSPECTION_COLUMNS

MEMBER = "restaurant_establishments.csv"
DELIMITER = ";"
BATCH_ROWS = 8192
# Stands for a carriage return inside a record while the csv module reads it.  A lone
# surrogate cannot occur in decoded UTF-8.
CARRIAGE_RETURN = "\udc0d"

RECORD_SCHEMA = T.StructType(
    [T.StructField("archive_name", T.StringType()), T.StructField("ds", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in INSPECTION_COLUMNS])


def _lines(text):
    """Lines that end at LF; a carriage return ends nothing unless an LF follows."""
    for line in text:
        end = "\r\n" if line.endswith("\r\n") else "\n" if line.endswith("\n") else ""
        yield line[:len(line) - len(end)].replace("\r", CARRIAGE_RETURN) + end


def _records(content: bytes, member: str):
    """Yield each data record of ``member`` as a list aligned to INSPECTION_COLUMNS."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if member not in archive.namelist():
            return
        with archive.open(member) as raw:
            csv.field_size_limit(2**31 - 1)
            text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="\n")
            reader = csv.reader(_lines(text), delimiter=DELIMITER, quotechar='"', doublequote=True)
            header = next(reader, None)
            if header is None:
                return
            position = {name: i for i, name in enumerate(header)}
            index = [position.get(c) for c in INSPECTION_COLUMNS]
            for record in reader:
                if not record:
                    continue
                yield [(record[i].replace(CARRIAGE_RETURN, "\r") or None)
                       if i is not None and i < len(record) else None for i in index]


def _arrow_schema() -> pa.Schema:
    return pa.schema([("archive_name", pa.string()), ("ds", pa.date32())]
                     + [(c, pa.string()) for c in INSPECTION_COLUMNS])


def _explode_archives(batches, member: str = MEMBER):
    schema = _arrow_schema()
    for batch in batches:
        names = batch.column("archive_name").to_pylist()
        days = batch.column("ds").to_pylist()
        contents = batch.column("content")
        for i, (name, ds) in enumerate(zip(names, days)):
            rows: list[list] = []
            for record in _records(contents[i].as_py(), member):
                rows.append(record)
                if len(rows) >= BATCH_ROWS:
                    yield _to_batch(schema, name, ds, rows)
                    rows = []
            if rows:
                yield _to_batch(schema, name, ds, rows)


def _to_batch(schema: pa.Schema, name: str, ds, rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array([name] * len(rows), pa.string()), pa.array([ds] * len(rows), pa.date32())]
    arrays += [pa.array(list(col), pa.string()) for col in columns]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def read_inspection_archives(archives: DataFrame, member: str = MEMBER) -> DataFrame:
    """One row per data record of every archive: archive name, day and 20 text columns.

    ``archives`` has ``archive_name``, ``ds`` and ``content``; ``member`` names the
    CSV inside each archive (other members are ignored).
    """
    # Ship this module's code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Archives that share a Parquet row group would otherwise be read by one task.
    spread = archives.select("archive_name", "ds", "content").repartition("archive_name")
    return spread.mapInArrow(
        functools.partial(_explode_archives, member=member), RECORD_SCHEMA)


# The snapshot day in an archive's file name, as eight digits (yyyyMMdd).
DAY_IN_NAME = r"(\d{8})"


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Archive files in a folder as archive rows, using Spark's ``binaryFile`` source.

    ``archive_name`` is the file name, ``ds`` the day its name carries and
    ``received_at`` the file's modification time.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(
        name.alias("archive_name"),
        F.try_to_date(F.regexp_extract(name, DAY_IN_NAME, 1), "yyyyMMdd").alias("ds"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content")


def distinct_archives(archives: DataFrame) -> DataFrame:
    """Archives in arrival order, skipping any whose bytes equal an earlier archive's.

    Only a fingerprint (SHA-256 of the bytes) and the arrival time are shuffled;
    the chosen archive names then select the content with a semi join.
    """
    prints = archives.select("archive_name", "received_at", F.sha2("content", 256).alias("digest"))
    first = (prints.groupBy("digest")
             .agg(F.min_by("archive_name", F.struct("received_at", "archive_name")).alias("archive_name")))
    return archives.join(first.select("archive_name"), "archive_name", "left_semi")


def _digest_members(batches, member: str = MEMBER):
    for batch in batches:
        digests = []
        for content in batch.column("content"):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                found = member in archive.namelist()
                # Read in parts, as a member may be far larger than its archive.
                digest = hashlib.sha256()
                with archive.open(member) if found else io.BytesIO() as raw:
                    while part := raw.read(1 << 20):
                        digest.update(part)
                digests.append(digest.hexdigest() if found else None)
        yield pa.RecordBatch.from_arrays([batch.column("archive_name"), pa.array(digests, pa.string())],
                                         ["archive_name", "member_digest"])


def member_digests(archives: DataFrame, member: str = MEMBER) -> DataFrame:
    """``(archive_name, member_digest)``: SHA-256 of the CSV in each archive, null where there is none."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (archives.select("archive_name", "content").repartition("archive_name")
            .mapInArrow(functools.partial(_digest_members, member=member), "archive_name string, member_digest string"))


def delivery_report(archives: DataFrame) -> DataFrame:
    """What was delivered for each calendar day, from the first to the last day of any archive.

    Per day: ``archives`` of different content and their ``redeliveries``, the first and last
    time of arrival, the distinct ``permits`` recorded, and ``copied_archives``, how many of
    the contents hold an establishment file that some archive of another day holds, too.
    Days without an archive have zero counts, so missing nights show.
    """
    prints = archives.select("archive_name", "ds", "received_at", F.sha2("content", 256).alias("digest"))
    contents = prints.groupBy("ds", "digest").agg(F.min("archive_name").alias("archive_name"), F.count("*").alias("n"),
                                                  F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    distinct = archives.join(contents.select("archive_name"), "archive_name", "left_semi")
    permits = (read_inspection_archives(distinct).select("ds", "permit_number")
               .groupBy("ds").agg(F.count_distinct("permit_number").alias("permits")))
    files = contents.select("ds", "archive_name").join(member_digests(distinct), "archive_name")
    shared = (files.groupBy("member_digest").agg((F.min("ds") != F.max("ds")).alias("shared"))
              .where("shared and member_digest is not null").select("member_digest"))
    copied = files.join(shared, "member_digest").groupBy("ds").agg(F.count("*").alias("copied_archives"))
    days = contents.groupBy("ds").agg(
        F.count("*").alias("archives"), (F.sum("n") - F.count("*")).alias("redeliveries"),
        F.min("first").alias("first_received"), F.max("last").alias("last_received"))
    calendar = (archives.agg(F.min("ds").alias("low"), F.max("ds").alias("high")).where("low is not null")
                .select(F.explode(F.sequence("low", "high")).alias("ds")))
    return (calendar.join(days, "ds", "left").join(permits, "ds", "left").join(copied, "ds", "left")
            .fillna(0, ["archives", "redeliveries", "permits", "copied_archives"])
            .select("ds", "archives", "redeliveries", "first_received", "last_received", "permits", "copied_archives"))
