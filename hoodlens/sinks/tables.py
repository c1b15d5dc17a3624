"""Where published outputs and quarantine tables are written.

A ``TableStore`` overwrites a named table and reads it back.  ``ParquetTables``
keeps each table as a Parquet folder under a shared root; ``JdbcTables`` writes to
a relational database, dropping and recreating the table or truncating it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoodlens.session import JDBC_URL_CONF, checkpoint_root, publish_root


class TableStore:
    """Overwrite and read named tables."""

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        raise NotImplementedError

    def update(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with rows that may have been computed from it.

        They are complete, in the checkpoint folder, before the old table is replaced.
        """
        return self.overwrite(name, materialize(df))


class ParquetTables(TableStore):
    """Tables as Parquet folders ``<root>/<name>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(df.sparkSession, name)

    def overwrite_partitions(self, name: str, df: DataFrame, *partition_cols: str,
                             days: list | None = None, filled: set | None = None) -> DataFrame:
        """Replace the partitions present in ``df``; other partitions stay.

        ``days`` lists the days that ``df`` was computed for, when the one partition
        column is a day: those that now have no rows become empty.  ``filled`` are the
        days that have rows; when not given, ``df`` is kept in the checkpoint folder
        to find them, so give them where ``df`` is large and they are known.
        """
        spark = df.sparkSession
        if days is not None and filled is None:
            df = materialize(df)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(self.path(name)))
        if days is not None:
            (column,) = partition_cols
            if filled is None:
                filled = {r[0] for r in df.select(column).distinct().collect()}
            nothing = df.drop(column).limit(0)
            for day in set(days) - filled:
                nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={day}")
        return self.read(spark, name, df.schema)

    def append_new(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append the rows of ``df`` whose ``key`` the table does not hold yet.

        Adding the same rows again, in this run or a later one, changes nothing.
        """
        spark, path = df.sparkSession, self.path(name)
        df.limit(0).write.mode("ignore").parquet(path)
        df.join(self.read(spark, name, df.schema).select(key).distinct(), key, "left_anti") \
            .select(*df.columns).write.mode("append").parquet(path)
        return self.read(spark, name, df.schema)

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table; with ``schema`` also one that has no rows yet."""
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(self.path(name))


class JdbcTables(TableStore):
    """Tables in a database reached over JDBC.

    ``truncate=True`` keeps the existing table definition (declared types,
    indexes, grants) and only replaces its rows; otherwise overwrite drops and
    recreates the table from the DataFrame's schema.  ``num_partitions`` caps the
    number of concurrent connections that a write or a read opens.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None,
                 truncate: bool = False, num_partitions: int = 8):
        self.url = url
        self.properties = dict(properties or {})
        self.truncate = truncate
        self.num_partitions = num_partitions

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        writer = df.write.mode("overwrite").option("truncate", str(self.truncate).lower())
        writer.option("numPartitions", str(self.num_partitions)).jdbc(self.url, name, properties=self.properties)
        return self.read(df.sparkSession, name)

    def read(self, spark: SparkSession, name: str, column: str | None = None) -> DataFrame:
        """The table, read over ``num_partitions`` connections that split it by a whole-number column.

        ``column`` is by default the first such column of the table; without one, or with a
        single value in it, the table is read over one connection.
        """
        whole = spark.read.jdbc(self.url, name, properties=self.properties)
        numbers = [f.name for f in whole.schema if isinstance(f.dataType, T.IntegralType)]
        column = column or next(iter(numbers), None)
        if not column or self.num_partitions < 2:
            return whole
        low, high = whole.agg(F.min(column), F.max(column)).first()
        if low is None or low == high:
            return whole
        # Rows without a value are read with the first partition.
        return spark.read.jdbc(self.url, name, column=column, lowerBound=low, upperBound=high + 1,
                               numPartitions=self.num_partitions, properties=self.properties)


def default_store(spark: SparkSession) -> TableStore:
    """The store named by the session: JDBC if a URL is configured, else Parquet."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        prefix = JDBC_URL_CONF.rsplit(".", 1)[0] + "."
        props = {k[len(prefix):]: v for k, v in spark.conf.getAll.items()
                 if k.startswith(prefix) and k != JDBC_URL_CONF}
        return JdbcTables(url, props)
    return ParquetTables(publish_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Used before a group of writes so that every result is complete before the
    first table is replaced, and to cut long lineage; the checkpoint is reliable,
    so a lost executor does not force recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
