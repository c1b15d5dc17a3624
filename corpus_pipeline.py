"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run`` writes every
stage's result as Parquet and reads it back as the next stage's documents, so a lost
executor never costs more than the stage at hand.

``docs`` has the columns of the documents table and possibly others, which stay.  Rows
without a text, or with a null or repeated ``doc_id``, are documents like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodlens.llm import jobs, mixing, near_duplicates, packing, quality, toxicity
from hoodlens.llm.components import stored
from hoodlens.session import checkpoint_root
from hoodlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    grammar = toxicity.fit(docs, labels.where(~jobs.held_out()))
    return docs.where(grammar.score("text") < jobs.TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; texts that share an id are judged one by one."""
    row = F.struct("doc_id", F.xxhash64("text", "lang", "source"))
    rejected = (quality.quality_verdicts(docs.withColumn("doc_id", row)).where("not kept")
                .select(F.col("doc_id").alias("rejected")))
    return docs.join(rejected, row == F.col("rejected"), "left_anti")


def _keyed(docs: DataFrame) -> DataFrame:
    """``(row, doc)``: every row with a number of its own, stored so that it stays the same."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every near-duplicate group, and one of rows that repeat id and text.

    Rows are compared one by one, whatever their ids; the smallest id of a group stays.
    """
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = keyed.select("row", F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row").alias("place"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
            .groupBy("component_id").agg(F.min("place")["row"].alias("row")))
    return keyed.join(kept, "row", "left_semi").select("doc.*").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, repeated or left out to bring each source near its target.

    Rows that share an id, or have none, are drawn one by one.
    """
    checkpoint_root(spark)
    keyed = _keyed(docs)
    sized = jobs.sized_documents(keyed.select("row", "doc.doc_id", "doc.source", "doc.text"),
                                 spark.read.parquet(table_path(data_dir, "labels")))
    taken = (mixing.mix(sized, jobs.mix_targets(sized), cut_last=False, identity=jobs.DOCUMENT_IDENTITY)
             .where("taken > 0").select("row", (F.col("taken") / F.col("size")).cast("int").alias("times")))
    return (keyed.join(taken, "row").select("doc", F.explode(F.sequence(F.lit(1), "times")))
            .select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces in sequences of at most 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus_{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
