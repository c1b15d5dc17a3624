"""The operators applied to a folder of tables, with production settings.

Each job takes ``(spark, data_dir)`` and returns one row per document, vector, piece or
notice, for whole tables.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodlens.llm import (embedding_links, fill_in_middle, licences, merkle, mixing, near_duplicates, packing, quality,
                          repeats, token_files, toxicity)
from hoodlens.session import checkpoint_root
from hoodlens.sources.tables import table_path

#: Weights of the sources in code-point order, repeated as needed.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: The mix's size as a share of all tokens.
MIX_SHARE = 1.5
#: Sampling weights by the quality label; unlabelled documents weigh 1.
QUALITY_WEIGHTS = {0: 0.5, 1: 2.0}
TOXIC_FROM = 0.7
#: What tells documents apart when ids are missing or repeated.
DOCUMENT_IDENTITY = ("doc_id", "text_hash")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sized_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, source, size, text_hash, quality)``, ready for mixing; the best of repeated labels counts.

    A column ``row`` of ``documents`` stays.
    """
    quality = F.max("quality")
    weight = F.when(quality == 1, QUALITY_WEIGHTS[1]).when(quality == 0, QUALITY_WEIGHTS[0])
    labelled = labels.groupBy("doc_id").agg(weight.alias("quality"))
    row = [c for c in documents.columns if c == "row"]
    return (documents.select(*row, "doc_id", "source", mixing.word_count("text").alias("size"),
                             F.xxhash64("text").alias("text_hash")).checkpoint()
            .join(labelled, "doc_id", "left"))


def mix_targets(sized: DataFrame) -> DataFrame:
    """Targets for ``MIX_SHARE`` of all tokens, by ``SOURCE_WEIGHTS``."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(weights, turn % len(SOURCE_WEIGHTS))))
    return mixing.source_targets(sources, F.sum("source_size").over(Window.partitionBy()) * F.lit(MIX_SHARE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    checkpoint_root(spark)
    sized = sized_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return mixing.mix(sized, mix_targets(sized), identity=DOCUMENT_IDENTITY) \
        .select("doc_id", "size", "source_size", "target", "taken", "source")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    documents = _read(spark, data_dir, "documents")
    grammar = toxicity.fit(documents, _read(spark, data_dir, "labels").where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), grammar.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    documents = _read(spark, data_dir, "documents")
    return licences.licence_notices(documents, licences.fit(documents))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of same-label vectors linked by a cosine of at least 0.93."""
    return embedding_links.embedding_links(_read(spark, data_dir, "embeddings"), cosine=0.93)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, with a checksum per piece."""
    return with_checksums(packing.pack(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the pieces' ids by their checksum."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to keyed shards and read them back."""
    path = token_files.new_folder(spark)
    token_files.write_token_files(_read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    read = token_files.read_token_files(spark, path) \
        .select("doc_id", "part", "number", "before", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return (read.join(token_files.shard_starts(spark, path), ["part", "number"])
            .select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality.quality_verdicts(_read(spark, data_dir, "documents")).drop("d2")


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-middle training, with checksums of the output and the restored text."""
    return fill_in_middle.digests(fill_in_middle.output_pieces(_read(spark, data_dir, "documents")))


#: What a document's leaf in the manifest covers.
MANIFEST_FIELDS = ["doc_id", "source", "lang", "n_chars"]


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on texts of which a third are altered.

    Altered texts have A-Z in lower case, so their proofs should lead to another root.
    """
    documents = _read(spark, data_dir, "documents")
    capitals = string.ascii_uppercase
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    altered = F.when(chosen, merkle.record_digest(*MANIFEST_FIELDS, F.translate("text", capitals, capitals.lower())))
    found = merkle.manifest(documents.select("lang", "doc_id", merkle.record_digest(*MANIFEST_FIELDS, "text").alias("leaf"),
                                             altered.alias("altered")))
    return (found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"),
                         merkle.folded_root(F.coalesce("altered", "leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when every 400-byte passage that starts at two places is removed."""
    found = repeats.without_repeats(_read(spark, data_dir, "documents"), width=400)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
