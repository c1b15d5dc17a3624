"""Token ids of a corpus as keyed binary shards.

A shard is one row of a Parquet table, so any storage that Spark writes to can hold it.
Its documents' ids lie end to end in ``payload``, in ascending key order.  ``slots`` is a
minimal perfect hash index: it maps a document key to the one slot that holds the key's
fingerprint and its place in the payload, so a document is read in constant time without
a search.  Shards carry their key range, so Parquet statistics find the right one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hoodlens.llm.tokens import END_ID, encoder
from hoodlens.session import checkpoint_root

SHARD_TOKENS = 1 << 20
SLOT = np.dtype([("fingerprint", "<u4"), ("rows", "<u4"), ("first_row", "<u4")])
_SHARDS = ("part long, number long, first_key long, last_key long, n_tokens long, id_bytes int, "
           "keys array<long>, lengths array<long>, levels array<long>, bits binary, slots binary, "
           "payload binary")
_DOCUMENTS = "doc_id long, part long, number long, before long, n_tokens long, ids binary"


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """64-bit hash of each key, another one at each level."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct integer keys.

    Each level has a bit for every key still left; a key alone at its position takes that
    bit, the others go on to the next level.  A key's number is the count of taken bits
    before its own.  Expected levels per key are below two at any size.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate(([0], bits.cumsum()))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            at = (_mixed(keys, len(sizes)) % np.uint64(len(keys))).astype(np.int64)
            alone = np.bincount(at, minlength=len(keys)) == 1
            sizes.append(len(keys))
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; of a key that was not built in, -1 or any number."""
        found, base = np.full(len(keys), -1), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            at = base + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            found[open_] = np.where(self.bits[at], self.before[at], -1)
            base += size
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, -1) >> np.uint64(32)).astype("<u4")


def _shard(part: int, number: int, keys: list, ids: list[bytes], id_bytes: int) -> dict:
    known = np.array([k for k in keys if k is not None], np.int64)
    distinct, first, copies = np.unique(known, return_index=True, return_counts=True)
    index = PerfectHash.build(distinct)
    slots = np.zeros(len(distinct), SLOT)
    at = index(distinct)
    slots["fingerprint"][at] = _fingerprints(distinct)
    slots["first_row"][at] = first + len(keys) - len(known)  # null keys sort first
    slots["rows"][at] = copies
    return {"part": part, "number": number, "first_key": int(known[0]) if len(known) else None,
            "last_key": int(known[-1]) if len(known) else None,
            "n_tokens": sum(map(len, ids)) // 4, "id_bytes": id_bytes, "keys": keys,
            "lengths": [len(i) // 4 for i in ids], "levels": index.sizes,
            "bits": np.packbits(index.bits).tobytes(), "slots": slots.tobytes(),
            "payload": np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}").tobytes()}


class ShardReader:
    """Keyed access to the documents of one shard."""

    def __init__(self, shard: dict):
        self.ids = np.frombuffer(shard["payload"], f"<u{shard['id_bytes']}")
        self.ends = np.concatenate(([0], np.cumsum(shard["lengths"], dtype=np.int64)))
        self.slots = np.frombuffer(shard["slots"], SLOT)
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(shard["levels"]))
        self.index = PerfectHash(shard["levels"], bits.astype(bool))

    def row(self, row: int) -> np.ndarray:
        return self.ids[self.ends[row]:self.ends[row + 1]]

    def find(self, keys: np.ndarray) -> list[range]:
        """Rows that hold each key; none for a key that the shard lacks."""
        slots = self.index(keys)
        held = np.zeros(len(keys), SLOT)
        held[slots >= 0] = self.slots[slots[slots >= 0]]
        right = (slots >= 0) & (held["fingerprint"] == _fingerprints(keys))
        return [range(int(s["first_row"]), int(s["first_row"]) + int(s["rows"])) if ok else range(0)
                for s, ok in zip(held, right)]


def write_token_files(documents: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of ``documents(doc_id, text)``, each followed by an end id, to ``path``.

    Documents lie in ascending ``doc_id`` order across and within shards, null keys first
    (they are stored but cannot be looked up); rows that repeat a key lie side by side and
    are found together.  A null or empty text is just its end id.  Ids take two bytes
    where the vocabulary allows.  Other columns are ignored.
    """
    id_bytes = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4
    schema = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("first_key", pa.int64()),
                        ("last_key", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
                        ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("levels", pa.list_(pa.int64())), ("bits", pa.binary()),
                        ("slots", pa.binary()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, END_ID.to_bytes(4, "little")
        part, number, held = TaskContext.get().partitionId(), 0, 0
        keys, ids = [], []
        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                keys.append(key)
                ids.append(found + end)
                held += len(ids[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield pa.RecordBatch.from_pylist([_shard(part, number, keys, ids, id_bytes)], schema)
                    number, held, keys, ids = number + 1, 0, [], []
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, number, keys, ids, id_bytes)], schema)

    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _SHARDS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards at ``path``, fetched through their indexes.

    Returns ``doc_id``, ``part`` and ``number`` of its shard, ``before`` (ids before it in
    the shard), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                reader, keys = ShardReader(shard), shard["keys"]
                distinct = np.unique(np.array([k for k in keys if k is not None], np.int64))
                rows = [(None, row) for row, k in enumerate(keys) if k is None]
                rows += [(int(k), row) for k, found in zip(distinct, reader.find(distinct)) for row in found]
                ids = [reader.row(row).astype("<u4").tobytes() for _, row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in rows], pa.int64()),
                     pa.array([shard["part"]] * len(rows), pa.int64()),
                     pa.array([shard["number"]] * len(rows), pa.int64()),
                     pa.array([int(reader.ends[row]) for _, row in rows], pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "number", "before", "n_tokens", "ids"])

    return _shards(spark, path).mapInArrow(run, _DOCUMENTS)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS).parquet(path)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``(part, number, shard_start)``: the ids in all shards before each one."""
    shards = _shards(spark, path).select("part", "number", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
             .select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("part_start")))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("n"))
            .join(parts, "part").select("part", "number", (F.col("part_start") + F.col("n")).alias("shard_start")))


def new_folder(spark: SparkSession) -> str:
    """A path of its own in the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/token_files_{uuid.uuid4().hex}"
