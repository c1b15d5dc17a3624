"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared as sets of word shingles.  A plain banding scheme with ``m * m``
tables of eight hashes each needs ``8 * m * m`` minhashes per document.  Here two
collections of ``m`` half bands (four minhashes each) are computed, and every pair of a
left and a right half band forms one table key, so ``8 * m`` minhashes serve ``m * m``
tables.

Documents that meet under any key form candidate groups, and each group's whole shingle
sets are then compared exactly.  Nothing is decided on estimates: hashing can only miss
a pair, with the stated probability at the threshold and far less above it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.llm.components import connected_components, stored
from hoodlens.session import checkpoint_root

HALF_BAND = 4
#: Shingles of one comparison task; larger groups are compared block by block.
BLOCK_SHINGLES = 1 << 20
#: Parts that the documents of one shingle set are dealt to when they learn their group.
COPY_PARTS = 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.zeros(0, np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number."""

    limit = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    Words are what ASCII white space separates, with A-Z in lower case.  A text with
    fewer than ``width`` words is one shingle; without words the set is empty.
    """
    words = text.lower().split() if text else ()
    if not words:
        return _EMPTY
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    mixed = np.full(count, _MULTIPLIER)
    for k in range(min(width, len(words))):
        mixed = mixed * _MULTIPLIER + values[k:k + count]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def half_bands(threshold: float, miss: float) -> int:
    """Half bands per side so that a pair at ``threshold`` is missed with chance ``miss``."""
    return max(1, math.ceil(math.log(miss / 2) / math.log(1 - threshold ** HALF_BAND)))


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key for each row of ``factors``, from as many minhashes as it has columns."""
    flat = factors.reshape(-1)
    least = np.full(len(flat), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096, None] * flat).min(axis=0), out=least)
    keys = np.arange(1, len(factors) + 1, dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        keys = (keys ^ (column >> np.uint64(7))) * _MULTIPLIER
    return (keys ^ (keys >> np.uint64(31))).view(np.int64)


def _signatures(width: int, bands: int):
    factors = np.random.default_rng(20).integers(1, 1 << 63, (2 * bands, HALF_BAND), np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, left, right = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width, hashes)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles, digest_size=16).digest())
                keys = band_keys(shingles, factors) if len(shingles) else None
                left.append(None if keys is None else keys[:bands])
                right.append(None if keys is None else keys[bands:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "left_keys", "right_keys"])
    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links reach from it.

    Two sets are linked when 100 * intersection >= percent * union.  Each visited set
    counts its overlap with all others through posting lists; the search ends as soon as
    every set has been reached, so a tight group costs a single pass.
    """
    total = len(sets)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    postings = np.repeat(np.arange(total), sizes)[np.argsort(codes, kind="stable")]
    begins = np.concatenate(([0], np.bincount(codes).cumsum()))
    ends = np.concatenate(([0], sizes.cumsum()))
    root = np.full(total, -1)
    left = total
    for first in range(total):
        if root[first] >= 0:
            continue
        root[first] = first
        left -= 1
        waiting = [first]
        while waiting and left:
            one = waiting.pop()
            own = codes[ends[one]:ends[one + 1]]
            lengths = begins[own + 1] - begins[own]
            starts = begins[own] - (lengths.cumsum() - lengths)
            shared = np.bincount(postings[np.repeat(starts, lengths) + np.arange(lengths.sum())],
                                 minlength=total)
            near = 100 * shared >= percent * (sizes[one] + sizes - shared)
            found = np.flatnonzero(near & (root < 0))
            root[found] = first
            left -= len(found)
            waiting.extend(found.tolist())
    return root


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        key, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            roots = linked_groups(sets, percent)
            pairs = [(ids[i], ids[r]) for i, r in enumerate(roots) if i != r]
            return pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            *keys, docs = (c.to_pylist() for c in batch.columns[:4])
            for row, (at, doc) in enumerate(zip(zip(*keys), docs)):
                if at != key:
                    if len(ids) > 1:
                        yield links()
                    key, ids, sets = at, [], []
                ids.append(doc)
                sets.append(shingle_set(batch.column(4)[row].as_py(), width, hashes))
        if len(ids) > 1:
            yield links()
    return run


def _part(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(COPY_PARTS)).cast("int")


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5,
                    miss: float = 0.002) -> DataFrame:
    """Near-duplicate groups of ``documents(doc_id, text)``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links reach) and ``kept`` (whether that is the document itself), one row per document.
    Two documents are linked when their shingle sets' Jaccard similarity is at least
    ``percent`` / 100.  ``miss`` bounds the chance that hashing overlooks a pair exactly
    at that similarity.

    Null, empty and blank texts have no shingles and link with nothing.  Rows with a null
    ``doc_id`` are kept, each unlinked, with a null component.  Rows that repeat a
    ``doc_id`` stay separate rows with the same component.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    bands = half_bands(percent / 100, miss)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = texts.mapInArrow(
        _signatures(width, bands),
        "doc_id long, n_shingles long, digest binary, left_keys array<long>, right_keys array<long>",
    ).checkpoint()

    # Documents with equal sets are one class, compared through its smallest member.
    classes = (signed.where("n_shingles > 0 and doc_id is not null")
               .groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    firsts = (classes.select(F.col("first_id").alias("doc_id"), "digest")
              .join(signed, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"]))

    tables = (firsts.select("doc_id", F.explode("left_keys").alias("x"), "right_keys")
              .select("doc_id", "x", F.explode("right_keys").alias("y"))
              .select("doc_id", F.xxhash64("x", "y").alias("key")))
    # Most keys belong to a single document.  Those that are shared are counted before they
    # meet their documents, so a key of very many documents is not put in order by one task.
    shared = stored(tables.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
                    .where("b < last").select("key", "b"))
    candidates = connected_components(tables.join(shared, "key").select(F.col("doc_id").alias("a"), "b"))

    members = candidates.join(firsts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = (members.groupBy("component")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))
    placed = (members.join(blocks, "component").withColumn("own", own)
              .select(F.col("node").alias("doc_id"), "component", "own", F.explode(others).alias("other"))
              .select("doc_id", "component", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    links = (texts.join(placed, "doc_id")
             .select("component", "low", "high", "doc_id", "text")
             .repartition("component", "low", "high")
             .sortWithinPartitions("component", "low", "high", "doc_id")
             .mapInArrow(_confirm(width, percent), "a long, b long"))
    groups = connected_components(links)

    # A set of many copies is repeated for each part, so that its documents spread over tasks.
    parts = F.when(F.col("copies") == 1, F.array(_part("first_id"))).otherwise(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1)))
    named = (classes.join(groups, classes.first_id == groups.node, "left")
             .select("digest", F.coalesce("component", "first_id").alias("component_id"), F.explode(parts).alias("part")))
    return (signed.withColumn("part", _part("doc_id")).join(named, ["digest", "part"], "left")
            .select("doc_id", "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
