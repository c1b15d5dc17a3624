"""Links between vectors within a cosine radius, by an exact metric range join.

On unit vectors a cosine bound is a radius ``r`` of Euclidean distance, which is a metric.
Each label's vectors are divided among pivots: a vector belongs to the cell of its nearest
pivot.  Half way between two pivots ``p`` and ``q`` lies a plane that parts their cells, so
a vector of ``q``'s cell can only be within ``r`` of one in ``p``'s if it is within ``r`` of
that plane.  Each two cells are compared in one of them, to which such vectors of the other
are copied.

Where cells do not part the vectors well, as with many dimensions, a vector is copied to
half of its label's cells, so there are only a few.  Cells that hold many vectors are
compared block by block, so no task holds a whole cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoodlens.llm.components import connected_components, stored
from hoodlens.session import checkpoint_root

#: Vectors of one block at most; a task compares two blocks.
BLOCK = 1 << 16
#: Numbers in the vectors of one block at most.
BLOCK_NUMBERS = 1 << 22
#: Vectors that are compared at once, with as many times eight others.
TILE = 512
#: Pivots per label at most; a vector is copied to half as many cells at most.
MOST_PIVOTS = 4
#: A label has one pivot for every so many times the root of its vectors' number.
ROOTS_PER_PIVOT = 8


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    # Scaled first, so that no square overflows or vanishes.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _near(cosine: float, units: np.ndarray):
    """A function that finds the pairs of rows with at least that cosine among two sets of rows.

    The first half of the dimensions, and the length of what follows, bound a cosine from
    above.  That rules out most pairs; the others are decided in double precision.
    """
    width = -(-units.shape[1] // 2)
    short = np.column_stack((units[:, :width], np.linalg.norm(units[:, width:], axis=1))).astype(np.float32)
    least = np.float32(cosine - 1e-7 * (width + 10))  # less what single precision can lose

    def find(some: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.divmod(np.flatnonzero(short[some] @ short[others].T >= least), len(others))
        if len(a) * 32 > len(some) * len(others):
            a, b = np.nonzero(units[some] @ units[others].T >= cosine)
            return some[a], others[b]
        a, b = some[a], others[b]
        near = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
        return a[near], b[near]
    return find


def _vectors(embeddings: DataFrame) -> DataFrame:
    """Rows of ``embeddings(vec_id, embedding, label)``, with ``usable``: whether they can link."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    nonzero = F.exists("embedding", lambda x: x != 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & nonzero
    # Single precision takes half the room.
    single = embeddings.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    return (embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>"),
                              F.col("label").cast("string"))
            .withColumn("usable", F.coalesce(usable, F.lit(False))))


def _key() -> list[Column]:
    """128 bits that stand for a label's vector."""
    return [F.xxhash64(F.lit(k), "label", "embedding").alias(f"key{k}") for k in (1, 2)]


def _cells(radius: float):
    """Assign each vector its own cell and those it is copied to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch.select(["label", "dims"])]).append_column("row", pa.array(np.arange(len(batch)))) \
                .group_by(["label", "dims"]).aggregate([("row", "list")])["row_list"]
            for group in groups:
                rows = batch.take(group.values)
                units, pivots = _units(rows["embedding"]), _units(rows["pivots"][0].values)
                near, count = units @ pivots.T, len(pivots)
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
                reach = near[np.arange(len(units)), home][:, None] - near <= radius * apart[home] + 1e-9
                # Of two cells, that which follows the other within half a round compares them.
                cells = np.arange(count)
                ahead = 2 * ((cells - home[:, None]) % count)
                reach &= (ahead < count) | (ahead == count) & (cells < home[:, None])
                at, cell = np.nonzero(reach)
                found = rows.select(["class_id", "copies", "label", "dims", "embedding"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(cell, pa.int32()), pa.array(home[at] == cell)],
                                                 [*found.schema.names, "cell", "home"])
    return run


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of all links ``a``-``b`` the same root."""
    while True:
        ends = root[a], root[b]
        apart = ends[0] != ends[1]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        root[np.maximum(*ends)[apart]] = np.minimum(*ends)[apart]
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _compare(cosine: float):
    """Count the links between two blocks of a cell, or within one, and join them up."""
    def run(place: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows, (*_, x, y) = rows.combine_chunks(), (k.as_py() for k in place)
        units = _units(rows["embedding"].combine_chunks())
        ids, copies, home, block = (rows[c].to_numpy() for c in ("class_id", "copies", "home", "block"))
        links, root, near = np.zeros(len(ids), np.int64), np.arange(len(ids)), _near(cosine, units)

        def compare(some: np.ndarray, others: np.ndarray, both: bool = True) -> None:
            some, others = np.flatnonzero(some), np.flatnonzero(others)
            for i in range(0, len(some), TILE):
                for j in range(0, len(others), 8 * TILE):
                    a, b = near(some[i:i + TILE], others[j:j + 8 * TILE])
                    np.add.at(links, a, copies[b])
                    if both:
                        np.add.at(links, b, copies[a])
                    _join_up(root, a, b)

        # Two copied vectors are compared elsewhere.
        if x == y:
            compare(home, home, both=False)
            compare(home, ~home)
        else:
            compare((block == x) & home, block == y)
            compare((block == x) & ~home, (block == y) & home)
        linked = np.flatnonzero(links)
        return pa.table({"class_id": ids[linked], "links": links[linked], "reached": ids[root[linked]]})
    return run


def embedding_links(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``cosine``.

    ``embeddings(vec_id, embedding, label)`` gives one row per vector: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest ``vec_id``
    that links reach) and ``kept`` (whether that is the vector itself).

    Equal vectors of a label are one class, compared once and counted as often as they
    occur.  Vectors that are null, zero or empty, or hold null or non-finite components,
    link with nothing, nor do those with a null label or id; vectors of different lengths
    are never compared.  Rows that repeat a ``vec_id`` count as vectors of their own.  Other
    columns are ignored.
    """
    checkpoint_root(embeddings.sparkSession)
    vectors = _vectors(embeddings)
    usable = vectors.where("usable")
    kind = vectors.schema["embedding"].dataType.simpleString()
    classes = stored(usable.groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
                     .withColumn("dims", F.size("embedding")))

    counts = classes.groupBy("label", "dims").agg(F.count("*").alias("n"))
    drawn = Window.partitionBy("label", "dims").orderBy("draw")
    # Stored, so that Spark knows their size and need not gather each label in a task.
    pivots = stored(
        classes.join(stored(counts), ["label", "dims"])
        .withColumn("draw", F.xxhash64("class_id"))
        # A small random part of each label is enough to draw its pivots from.
        .where((F.pmod("draw", F.lit(1 << 20)) / float(1 << 20)) <= 64.0 * MOST_PIVOTS / F.col("n"))
        .withColumn("rank", F.row_number().over(drawn))
        .where(F.col("rank") <= F.least(F.lit(MOST_PIVOTS), F.ceil(F.sqrt("n") / ROOTS_PER_PIVOT)))
        .groupBy("label", "dims").agg(F.collect_list("embedding").alias("pivots")))
    # Found twice, first to count them: that is cheaper than to store all copies.
    celled = (classes.join(pivots, ["label", "dims"])
              .mapInArrow(_cells(math.sqrt(2 - 2 * cosine)),
                          f"class_id long, copies long, label string, dims int, embedding {kind}, cell int, home boolean"))

    place = ["label", "dims", "cell"]
    size = F.greatest(F.count("*") / BLOCK, F.count("*") * F.col("dims") / BLOCK_NUMBERS)
    blocks = stored(celled.groupBy(place).agg(F.ceil(size).cast("int").alias("blocks")))
    sized = (celled.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*place, F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                     "class_id", "copies", "home", "block", "embedding"))
    found = stored(sized.groupBy(*place, "x", "y")
                   .applyInArrow(_compare(cosine), "class_id long, links long, reached long"))

    links = found.groupBy("class_id").agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("reached").alias("b")))
    named = (classes.select("class_id", *_key()).join(links, "class_id").join(groups, F.col("class_id") == groups.node, "left")
             .select("key1", "key2", "n_links", F.coalesce("component", "class_id").alias("component_id")))
    linked = usable.select("vec_id", *_key()).join(named, ["key1", "key2"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
