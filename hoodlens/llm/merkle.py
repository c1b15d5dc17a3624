"""Merkle manifest of a corpus, with a proof for every document.

The documents of a language, in order of their ids, are the leaves of a tree whose nodes
hash runs of eight; the languages' roots are the leaves of one more such tree.  A proof
lists the siblings on the way from a leaf to the root.

Proofs come from pointer jumping: every node holds the siblings towards one ancestor, first
its parent.  Joining the table of nodes with itself appends the ancestor's own segment and
doubles the distance, so a tree of height ``h`` takes ``log2(h)`` joins, whatever its size.
Leaves, seven eighths of all nodes, join once at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodlens.functions.joins import join_on_keys
from hoodlens.llm.components import stored
from hoodlens.session import checkpoint_root

FANOUT = 8
#: Tree number of the tree over the languages' roots.
TOP = -1
PATH = "array<struct<left: string, right: string>>"


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a record: each value as byte count, ``:`` and text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of a proof's siblings, from the leaf's level upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: str | Column, path: str = "path") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds ``tree`` (the language's number), its ``size`` and each leaf's ``place`` in it.

    Leaves are dealt to slices by order, so that a large language is spread over many tasks.
    """
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    # Equal rows are interchangeable; the row number only spreads them over slices.
    sliced = stored(stored(leaves).withColumn("row", F.monotonically_increasing_id())
                    .repartitionByRange(*order, "row").withColumn("slice", F.spark_partition_id()).drop("row"))
    slices = sliced.groupBy("lang", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("lang").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    trees = (slices.groupBy("lang").agg(F.sum("n").alias("size"))
             .withColumn("tree", F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())).cast("long") - 1))
    starts = stored(join_on_keys(slices.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))), trees,
                                 ["lang"]).drop("n"))
    within = Window.partitionBy("tree", "slice").orderBy(*order[1:])
    return (join_on_keys(sliced, starts, ["lang", "slice"])
            .withColumn("place", F.col("start") + F.row_number().over(within) - 1).drop("start", "slice"))


def _name(level: int) -> Column:
    """A node's name; the root of a tree is named as a leaf of the top tree."""
    def name(*parts: Column) -> Column:
        return F.struct(*[p.cast("long").alias(k) for k, p in zip(("tree", "level", "place"), parts)])
    return (F.when(F.col("size") <= FANOUT ** level, name(F.lit(TOP), F.lit(0), F.col("tree")))
            .otherwise(name(F.col("tree"), F.lit(level), F.col("place"))))


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over ``nodes(tree, size, place, digest, item)``.

    Returns the links of each level, ``(tree, node, up, path, item)``, and the trees'
    roots, ``(tree, digest)``.
    """
    links, roots, level = [], [nodes.where("size = 1").select("tree", "digest")], 0
    while largest > FANOUT ** level:
        parent = F.floor(F.col("place") / FANOUT)
        runs = stored(nodes.where(F.col("size") > FANOUT ** level)
                      .groupBy("tree", "size", parent.alias("place"))
                      .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("run"))
                      .withColumn("digest", F.sha2(F.array_join("run.digest", ""), 256)))
        digests = F.col("digests")
        step = F.struct(F.array_join(F.slice(digests, 1, F.col("i")), "").alias("left"),
                        F.array_join(F.slice(digests, F.col("i") + 2, FANOUT), "").alias("right"))
        links.append(runs.select("tree", "size", _name(level + 1).alias("up"), F.col("run.digest").alias("digests"),
                                 F.posexplode("run").alias("i", "child"))
                     .withColumn("place", F.col("child.place"))
                     .select("tree", _name(level).alias("node"), "up", F.array(step).alias("path"), "child.item"))
        level += 1
        nodes = runs.select("tree", "size", "place", "digest", F.lit(None).alias("item"))
        roots.append(nodes.where((F.col("size") <= FANOUT ** level)).select("tree", "digest"))
    return links, reduce(DataFrame.union, roots)


def _continued(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Append to each node's path that of the ancestor it ends at, if that has one."""
    above = above.select(F.col("node").alias("at"), F.col("up").alias("next"), F.col("path").alias("rest"))
    return (nodes.join(above, nodes.up == above["at"], "left")
            .withColumn("path", F.when(F.col("at").isNull(), F.col("path")).otherwise(F.concat("path", "rest")))
            .withColumn("up", F.col("next")).drop("at", "next", "rest"))


def manifest(leaves: DataFrame) -> DataFrame:
    """Trees and proofs over ``leaves(lang, doc_id, leaf, ...)``, one row per leaf.

    Adds ``subroot`` (the language's root), ``root`` and ``path``, the proof: for every level
    the concatenated digests to the ``left`` and ``right`` of the node.  Other columns stay.

    A null language is one of its own and comes first, as do null ids within a language.
    Leaves that share an id are ordered by digest.  The only leaf of a language is its root,
    and the only language's root is the root of all.  No leaves give no rows.
    """
    checkpoint_root(leaves.sparkSession)
    placed = stored(_placed(leaves.select("lang", "doc_id", "leaf", F.struct(*leaves.columns).alias("item")))
                    .select("tree", "size", "place", F.col("leaf").alias("digest"), "item"))
    last, largest = placed.agg(F.max("tree"), F.max("size")).first()
    trees = 0 if last is None else last + 1
    links, roots = _grow(placed, largest or 0)
    roots = stored(roots)
    top_links, top_root = _grow(roots.select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("place"),
        "digest", F.lit(None).alias("item")), trees)
    root = top_root.first()

    found = placed.where("size = 1").select("tree", _name(0).alias("up"), F.array().cast(PATH).alias("path"), "item")
    found = reduce(DataFrame.union, [n.select("tree", "up", "path", "item") for n in links[:1]], found)
    inner = [n.select("node", "up", "path") for n in links[1:] + top_links]
    if inner:
        above, distance = stored(reduce(DataFrame.union, inner)), 1
        while distance < len(inner):
            above, distance = stored(_continued(above, above)), 2 * distance
        found = _continued(found, above)
    return (found.join(roots.select("tree", F.col("digest").alias("subroot")), "tree")
            .select("item.*", "subroot", F.lit(root and root.digest).alias("root"), "path"))
