"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in tokens.  It gives as many complete epochs as fit, and the
rest of its target comes from an Efraimidis-Spirakis sample: every document draws an
exponential key divided by its quality weight, and documents are taken in key order
until the running total of their sizes reaches the budget.

The running total needs no source in one task.  A first pass sums sizes in slices of the
key range, and only within a slice are documents put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodlens.llm.components import stored

#: Documents that share a slice of a source's key range, on average.
SLICE_ROWS = 10_000
RESULTS = ["source_size", "target", "taken"]
#: Parts in which rows that share an id are numbered.
CHUNKS = 1000


def word_count(text: str | Column) -> Column:
    """Words that ASCII white space separates; 0 for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.trim(F.translate(text, "\t\n\x0b\f\r", "     "))
    return F.when(F.length(plain) > 0, F.size(F.split(plain, " +"))).otherwise(0).cast("long")


def source_targets(sources: DataFrame, total: Column, most_epochs: float = 2.0) -> DataFrame:
    """Targets of ``sources(source, source_size, weight)``, one row per source.

    ``total`` tokens are shared by weight; no target exceeds ``most_epochs`` times its
    source's size, and what that cuts off is shared again among the others by weight.
    Sources are few and named by people, so one task may order them.
    """
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    capped = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    open_ = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # In order of cap / weight, sources are capped up to the first one whose share of what
    # the earlier caps leave stays within its own cap.
    leveled = (sources.withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
               .withColumn("ratio", F.col("cap") / F.col("weight"))
               .withColumn("level", (total - F.coalesce(F.sum("cap").over(capped), F.lit(0.0)))
                           / F.sum("weight").over(open_))
               .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level")))
                           .over(everything)))
    share = F.when(F.col("level").isNull(), F.col("cap")).otherwise(
        F.least("cap", F.col("weight") * F.col("level")))
    return leveled.select("source", "source_size", share.alias("target"))


def _numbered(documents: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Adds ``copy``, which numbers the rows that agree in ``identity`` from 0.

    Such rows are counted in many chunks, so that a large group needs no task of its own.
    """
    rows = stored(documents.withColumn("chunk", F.monotonically_increasing_id() % CHUNKS))
    in_chunk = Window.partitionBy(*identity, "chunk").orderBy("size")
    before = Window.partitionBy(*identity).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Only groups of several chunks have starts; they are stored, so that Spark knows how few they are.
    starts = stored(rows.groupBy(*identity, "chunk").count().withColumn("start", F.sum("count").over(before))
                    .where("start > 0").select(F.xxhash64(*identity, "chunk").alias("of"),
                                               F.struct(*identity, "chunk").alias("group"), "start"))
    same = (F.xxhash64(*identity, "chunk") == F.col("of")) & F.struct(*identity, "chunk").eqNullSafe(F.col("group"))
    return (rows.withColumn("copy", F.row_number().over(in_chunk) - 1).join(starts, same, "left")
            .withColumn("copy", F.col("copy") + F.coalesce("start", F.lit(0))).drop("of", "group", "start", "chunk"))


def mix(documents: DataFrame, targets: DataFrame, seed: int = 0, cut_last: bool = True,
        identity: Sequence[str] = ("doc_id",)) -> DataFrame:
    """How much of each document the mix takes.

    ``documents(doc_id, source, size, quality)`` has one row per document; ``quality`` is
    its sampling weight (null or not positive: 1).  ``targets(source, source_size, target)``
    comes from :func:`source_targets`.  Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``, the tokens taken with repeats, after any other
    columns of ``documents``; one that is named like a result gives way to it.

    The last document of a budget is cut to meet it exactly, or with ``cut_last=False``
    taken whole if at least half of it fits.  Every row has a draw of its own.  It depends on
    the columns in ``identity``, a number among rows that agree in them, and ``seed``, so
    reruns agree where ``identity`` tells documents apart.  A null source is a source of its own; documents without tokens are
    returned with 0 taken; rows that repeat a ``doc_id`` count as documents of their own.
    """
    weight = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    # In one struct, other columns cannot clash with those that the mix works with.
    others = [c for c in documents.columns if c not in ("doc_id", "source", "size", "quality", *RESULTS)]
    documents = documents.select("doc_id", "source", "size", "quality", F.struct(F.lit(1).alias("nothing"), *others).alias("others"),
                                 *[F.col(c).alias(f"identity_{k}") for k, c in enumerate(identity)])
    identity = [f"identity_{k}" for k in range(len(identity))]
    draw = (F.pmod(F.xxhash64(*identity, "copy", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = _numbered(documents, identity).withColumn("sort_key", -F.log(draw) / weight)

    counts = documents.groupBy(F.col("source").alias("of")).agg(
        F.ceil(F.count("*") / SLICE_ROWS).alias("slices"))
    # Stored, so that Spark knows how small it is and need not gather each source in a task.
    plan = stored(targets.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                  .withColumnRenamed("source", "of"))
    sliced = (keyed.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("slice", F.floor((1 - F.exp(-F.col("sort_key"))) * F.col("slices"))))

    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("n"))
              .select(F.col("source").alias("of"), F.col("slice").alias("at"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slice_start")))
    within = Window.partitionBy("source", "slice").orderBy("sort_key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = (sliced.withColumn("upto", F.sum("size").over(within))
               .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
               .withColumn("begins", F.col("slice_start") + F.col("upto") - F.col("size")))

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    left = budget - F.col("begins")
    if cut_last:
        part = F.greatest(F.lit(0), F.least("size", left))
    else:
        part = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0)
    return ordered.select(*[F.col("others")[c].alias(c) for c in others], "doc_id", "source", "size", "source_size", "target",
                          (epochs * F.col("size") + part).cast("long").alias("taken"))
