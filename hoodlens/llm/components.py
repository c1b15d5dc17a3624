"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodlens.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Unlike ``checkpoint`` this also gives the planner true sizes; in a loop of joins its
    estimates would otherwise multiply without end.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table_{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that has a neighbour.

    ``component`` is the smallest node reachable.  Each round points every node at its
    smallest neighbour, follows the pointers to their ends, and contracts the links to
    those ends.  Stars and sorted chains take one round, any graph logarithmically many.
    Nothing but emptiness tests reaches the driver.  Links to oneself, repeated links and
    links with a null end are ignored.
    """
    links = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = (both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                   .select("node", F.least("node", "low").alias("parent"), F.lit(True).alias("moved")))
        while True:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
            parents = stored(parents.join(above, "parent")
                             .select("node", F.col("top").alias("parent"), (F.col("top") != F.col("parent")).alias("moved")))
            if parents.where("moved").isEmpty():
                break
        ends = parents.select("node", "parent")
        if labels is None:
            labels = ends.withColumnRenamed("parent", "component")
        else:
            labels = stored(labels.join(ends.select(F.col("node").alias("component"), "parent"), "component", "left")
                            .select("node", F.coalesce("parent", "component").alias("component")))
        links = stored(links
                       .join(ends.select(F.col("node").alias("a"), F.col("parent").alias("x")), "a")
                       .join(ends.select(F.col("node").alias("b"), F.col("parent").alias("y")), "b")
                       .where("x <> y")
                       .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    return labels
