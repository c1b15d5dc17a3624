"""Comparing neighbourhoods with one another: a tree map of their businesses, a ranking by
what a user cares about, and the areas most like a given one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodlens.functions.joins import join_on_keys
from hoodlens.functions.text import trim_spaces
from hoodlens.operators.categories import clean_labels
from hoodlens.operators.inspections import Day
from hoodlens.operators.matching import nevada_rows, strict_pairs
from hoodlens.operators.profile import NEIGHBOURHOOD, neighbourhood_measures
from hoodlens.sinks.tables import materialize

NODE = ["level", "city", "postal_code", "category"]
#: Measures that neighbourhoods are ranked by, and whether more of one is better.
MEASURES = {"restaurant_count": True, "bar_count": True, "salon_count": True, "avg_stars": True, "avg_demerits": False}
#: Parts that a label's areas are compared in, so that a label found everywhere is no single task.
LABEL_PARTS = 32


def _nodes() -> Column:
    """The tree-map nodes of a business: the state, its city, its postal code and its labels there."""
    def node(level: int, *path: Column) -> Column:
        values = [*path, *[F.lit(None)] * (3 - len(path))]
        return F.struct(F.lit(level).alias("level"), *[v.cast("string").alias(n) for v, n in zip(values, NODE[1:])])
    city, postal_code = F.lower("city"), F.lower("postal_code")
    labels = F.coalesce(clean_labels(), F.array().cast("array<string>"))
    return F.explode(F.concat(F.array(node(0), node(1, city), node(2, city, postal_code)),
                              F.transform(labels, lambda label: node(3, city, postal_code, label)))).alias("node")


def neighborhood_tree_map(business: DataFrame, inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Nevada's cities, postal codes and category labels as nested nodes.

    One row per node: its ``level`` (0 the state, 1 a city, 2 a postal code, 3 a label),
    its place in the tree, its ``businesses`` and their mean stars, and the graded permits
    of day ``ds`` that strictly match them, with mean demerits.  A missing city or postal
    code is a node of its own; ``level`` tells it from a column that the level does not use.
    A business or permit counts once in every node it belongs to.
    """
    listings = nevada_rows(business).dropDuplicates(["business_id"])
    sizes = (listings.select(_nodes(), "stars").select("node.*", "stars").groupBy(*NODE)
             .agg(F.count("*").alias("businesses"), F.avg("stars").alias("avg_stars")))
    permits = (strict_pairs(listings, inspection, ds).select(_nodes(), "permit_number", "demerits")
               # A permit's rows are copies, so this leaves one row per node and permit.
               .groupBy("node", "permit_number").agg(F.max("demerits").alias("demerits"))
               .select("node.*", "demerits").groupBy(*NODE).agg(F.count("*").alias("graded_permits"), F.avg("demerits").alias("avg_demerits")))
    return (join_on_keys(sizes, permits, NODE, "left")
            .select(*NODE, "businesses", "avg_stars", F.coalesce("graded_permits", F.lit(0)).alias("graded_permits"),
                    "avg_demerits"))


def _below(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, below)``: for each value, the rows of its group with a smaller one.

    Values are first counted, then dealt to slices by order.  Totals of whole slices and
    running totals within them add up, so no group has to be put in order by one task.
    """
    counts = (rows.groupBy(group, value).agg(F.count("*").alias("n"))
              .repartitionByRange(group, value).withColumn("slice", F.spark_partition_id()))
    # Kept, because another run could draw the slices' borders elsewhere.
    counts = materialize(counts)
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.groupBy(group, "slice").agg(F.sum("n").alias("n"))
              .select(group, "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    within = Window.partitionBy(group, "slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0)))
            .join(starts, [group, "slice"]).select(group, value, (F.col("start") + F.col("inside")).alias("below")))


def rank_neighborhoods(business: DataFrame, inspection: DataFrame, ds: Day = None,
                       weights: Mapping[str, int] | None = None) -> DataFrame:
    """Nevada neighbourhoods ranked by the measures in :data:`MEASURES`.

    On each measure a neighbourhood gets a point for every one that is strictly worse, where
    a missing value is worse than any other.  ``score`` adds up the points times ``weights``
    (whole numbers from 0; 1 for a measure that is not named), and equal scores share a rank.
    """
    weights = {m: 1 for m in MEASURES} | dict(weights or {})
    if unknown := set(weights) - set(MEASURES):
        raise ValueError(f"no such measures: {sorted(unknown)}")
    if any(w < 0 or w != int(w) for w in weights.values()):
        raise ValueError("weights must be whole numbers from 0")
    # Kept, so that the measures are computed once and not again for every comparison.
    areas = materialize(neighbourhood_measures(business, inspection, ds)
                        .select(F.struct(*NEIGHBOURHOOD).alias("area"), *MEASURES))

    def goodness(measure: str) -> Column:
        value = F.col(measure).cast("double")
        return F.coalesce(value if MEASURES[measure] else F.lit(0.0) - value, F.lit(float("-inf")))

    long = areas.select("area", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(int(weights[m])).cast("long").alias("weight"), goodness(m).alias("value"))
        for m in MEASURES])).alias("m")).select("area", "m.*")
    scores = (long.join(_below(long, "measure", "value"), ["measure", "value"])
              .groupBy("area").agg(F.sum(F.col("weight") * F.col("below")).alias("score"))
              .select("area", "score", F.lit("score").alias("kind"), (-F.col("score")).alias("lack")))
    return (scores.join(_below(scores, "kind", "lack"), ["kind", "lack"])
            .select("area.*", "score", (F.col("below") + 1).cast("int").alias("rank")))


def similar_neighborhoods(business: DataFrame, k: int = 3, state: str = "nv") -> DataFrame:
    """The ``k`` postal codes of ``state`` whose mix of businesses is most like each area's.

    An area is a state and five-digit ZIP, of any state; its mix counts the businesses that
    have each category label.  Mixes are compared by cosine, rounded to six decimals, and
    ties go to the smaller postal code.  Areas without a label in common with any other of
    ``state`` have no row.

    Only labels that two areas share meet, as in an inverted index.  Each label's areas are
    dealt to :data:`LABEL_PARTS` parts, with the few areas of ``state`` copied to each.
    """
    clean = lambda c: F.lower(trim_spaces(c))
    listings = (business.dropDuplicates(["business_id"])
                .select(clean("state").alias("state"), F.substring(clean("postal_code"), 1, 5).alias("postal_code"),
                        F.explode(clean_labels()).alias("label"))
                .where("state <> '' and postal_code <> ''"))
    # Kept, as four parts of the comparison start from it.
    mix = materialize(listings.groupBy("state", "postal_code", "label").agg(F.count("*").alias("n")))
    lengths = mix.groupBy("state", "postal_code").agg(F.sum(F.col("n") * F.col("n")).cast("double").alias("square"))

    part = F.pmod(F.xxhash64("state", "postal_code"), F.lit(LABEL_PARTS)).cast("int")
    candidates = mix.where(F.col("state") == state).select(
        "label", F.col("postal_code").alias("similar_postal_code"), F.col("n").alias("m"),
        F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1))).alias("part"))
    products = (mix.withColumn("part", part).join(candidates, ["label", "part"])
                .where((F.col("state") != state) | (F.col("postal_code") != F.col("similar_postal_code")))
                .groupBy("state", "postal_code", "similar_postal_code")
                .agg(F.sum(F.col("n") * F.col("m")).cast("double").alias("product")))
    others = lengths.where(F.col("state") == state).select(
        F.col("postal_code").alias("similar_postal_code"), F.col("square").alias("other_square"))
    cosine = F.round(F.col("product") / F.sqrt(F.col("square") * F.col("other_square")), 6)
    best = Window.partitionBy("state", "postal_code").orderBy(F.desc("similarity"), "similar_postal_code")
    return (products.join(lengths, ["state", "postal_code"]).join(others, "similar_postal_code")
            .withColumn("similarity", cosine).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("state", "postal_code", "rank", "similar_postal_code", "similarity"))
