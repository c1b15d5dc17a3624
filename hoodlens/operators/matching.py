"""Matching listed Nevada businesses to inspection permits.

Businesses and permits share no key.  The published pairing matches the
lower-cased business name to the lower-cased restaurant name and the postal code
to the ZIP code as exact strings, so branches of a chain in one ZIP receive each
other's grades and ZIP+4 codes never match.  The strict pairing also requires the
same street address and compares only the first five characters of the ZIP.

Match keys are computed as columns first and joined with an equi-join, so Spark
plans a hash-partitioned join (or a broadcast, when adaptive execution measures
one side under the threshold) and splits skewed key partitions at run time.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.functions.text import trim_spaces
from hoodlens.operators.categories import clean_labels
from hoodlens.operators.inspections import Day, demerits, normalized_grade, snapshot

REVIEW_COLUMNS = ["city", "state", "name", "postal_code", "longitude", "latitude", "stars",
                  "review_count", "address", "current_grade", "current_demerits"]

# Pairs that one task of the backfill makes, about.
SLICE_PAIRS = 1_000_000


def nevada_rows(business: DataFrame, state: str | None = "nv") -> DataFrame:
    """Business rows whose lower-cased state equals ``state`` exactly (no trimming);
    every row when ``state`` is None."""
    if state is None:
        return business
    return business.where(F.lower("state") == F.lit(state))


def business_keys(strict: bool) -> list[Column]:
    keys = [F.lower("name").alias("k_name"), F.col("postal_code").alias("k_zip")]
    if strict:
        keys.append(F.lower(trim_spaces("address")).alias("k_address"))
    return keys


def permit_keys(strict: bool) -> list[Column]:
    if strict:
        return [F.lower("restaurant_name").alias("k_name"),
                F.substring("zip_code", 1, 5).alias("k_zip"),
                F.lower(trim_spaces("address")).alias("k_address")]
    return [F.lower("restaurant_name").alias("k_name"), F.col("zip_code").alias("k_zip")]


def key_names(strict: bool) -> list[str]:
    return ["k_name", "k_zip", "k_address"] if strict else ["k_name", "k_zip"]


def _business_side(business: DataFrame, strict: bool, *extra: str) -> DataFrame:
    return nevada_rows(business).select(
        *business_keys(strict), *extra,
        F.lower("city").alias("city"), F.lower("state").alias("state"),
        F.lower("name").alias("name"), F.lower("postal_code").alias("postal_code"),
        "longitude", "latitude", "stars", "review_count", "address")


def _permit_side(permits: DataFrame, strict: bool, *extra: str) -> DataFrame:
    return permits.select(*permit_keys(strict), *extra, "current_grade",
                          demerits().alias("current_demerits"))


def graded(inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Permits of one snapshot day that have a grade."""
    return snapshot(inspection, ds).where(F.col("current_grade").isNotNull())


def grade_review(business: DataFrame, inspection: DataFrame, ds: Day = None, strict: bool = False,
                 keep_unmatched: bool = False) -> DataFrame:
    """Nevada business rows paired with graded permits of snapshot day ``ds``.

    ``strict`` matches name, five-digit ZIP and trimmed address; ``keep_unmatched``
    keeps businesses without a permit, with NULL grade columns.  Repeated rows on
    either side repeat the pair.
    """
    left = _business_side(business, strict)
    right = _permit_side(graded(inspection, ds), strict)
    how = "left" if keep_unmatched else "inner"
    return left.join(right, key_names(strict), how).select(*REVIEW_COLUMNS)


def pairs_by_key(business: DataFrame, inspection: DataFrame) -> DataFrame:
    """How many published pairs each snapshot day, name and ZIP has; only those that have some."""
    listings = nevada_rows(business).groupBy(*business_keys(False)).agg(F.count(F.lit(1)).alias("listings"))
    permits = (inspection.where(F.col("current_grade").isNotNull())
               .groupBy("ds", *permit_keys(False)).agg(F.count(F.lit(1)).alias("permits")))
    return permits.join(listings, key_names(False)).select(
        "ds", *key_names(False), (F.col("listings") * F.col("permits")).alias("pairs"))


def pairs_by_day(business: DataFrame, inspection: DataFrame) -> dict[dt.date, int]:
    """How many published pairs each snapshot day has; days without any are left out."""
    days = pairs_by_key(business, inspection).groupBy("ds").agg(F.sum("pairs").alias("pairs"))
    return {r.ds: r.pairs for r in days.collect()}


def grade_review_backfill(business: DataFrame, inspection: DataFrame, pairs: int | None = None,
                          slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """The published pairs for every snapshot day, with the day as a column.

    Pairs grow with the square of a chain's branches in one ZIP, so small tables can give
    very many, most of them from a few chains.  Each day's permits of a chain are
    therefore dealt into slices of about ``slice_pairs`` pairs, each joined to all of the
    chain's listings, and the tasks are as many as the pairs need, not the tables.
    ``pairs`` is their number, counted when not given.  The day leads the join keys: a
    sort-merge join then returns its rows in the order that writing by day needs.
    """
    if pairs is None:
        pairs = sum(pairs_by_day(business, inspection).values())
    slices = pairs_by_key(business, inspection).select(
        "ds", *key_names(False), F.ceil(F.col("pairs") / slice_pairs).alias("slices"))
    keys = ["ds", *key_names(False), "slice"]
    tasks = max(1, math.ceil(pairs / slice_pairs))
    left = (_business_side(business, False).join(slices, key_names(False))
            .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).drop("slices"))
    right = (_permit_side(inspection.where(F.col("current_grade").isNotNull()), False, "ds", "permit_number")
             .join(slices, ["ds", *key_names(False)])
             .withColumn("slice", F.pmod(F.xxhash64("permit_number"), "slices")).drop("slices", "permit_number"))
    return (left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys)
            .select("ds", *REVIEW_COLUMNS))


def strict_pairs(business: DataFrame, inspection: DataFrame, ds: Day = None,
                 graded_only: bool = True, state: str | None = "nv") -> DataFrame:
    """Strict pairs with the business id, permit number and parsed demerits."""
    left = nevada_rows(business, state).select(
        *business_keys(True), "business_id", "city", "stars", "categories", "state", "postal_code")
    permits = graded(inspection, ds) if graded_only else snapshot(inspection, ds)
    right = permits.select(*permit_keys(True), "permit_number",
                           demerits().alias("demerits"), normalized_grade().alias("grade"))
    return left.join(right, key_names(True))


def orphan_permits(business: DataFrame, inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Permits of day ``ds`` (any grade) that no Nevada business matches strictly."""
    permits = snapshot(inspection, ds).select(
        "permit_number", "restaurant_name", "address", "zip_code", *permit_keys(True))
    listed = nevada_rows(business).select(*business_keys(True)).distinct()
    return (permits.join(listed, key_names(True), "left_anti")
            .select("permit_number", "restaurant_name", "address", "zip_code")
            .dropDuplicates(["permit_number"]))


def unmatched_restaurants(business: DataFrame, inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Nevada restaurants with no permit of day ``ds`` matching strictly."""
    is_restaurant = F.array_contains(clean_labels(), "restaurants")
    restaurants = (nevada_rows(business).where(is_restaurant)
                   .select("business_id", "name", "address", "postal_code", *business_keys(True)))
    permits = snapshot(inspection, ds).select(*permit_keys(True)).distinct()
    return (restaurants.join(permits, key_names(True), "left_anti")
            .select("business_id", "name", "address", "postal_code")
            .dropDuplicates(["business_id"]))


def demerits_by_category(business: DataFrame, inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Matched businesses, matched permits and mean demerits per category label."""
    pairs = strict_pairs(business, inspection, ds).select(
        "business_id", "permit_number", "demerits", F.explode(clean_labels()).alias("category"))
    permits = (pairs.select("category", "permit_number", "demerits").distinct()
               .groupBy("category").agg(F.count(F.lit(1)).alias("matched_permits"),
                                        F.avg("demerits").alias("avg_demerits")))
    businesses = (pairs.select("category", "business_id").distinct()
                  .groupBy("category").agg(F.count(F.lit(1)).alias("matched_businesses")))
    return businesses.join(permits, "category").select(
        "category", "matched_businesses", "matched_permits", "avg_demerits")


def stars_demerits_correlation(business: DataFrame, inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Pearson correlation of stars and demerits per city over strict graded pairs."""
    pairs = strict_pairs(business, inspection, ds).select(
        F.lower("city").alias("city"), "stars", F.col("demerits").cast("double").alias("demerits"))
    both = F.col("stars").isNotNull() & F.col("demerits").isNotNull()
    s = F.when(both, F.col("stars"))
    d = F.when(both, F.col("demerits"))
    agg = pairs.groupBy("city").agg(
        F.count_if(both).alias("pairs"), F.covar_pop(s, d).alias("cov"),
        F.stddev_pop(s).alias("sd_s"), F.stddev_pop(d).alias("sd_d"))
    ok = (F.col("pairs") >= 2) & (F.col("sd_s") > 0) & (F.col("sd_d") > 0)
    r = F.try_divide(F.col("cov"), F.col("sd_s") * F.col("sd_d"))
    return agg.select("city", "pairs", F.when(ok, r).alias("correlation"))


def chain_collisions(business: DataFrame, inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Nevada name-and-ZIP groups holding several businesses, with their graded permits."""
    groups = (nevada_rows(business).select("business_id", *business_keys(False))
              .where(F.col("k_name").isNotNull() & F.col("k_zip").isNotNull())
              .dropDuplicates(["business_id"])
              .groupBy("k_name", "k_zip").agg(F.count(F.lit(1)).alias("businesses"))
              .where(F.col("businesses") >= 2))
    permits = (graded(inspection, ds).select(*permit_keys(False), "permit_number")
               .groupBy("k_name", "k_zip").agg(F.count_distinct("permit_number").alias("permits")))
    return (groups.join(permits, ["k_name", "k_zip"], "left")
            .select(F.col("k_name").alias("name"), F.col("k_zip").alias("postal_code"),
                    "businesses", F.coalesce("permits", F.lit(0)).alias("permits")))


def match_clusters(business: DataFrame, inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Connected components of the business-permit graph of the name-and-ZIP match.

    Every business (its rows are copies) and every permit of a day has exactly one
    match key, and an edge joins two nodes exactly when their keys are equal, so
    the connected components are the key groups that hold both a business and a
    permit.  They are found with one aggregate per key instead of iterative label
    propagation.  ``cluster_id`` is the least node id of the component.
    """
    b = (nevada_rows(business).select(F.lit("business").alias("node_type"),
                                      F.col("business_id").alias("node_id"),
                                      *business_keys(False)))
    p = (snapshot(inspection, ds).select(F.lit("permit").alias("node_type"),
                                         F.col("permit_number").alias("node_id"),
                                         *permit_keys(False)))
    nodes = (b.unionByName(p).where(F.col("k_name").isNotNull() & F.col("k_zip").isNotNull())
             .dropDuplicates(["node_type", "node_id"]))
    comps = (nodes.groupBy("k_name", "k_zip").agg(
        F.min("node_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"),
        F.count_if(F.col("node_type") == "business").alias("nb"),
        F.count_if(F.col("node_type") == "permit").alias("np"))
        .where((F.col("nb") > 0) & (F.col("np") > 0)))
    return nodes.join(comps, ["k_name", "k_zip"]).select(
        "node_type", "node_id", "cluster_id", "cluster_size")


def rating_by_grade(review: DataFrame) -> DataFrame:
    """Matches, mean stars and mean demerits per grade, over business-grade pairs."""
    return review.groupBy("current_grade").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("stars").alias("avg_stars"),
        F.avg("current_demerits").alias("avg_demerits"))


def permit_match_history(business: DataFrame, inspection: DataFrame) -> DataFrame:
    """Per permit and snapshot day, the Nevada businesses the name-and-ZIP match pairs it with.

    Tracks chain collisions over time: a permit paired with several businesses
    hands its grade to all of them.  Permits without a match count 0.
    """
    permits = (inspection.select("permit_number", "ds", *permit_keys(False))
               .dropDuplicates(["permit_number", "ds"]))
    # One row per key, so a name shared by many branches does not multiply permits.
    listed = (nevada_rows(business).select("business_id", *business_keys(False))
              .dropDuplicates(["business_id"]).groupBy(*key_names(False)).agg(F.count("*").alias("businesses")))
    return (permits.join(listed, key_names(False), "left")
            .select("permit_number", "ds", F.coalesce("businesses", F.lit(0)).cast("long").alias("businesses")))
