"""Operators over the business listing: ratings per neighbourhood, top-rated
businesses, format validation and comparison with a newer listing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodlens.functions.text import neighbourhood_keys, trim_spaces, trim_whitespace
from hoodlens.schemas import BUSINESS_ATTRIBUTES

NEIGHBOURHOOD = ["city", "state", "postal_code"]
# The accepted star ratings: 1.0 to 5.0 in half steps.
STAR_VALUES = [1.0 + 0.5 * i for i in range(9)]
# Accepted postal code forms: 5 digits, ZIP+4, and the Canadian letter-digit form.
POSTAL_CODE_PATTERN = r"^([0-9]{5}|[0-9]{5}-[0-9]{4}|[A-Za-z][0-9][A-Za-z] [0-9][A-Za-z][0-9])\z"
STATE_PATTERN = r"^[A-Z]{2}\z"


def weighted_stars_by_zip(business: DataFrame) -> DataFrame:
    """Businesses, review total and review-weighted mean stars per neighbourhood."""
    listings = (business.select("business_id", *neighbourhood_keys(), "stars", "review_count")
                .dropDuplicates(["business_id"]))
    both = F.col("stars").isNotNull() & F.col("review_count").isNotNull()
    weight = F.when(both, F.col("review_count"))
    return listings.groupBy(*NEIGHBOURHOOD).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("review_count"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum(F.when(both, F.col("stars") * F.col("review_count"))),
                     F.sum(weight).cast("double")).alias("weighted_stars"),
    )


def top_rated_by_postal_code(business: DataFrame, k: int = 3, salt_buckets: int = 32) -> DataFrame:
    """The ``k`` best-rated businesses per trimmed postal code.

    Ordered by stars, then review count (NULL last), then business id.  A postal
    code may hold a large share of all businesses, so ranking runs in two stages:
    first within ``(postal_code, salt)`` sub-groups, keeping ``k`` each, then over
    the at most ``k * salt_buckets`` survivors per postal code.  The overall top
    ``k`` always survive the first stage, so the result is exact.
    """
    listings = (business.select(trim_spaces("postal_code").alias("postal_code"), "business_id",
                                "name", "stars", "review_count")
                .where(F.col("postal_code").isNotNull() & (F.col("postal_code") != "")
                       & F.col("stars").isNotNull())
                .dropDuplicates(["business_id"]))
    order = [F.desc("stars"), F.desc_nulls_last("review_count"), F.asc("business_id")]
    salted = listings.withColumn("salt", F.pmod(F.xxhash64("business_id"), F.lit(salt_buckets)))
    first = (salted.withColumn("r", F.row_number().over(
        Window.partitionBy("postal_code", "salt").orderBy(*order))).where(F.col("r") <= k))
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy("postal_code").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "postal_code", F.col("rank").cast("int"), "business_id", "name", "stars", "review_count")


def business_validation(business: DataFrame) -> DataFrame:
    """Rows breaking each listing format rule, one row per rule (zeros included)."""
    rules = [
        ("state_format", F.col("state").isNull() | ~F.col("state").rlike(STATE_PATTERN)),
        ("postal_code_format",
         F.col("postal_code").isNull() | ~F.col("postal_code").rlike(POSTAL_CODE_PATTERN)),
        ("coordinates_missing", F.col("latitude").isNull() | F.col("longitude").isNull()),
        ("coordinates_zero", (F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)),
        ("stars_range", F.col("stars").isNull() | ~F.col("stars").isin(STAR_VALUES)),
        ("review_count_missing", F.col("review_count").isNull() | (F.col("review_count") < 0)),
        ("categories_missing",
         F.col("categories").isNull() | (trim_whitespace("categories") == "")),
    ]
    agg = business.agg(
        (F.count(F.lit(1)) - F.count_distinct("business_id")).alias("r0"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i + 1}")
          for i, (_, cond) in enumerate(rules)])
    names = ["repeated_row"] + [name for name, _ in rules]
    cells = [F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
             for i, n in enumerate(names)]
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def feed_changes(landed_feed: DataFrame, business: DataFrame) -> DataFrame:
    """New and changed businesses in the landed feed relative to the listing.

    The latest line per business (greatest line number) is compared field by
    field, NULL equal to NULL; ``changed_fields`` lists differing fields in
    declared order.
    """
    latest = (landed_feed.groupBy("business_id")
              .agg(F.max_by(F.struct(*BUSINESS_ATTRIBUTES), "line_no").alias("f"))
              .select("business_id", "f.*"))
    current = business.dropDuplicates(["business_id"]).select(
        "business_id", *[F.col(c).alias(f"cur_{c}") for c in BUSINESS_ATTRIBUTES],
        F.lit(True).alias("listed"))
    joined = latest.join(current, "business_id", "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"cur_{c}")), F.lit(c)) for c in BUSINESS_ATTRIBUTES]
    changed = F.array_compact(F.array(*diffs))
    is_new = F.col("listed").isNull()
    out = joined.select(
        "business_id",
        F.when(is_new, F.lit("new")).when(F.size(changed) > 0, F.lit("changed")).alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"))
    return out.where(F.col("change").isNotNull())


def merge_feed(business: DataFrame, landed_feed: DataFrame) -> DataFrame:
    """The listing brought up to date with a newer landed feed, one row per business.

    A business in the feed takes all its values from the feed's latest line, missing ones
    too; every other business stays as listed.  Merging the same feed again changes nothing.

    Listing and feed are compared in one aggregate, so each is shuffled once.
    """
    values = F.struct(*BUSINESS_ATTRIBUTES).alias("values")
    rows = (business.select("business_id", F.lit(None).cast("long").alias("line_no"), values)
            .union(landed_feed.select("business_id", "line_no", values)))
    # A struct sorts before another when its line number is missing.
    return (rows.groupBy("business_id").agg(F.max_by("values", F.struct("line_no")).alias("values"))
            .select("business_id", "values.*"))
