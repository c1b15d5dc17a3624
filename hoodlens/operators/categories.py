"""Category operators: unpacking the comma-packed category string and rating
aggregates per location (or ZIP, or city) and category label.

``business_agg`` reproduces the published per-location aggregate exactly:
tokens are split on a bare comma and only lower-cased, so ``" bars"`` and
``"bars"`` are separate groups, a label repeated within one business counts twice
in the sums and means but once in ``BusinessCount``, and businesses without
categories drop out.  Keyword arguments switch to cleaned labels, keep
uncategorised businesses, or coarsen the grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodlens.functions.text import label, trim_whitespace

CATEGORY_SEPARATOR = ","

# Group keys of the per-category aggregate at each grain, in output order.
GRAIN_KEYS = {
    "location": ["city", "categories", "state", "postal_code", "longitude", "latitude"],
    "postal_code": ["city", "categories", "state", "postal_code"],
    "city": ["city", "categories", "state"],
}


def category_tokens(categories: str = "categories") -> Column:
    """Tokens exactly as split on a bare comma (spaces and case kept)."""
    return F.split(F.col(categories), CATEGORY_SEPARATOR)


def clean_labels(categories: str = "categories") -> Column:
    """Distinct trimmed, lower-cased, non-empty labels of one business row."""
    labels = F.transform(category_tokens(categories), label)
    return F.array_distinct(F.filter(labels, lambda x: x != F.lit("")))


def explode_categories(business: DataFrame) -> DataFrame:
    """One row per business row and category token, token kept as split.

    A NULL category string gives no row and ``""`` gives one empty token, so
    joining a row's tokens with a comma restores its category string.
    """
    return business.select("business_id", F.explode(category_tokens()).alias("category"))


def business_agg(business: DataFrame, grain: str = "location",
                 clean_categories: bool = False,
                 keep_uncategorized: bool = False) -> DataFrame:
    """Mean and total reviews, mean stars and distinct businesses per group.

    Groups are lower-cased city, category token, lower-cased state and, at the
    ``location`` grain, postal code and coordinates as given.  Every input row
    counts, so repeated rows count again.

    The plan first reduces to one row per group and business (map-side partial
    aggregation collapses repeats and hot businesses before the shuffle); the
    distinct business count then becomes a plain count in the second aggregate,
    avoiding the row-multiplying expand of a mixed distinct aggregate.
    """
    keys = GRAIN_KEYS[grain]
    if clean_categories:
        tokens = F.explode(clean_labels())
    else:
        lowered = F.transform(category_tokens(), F.lower)
        tokens = F.explode_outer(lowered) if keep_uncategorized else F.explode(lowered)
    pairs = business.select(
        F.lower("city").alias("city"), tokens.alias("categories"),
        F.lower("state").alias("state"), "postal_code", "longitude", "latitude",
        "business_id", "review_count", "stars",
    )
    per_business = pairs.groupBy(*keys, "business_id").agg(
        F.sum("review_count").alias("review_sum"),
        F.count("review_count").alias("review_n"),
        F.sum("stars").alias("stars_sum"),
        F.count("stars").alias("stars_n"),
    )
    return per_business.groupBy(*keys).agg(
        F.try_divide(F.sum("review_sum").cast("double"), F.sum("review_n")).alias("AverageReview"),
        F.try_divide(F.sum("stars_sum"), F.sum("stars_n")).alias("AverageStars"),
        F.sum("review_sum").alias("TotalReview"),
        F.count(F.lit(1)).alias("BusinessCount"),
    )


def category_label_variants(business: DataFrame) -> DataFrame:
    """Labels written in several ways: distinct raw spellings and businesses per label."""
    tokens = business.select("business_id", F.explode(category_tokens()).alias("token"))
    labelled = tokens.select(label("token").alias("label"), "token", "business_id")
    return (labelled.where(F.col("label") != "")
            .groupBy("label")
            .agg(F.count_distinct("token").alias("variants"),
                 F.count_distinct("business_id").alias("businesses")))


def _business_labels(business: DataFrame, *extra: Column) -> DataFrame:
    return business.select("business_id", *extra, F.explode(clean_labels()).alias("category"))


def top_categories_by_city(business: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` labels with most businesses per city (ties by label)."""
    labelled = _business_labels(
        business,
        F.lower(trim_whitespace("city")).alias("city"),
        F.lower(trim_whitespace("state")).alias("state"),
    )
    counts = (labelled.distinct()
              .groupBy("city", "state", "category").agg(F.count(F.lit(1)).alias("businesses")))
    # The window runs over the per-city label counts, bounded by the label vocabulary.
    by_city = Window.partitionBy("city", "state").orderBy(F.desc("businesses"), F.asc("category"))
    return (counts.withColumn("rank", F.row_number().over(by_city))
            .where(F.col("rank") <= k)
            .select("city", "state", F.col("rank").cast("int").alias("rank"), "category", "businesses"))


def approx_distinct_businesses_by_category(business: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct businesses per label with mergeable HyperLogLog++ sketches.

    Each task sketches its rows and only sketches are shuffled, so a label held
    by a large share of all businesses costs one small sketch per task.
    """
    return (_business_labels(business).groupBy("category")
            .agg(F.approx_count_distinct("business_id", rsd).alias("businesses")))


def distinct_listings(business: DataFrame) -> DataFrame:
    """One row per business; repeated listing rows are identical copies."""
    return business.dropDuplicates(["business_id"])
