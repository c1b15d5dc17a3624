"""The neighbourhood profile: one row per neighbourhood of a state combining
business mix, ratings, check-in interval and inspection results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.functions.text import label, neighbourhood_keys
from hoodlens.functions.joins import join_on_keys
from hoodlens.operators.categories import clean_labels
from hoodlens.operators.checkins import (
    avg_checkin, checkin_business_summary, listing_neighbourhoods, monthly_checkins,
)
from hoodlens.operators.inspections import Day, normalized_grade
from hoodlens.operators.matching import (
    business_keys, key_names, nevada_rows, permit_keys, strict_pairs,
)

NEIGHBOURHOOD = ["city", "state", "postal_code"]
# Category labels that make a business a restaurant or a bar, and the suffix of salon labels.
RESTAURANT_LABEL = "restaurants"
BAR_LABEL = "bars"
SALON_SUFFIX = "salons"


def business_kinds() -> dict[str, Column]:
    """Whether a listing is a restaurant, a bar or a salon, by its category labels."""
    labels = F.transform(F.split("categories", ","), label)

    def has(pred) -> Column:
        return F.coalesce(F.exists(labels, pred), F.lit(False))

    return {"restaurant": has(lambda x: x == RESTAURANT_LABEL), "bar": has(lambda x: x == BAR_LABEL),
            "salon": has(lambda x: x.endswith(SALON_SUFFIX))}


def neighbourhood_measures(business: DataFrame, inspection: DataFrame, ds: Day = None,
                           state: str | None = "nv") -> DataFrame:
    """Counts of restaurants, bars and salons, mean stars and inspections per neighbourhood.

    Each business counts once.  Inspection results come from strict pairs with graded
    permits of day ``ds``, each permit counted once per neighbourhood.
    """
    listings = (nevada_rows(business, state).dropDuplicates(["business_id"])
                .select("business_id", *neighbourhood_keys(), "stars",
                        *[is_one.alias(kind) for kind, is_one in business_kinds().items()]))
    mix = listings.groupBy(*NEIGHBOURHOOD).agg(
        F.count(F.lit(1)).alias("business_count"), F.count_if("restaurant").alias("restaurant_count"),
        F.count_if("bar").alias("bar_count"), F.count_if("salon").alias("salon_count"), F.avg("stars").alias("avg_stars"))
    pairs = strict_pairs(business, inspection, ds, state=state)
    permits = (pairs.select(F.lower("city").alias("city"), F.lower("state").alias("state"),
                            F.lower("postal_code").alias("postal_code"),
                            "permit_number", "demerits")
               .dropDuplicates([*NEIGHBOURHOOD, "permit_number"])
               .groupBy(*NEIGHBOURHOOD).agg(F.count(F.lit(1)).alias("graded_permits"),
                                            F.avg("demerits").alias("avg_demerits")))
    return (join_on_keys(mix, permits, NEIGHBOURHOOD, "left")
            .withColumn("graded_permits", F.coalesce("graded_permits", F.lit(0))))


def neighborhood_profile(business: DataFrame, checkin: DataFrame, inspection: DataFrame,
                         ds: Day = None, state: str | None = "nv") -> DataFrame:
    """The neighbourhood's measures with the mean hours between its businesses' check-ins."""
    # Only this state's neighbourhoods are profiled, so only its listings join the
    # per-business check-in summaries.
    hours = (avg_checkin(nevada_rows(business, state), checkin, seconds_per_unit=3600, weight_by_categories=False)
             .withColumnRenamed("avg_hour", "avg_checkin_hours"))
    out = join_on_keys(neighbourhood_measures(business, inspection, ds, state), hours, NEIGHBOURHOOD, "left")
    return out.select(*NEIGHBOURHOOD, "business_count", "restaurant_count", "bar_count",
                      "salon_count", "avg_stars", "avg_checkin_hours", "graded_permits", "avg_demerits")


def grade_mix_by_neighbourhood(business: DataFrame, inspection: DataFrame, ds: Day = None,
                               state: str = "nv") -> DataFrame:
    """Strictly matched graded permits per neighbourhood and normalised grade.

    The inspection side of the neighbourhood comparison: how many of an area's
    matched permits hold an A, B, C or X.  A permit counts once per
    neighbourhood and grade.
    """
    pairs = strict_pairs(business, inspection, ds, state=state).select(
        F.lower("city").alias("city"), F.lower("state").alias("state"),
        F.lower("postal_code").alias("postal_code"), "permit_number", "grade")
    return (pairs.groupBy(*NEIGHBOURHOOD, "grade")
            .agg(F.count_distinct("permit_number").alias("permits")))


def monthly_checkins_by_neighbourhood(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Check-ins of listed businesses per neighbourhood and calendar month.

    Visits are first counted per business and month (partial aggregation absorbs
    a hot business), then joined to the listing once per business and month.
    """
    per_business = monthly_checkins(checkin)
    joined = per_business.join(listing_neighbourhoods(business), "business_id")
    return (joined.groupBy(*NEIGHBOURHOOD, "month")
            .agg(F.sum("checkins").alias("checkins"),
                 F.count(F.lit(1)).alias("active_businesses")))


def category_mix_by_neighbourhood(business: DataFrame) -> DataFrame:
    """Businesses and mean stars per neighbourhood and cleaned category label.

    The leaf level of a neighbourhood tree map: area, then category, sized by
    businesses and coloured by rating.  Each business counts once per label
    (labels trimmed, lower-cased, empty ones dropped, repeats merged).
    """
    listings = business.dropDuplicates(["business_id"]).select(
        *neighbourhood_keys(), "stars", F.explode(clean_labels()).alias("category"))
    return listings.groupBy(*NEIGHBOURHOOD, "category").agg(
        F.count(F.lit(1)).alias("businesses"), F.avg("stars").alias("avg_stars"))


def grade_trend_by_neighbourhood(business: DataFrame, inspection: DataFrame,
                                 state: str = "nv") -> DataFrame:
    """Strictly matched graded permits per neighbourhood, snapshot day and grade.

    Shows whether an area's inspections improve over time.  One join of the
    listing against the graded permits of every day; the listing side does not
    depend on the day.
    """
    left = nevada_rows(business, state).select(
        *business_keys(True), *neighbourhood_keys())
    right = (inspection.where(F.col("current_grade").isNotNull())
             .select(*permit_keys(True), "ds", "permit_number", normalized_grade().alias("grade")))
    pairs = left.join(right, key_names(True))
    return (pairs.groupBy(*NEIGHBOURHOOD, "ds", "grade")
            .agg(F.count_distinct("permit_number").alias("permits")))


def checkin_share_by_category(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Each label's share of its neighbourhood's check-ins.

    ``checkins`` counts the valid visits of businesses carrying the label and
    ``share`` divides it by all visits of the neighbourhood's businesses; a
    business with several labels counts toward each, so shares may sum above 1.
    Visits are summarised per business before any join.
    """
    visits = (checkin_business_summary(checkin).where(F.col("times") > 0)
              .select("business_id", "times"))
    listings = (business.dropDuplicates(["business_id"])
                .select("business_id", *neighbourhood_keys(), clean_labels().alias("labels"))
                .join(visits, "business_id"))
    totals = listings.groupBy(*NEIGHBOURHOOD).agg(F.sum("times").alias("area_checkins"))
    per_label = (listings.select(*NEIGHBOURHOOD, "times", F.explode("labels").alias("category"))
                 .groupBy(*NEIGHBOURHOOD, "category").agg(F.sum("times").alias("checkins")))
    joined = join_on_keys(per_label, totals, NEIGHBOURHOOD)
    return joined.select(*NEIGHBOURHOOD, "category", "checkins",
                         (F.col("checkins") / F.col("area_checkins")).alias("share"))
