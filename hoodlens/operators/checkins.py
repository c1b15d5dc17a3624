"""Check-in operators: unpacking packed visit strings, gaps between visits,
per-business summaries and per-neighbourhood check-in statistics.

Check-ins are the largest input and heavily skewed: one business may hold a large
share of all rows.  Two techniques keep that hot business from landing in one task:

* Totals that telescope (count, first and last visit, sum of gaps = last minus
  first) are computed per check-in row with array functions and merged with a
  hash aggregate, whose map-side partial aggregation combines the hot key on
  every task before the shuffle.
* Per-visit gaps need order.  They are computed by a window over
  ``(business_id, bucket)`` (a day by default, or an hour), which splits a
  business's history over its buckets; the first visit of each bucket takes its
  predecessor from a small per-(business, bucket) table of last visits.
* Per-neighbourhood gap quantiles merge per-business KLL sketches, so only one
  sketch per business is joined to the listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodlens.functions.text import neighbourhood_keys
from hoodlens.functions.times import parse_local_time, split_visits, visit_summary_columns

NEIGHBOURHOOD = ["city", "state", "postal_code"]


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end`` (timestamp_ntz).

    Subtracting two zone-free timestamps gives a zone-free interval; unlike
    ``timestamp_diff``, this does not shift across a daylight-saving change in
    the session time zone.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("interval second").cast("long")


def explode_checkins(checkin: DataFrame) -> DataFrame:
    """One row per visit token: the token as split and its parsed time (or NULL)."""
    tokens = checkin.select("business_id", F.explode(split_visits()).alias("token"))
    return tokens.withColumn("checkin_time", parse_local_time("token"))


def visit_times(checkin: DataFrame, *carry: str) -> DataFrame:
    """One row per valid visit time: ``business_id``, ``checkin_time`` and ``carry``.

    Tokens are parsed and filtered inside the packed array before it is
    exploded, so each token is parsed once and invalid ones never become rows.
    """
    times = F.filter(F.transform(split_visits(), parse_local_time), lambda t: t.isNotNull())
    return checkin.select("business_id", *carry, F.explode(times).alias("checkin_time"))


def bad_checkin_tokens(checkin: DataFrame) -> DataFrame:
    """Non-empty visit tokens that are not valid times, for quarantine."""
    tokens = checkin.select("business_id", F.explode(split_visits()).alias("token"))
    return tokens.where((F.col("token") != "") & parse_local_time("token").isNull())


def checkin_business_summary(checkin: DataFrame) -> DataFrame:
    """Per business id: checkin rows, rows with a date, valid times, first and last time.

    Summarised per packed row first (no explode), then merged per business.
    """
    per_row = checkin.select("business_id", F.col("date").isNotNull().alias("dated"),
                             *visit_summary_columns("date"))
    return per_row.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("dated").alias("dated_rows"),
        F.sum("times").alias("times"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def checkin_gap_totals(checkin: DataFrame) -> DataFrame:
    """Per business with a visit: count, first and last visit, gap count and mean gap hours."""
    summary = checkin_business_summary(checkin).where(F.col("times") > 0)
    gap_seconds = seconds_between("first_time", "last_time")
    return summary.select(
        "business_id",
        F.col("times").alias("checkins"),
        F.col("first_time").alias("first_checkin"),
        F.col("last_time").alias("last_checkin"),
        (F.col("times") - 1).alias("gap_count"),
        gap_seconds.alias("gap_seconds"),
        (F.try_divide(gap_seconds, F.col("times") - 1) / F.lit(3600)).alias("avg_gap_hours"),
    )


# Bucket grains for per-visit gaps: the zone-free columns that, with the business
# id, key a bucket (in time order).
BUCKETS = {
    "day": {"day": lambda t: F.to_date(t)},
    "hour": {"day": lambda t: F.to_date(t), "hour": lambda t: F.hour(t)},
}


def gaps_from_times(times: DataFrame, *carry: str, bucket: str = "day") -> DataFrame:
    """Previous visit and gap for every visit of ``times`` (business_id, checkin_time).

    Visits are windowed per ``(business, bucket)``, so one business's history
    is spread over as many tasks as it has buckets.  The first visit of a bucket
    takes as predecessor the last visit of the business's previous non-empty
    bucket, from a table with one row per business and bucket.  ``bucket="hour"``
    splits a business that is busy within single days more finely.  Equal times
    follow each other with gap 0; ``carry`` columns (constant per business) are
    passed through.
    """
    parts = BUCKETS[bucket]
    keys = ["business_id", *parts]
    # Both the windows and the bucket table below build on this one shuffle.
    bucketed = (times.select("*", *[f(F.col("checkin_time")).alias(n) for n, f in parts.items()])
                .where(F.col("business_id").isNotNull() & F.col("day").isNotNull()).repartition(*keys))
    in_bucket = Window.partitionBy(*keys).orderBy("checkin_time")
    local = bucketed.withColumn("previous_time", F.lag("checkin_time").over(in_bucket))
    bucket_last = bucketed.groupBy(*keys).agg(F.max("checkin_time").alias("bucket_last"))
    by_business = Window.partitionBy("business_id").orderBy(*keys[1:])
    carried = bucket_last.select(*keys, F.lag("bucket_last").over(by_business).alias("carried_time"))
    joined = local.join(carried, keys, "inner")
    previous = F.coalesce("previous_time", "carried_time")
    return joined.select(
        "business_id", *carry, "checkin_time",
        previous.alias("previous_time"),
        seconds_between(previous, F.col("checkin_time")).alias("gap_seconds"),
    )


def checkin_gaps(checkin: DataFrame, bucket: str = "day") -> DataFrame:
    """Per visit: the previous visit of the same business and the gap in seconds."""
    return gaps_from_times(visit_times(checkin), bucket=bucket)


def listing_neighbourhoods(business: DataFrame) -> DataFrame:
    """Each listed business once with its neighbourhood (repeats are copies)."""
    return business.select("business_id", *neighbourhood_keys()).dropDuplicates(["business_id"])


def category_weights(business: DataFrame) -> DataFrame:
    """Per business and neighbourhood: total category tokens over its rows.

    A row counts once per token of its category string (split on a bare comma;
    NULL has none, ``""`` has one), and repeated rows count again.
    """
    k = F.when(F.col("categories").isNotNull(), F.size(F.split("categories", ","))).otherwise(0)
    rows = business.select("business_id", *neighbourhood_keys(), k.alias("k")).where(F.col("k") > 0)
    return rows.groupBy("business_id", *NEIGHBOURHOOD).agg(F.sum("k").alias("weight"))


def avg_checkin(business: DataFrame, checkin: DataFrame, seconds_per_unit: int = 150,
                weight_by_categories: bool = True) -> DataFrame:
    """Mean time between check-ins per neighbourhood.

    Per business, ``n`` gaps totalling ``s`` seconds telescope from its count,
    first and last time.  With ``weight_by_categories`` each business counts once
    per category token (the published behaviour); otherwise once.  The result is
    ``sum(w*s) / sum(w*n) / seconds_per_unit`` (150 reproduces the published
    figure, 3600 gives hours) and NULL when there are no gaps.

    Both sides are reduced to one row per business before the join, so the join
    is one-to-one and no longer skewed by a business's visit volume.
    """
    return avg_checkin_from_summary(business, checkin_business_summary(checkin),
                                    seconds_per_unit, weight_by_categories)


def avg_checkin_from_summary(business: DataFrame, summary: DataFrame, seconds_per_unit: int = 3600,
                             weight_by_categories: bool = False) -> DataFrame:
    """``avg_checkin`` from per-business summaries (``dated_rows``, ``times``, first, last)."""
    gaps = (summary.where(F.col("dated_rows") > 0)
            .select("business_id",
                    F.greatest(F.col("times") - 1, F.lit(0)).alias("n"),
                    F.coalesce(seconds_between("first_time", "last_time"), F.lit(0)).alias("s")))
    if weight_by_categories:
        weights = category_weights(business)
    else:
        weights = listing_neighbourhoods(business).withColumn("weight", F.lit(1).cast("long"))
    joined = weights.join(gaps, "business_id")
    return joined.groupBy(*NEIGHBOURHOOD).agg(
        (F.try_divide(F.sum(F.col("weight") * F.col("s")), F.sum(F.col("weight") * F.col("n")))
         / F.lit(seconds_per_unit)).alias("avg_hour"))


def orphan_checkins(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Check-in business ids with no listing: their rows and valid times."""
    summary = checkin_business_summary(checkin)
    listed = business.select("business_id")
    return (summary.join(listed, "business_id", "left_anti")
            .select("business_id", "rows", F.col("times").alias("checkins")))


def checkins_by_hour(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Check-ins of listed businesses per neighbourhood, ISO day of week and hour."""
    times = visit_times(checkin)
    per_business = times.groupBy(
        "business_id",
        (F.weekday("checkin_time") + 1).alias("day_of_week"),
        F.hour("checkin_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("checkins"))
    joined = per_business.join(listing_neighbourhoods(business), "business_id")
    return (joined.groupBy(*NEIGHBOURHOOD, "day_of_week", "hour")
            .agg(F.sum("checkins").alias("checkins"))
            .select(*NEIGHBOURHOOD, F.col("day_of_week").cast("int"), F.col("hour").cast("int"),
                    "checkins"))


def monthly_checkins(checkin: DataFrame) -> DataFrame:
    """Check-ins per business and calendar month."""
    times = visit_times(checkin)
    return (times.groupBy("business_id", F.trunc(F.to_date("checkin_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("checkins")))


def checkin_activity_by_zip(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Active listed businesses, check-ins and covered time range per neighbourhood."""
    summary = checkin_business_summary(checkin).where(F.col("times") > 0)
    joined = summary.join(listing_neighbourhoods(business), "business_id")
    return joined.groupBy(*NEIGHBOURHOOD).agg(
        F.count(F.lit(1)).alias("active_businesses"),
        F.sum("times").alias("checkins"),
        F.min("first_time").alias("first_checkin"),
        F.max("last_time").alias("last_checkin"),
    )


def frequent_checkin_businesses(checkin: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all valid check-in times.

    Counts are exact (a hash aggregate whose partial aggregation absorbs hot
    keys); the total is a scalar subquery over the same counts, so no row is
    collected and no cross join is planned.
    """
    counts = (checkin_business_summary(checkin)
              .select("business_id", F.col("times").alias("checkins"))
              .where(F.col("checkins") > 0))
    total = counts.agg(F.sum("checkins")).scalar()
    return counts.where(F.col("checkins") >= F.lit(share) * total)


def approx_gap_quantiles_by_zip(business: DataFrame, checkin: DataFrame,
                                sketch_k: int = 1000) -> DataFrame:
    """Exact gap count and approximate median and 90th-percentile gap hours per neighbourhood.

    Gaps are sketched per business with mergeable KLL quantile sketches (a hot
    business is sketched in parts on every task and the parts merged), so the
    listing join runs on one sketch per business instead of on visits, and the
    per-neighbourhood result merges those sketches.  With ``sketch_k=1000`` the
    rank error is about 0.3 % of the neighbourhood's gap count.  Sketch
    compaction is randomised, so a rerun (or a retried task) may return another
    value within that bound; the gap count is exact.
    """
    # Every visit has a row (the first one with a NULL gap), so each business with
    # a visit gets a sketch, empty when it has a single visit.
    sketches = checkin_gaps(checkin).groupBy("business_id").agg(
        F.count("gap_seconds").alias("gaps"),
        F.kll_sketch_agg_bigint("gap_seconds", sketch_k).alias("sketch"))
    listed = listing_neighbourhoods(business).join(sketches, "business_id")
    merged = listed.groupBy(*NEIGHBOURHOOD).agg(
        F.coalesce(F.sum("gaps"), F.lit(0)).alias("gaps"),
        F.kll_merge_agg_bigint("sketch", sketch_k).alias("sketch"))

    def quantile_hours(q: float) -> Column:
        value = F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        return F.when(F.col("gaps") > 0, value / F.lit(3600))

    return merged.select(*NEIGHBOURHOOD, F.col("gaps").cast("long").alias("gaps"),
                         quantile_hours(0.5).alias("median_gap_hours"),
                         quantile_hours(0.9).alias("p90_gap_hours"))


def delivered_chunks(checkin: DataFrame) -> DataFrame:
    """Each delivered chunk once, with ``chunk``, a digest of its content.

    A chunk that is delivered again has the same business and times, and so the same digest.
    """
    digest = F.sha2(F.concat_ws("\n", "business_id", "date"), 256)
    return (checkin.where(F.col("date").isNotNull()).withColumn("chunk", F.substring(digest, 1, 32))
            .dropDuplicates(["chunk"]))


def landed_visits(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Single visits, ``(business_id, checkin_time, chunk)``, and the tokens that are no valid time.

    Equal times are separate visits.
    """
    tokens = chunks.select("business_id", "chunk", F.explode(split_visits()).alias("token"))
    invalid = tokens.where((F.col("token") != "") & parse_local_time("token").isNull())
    return visit_times(chunks, "chunk").select("business_id", "checkin_time", "chunk"), invalid.select("business_id", "token", "chunk")
