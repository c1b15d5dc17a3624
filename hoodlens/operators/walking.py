"""What lies within walking distance of each spot on a map of Nevada."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.functions.numbers import parse_decimal_12_8
from hoodlens.operators.inspections import Day, demerits
from hoodlens.operators.matching import graded
from hoodlens.operators.profile import business_kinds

EARTH_METRES = 6_371_000.0
#: The map's spots, in hundredths of a degree: latitudes and longitudes, ends included.
LATITUDES, LONGITUDES = (3500, 4200), (-12000, -11400)


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    root = F.sqrt(half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2))
    return 2 * EARTH_METRES * F.asin(F.least(root, F.lit(1.0)))


def _near_spots(places: DataFrame, metres: float) -> DataFrame:
    """Each of ``places(latitude, longitude, ...)`` once for every spot within ``metres``.

    A place looks only at the spots around it, so no place meets all spots.
    """
    step = math.radians(0.01) * EARTH_METRES
    narrow = step * math.cos(math.radians(max(LATITUDES) / 100 + metres / step / 100))
    around = lambda at, length, ends: F.sequence(
        F.greatest(F.floor(at * 100 - metres / length).cast("int"), F.lit(ends[0])),
        F.least(F.ceil(at * 100 + metres / length).cast("int"), F.lit(ends[1])), F.lit(1))
    inside = lambda at, length, ends: (at * 100 + metres / length + 1 > ends[0]) & (at * 100 - metres / length - 1 < ends[1])
    lat, lon = F.col("latitude"), F.col("longitude")
    spots = (places.where(inside(lat, step, LATITUDES) & inside(lon, narrow, LONGITUDES))
             .select("*", F.explode(around(lat, step, LATITUDES)).alias("y"))
             .select("*", F.explode(around(lon, narrow, LONGITUDES)).alias("x")))
    return spots.where(metres_between(lat, lon, F.col("y") / 100, F.col("x") / 100) <= metres).drop("latitude", "longitude")


def walking_distance_map(business: DataFrame, inspection: DataFrame, ds: Day = None, metres: float = 1000) -> DataFrame:
    """Businesses and graded permits of day ``ds`` within ``metres`` of each spot.

    Spots lie a hundredth of a degree apart over Nevada; those with nothing near have no
    row.  Businesses count once, of any state, with their kinds and mean stars; permits
    count once, with mean demerits.  Places without coordinates are near no spot.
    """
    listings = business.dropDuplicates(["business_id"]).select(
        "latitude", "longitude", "stars", *[is_one.alias(kind) for kind, is_one in business_kinds().items()],
        F.lit(True).alias("business"), F.lit(None).cast("int").alias("demerits"))
    permits = graded(inspection, ds).dropDuplicates(["permit_number"]).select(
        *[parse_decimal_12_8(c).cast("double").alias(c) for c in ("latitude", "longitude")],
        F.lit(False).alias("business"), demerits().alias("demerits"))
    return (_near_spots(listings.unionByName(permits, allowMissingColumns=True), metres).groupBy("y", "x").agg(
        F.count_if("business").alias("businesses"), F.count_if("restaurant").alias("restaurants"),
        F.count_if("bar").alias("bars"), F.count_if("salon").alias("salons"), F.avg("stars").alias("avg_stars"),
        F.count_if(~F.col("business")).alias("graded_permits"), F.avg("demerits").alias("avg_demerits"))
        .select(*[(F.col(c).cast("decimal(7,0)") / 100).cast("decimal(5,2)").alias(name) for c, name in (("y", "latitude"), ("x", "longitude"))],
                "businesses", "restaurants", "bars", "salons", "avg_stars", "graded_permits", "avg_demerits"))
