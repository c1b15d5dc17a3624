"""Filling in the missing city, state or postal code of a listing from its surroundings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodlens.functions.text import trim_whitespace
from hoodlens.operators.listings import NEIGHBOURHOOD
from hoodlens.operators.walking import EARTH_METRES, metres_between
from hoodlens.schemas import BUSINESS
from hoodlens.sinks.tables import materialize

#: Cells of the search, as halvings of the cube around the Earth: from 1,600 km to 400 m wide.
LEVELS = (3, 6, 9, 12, 15)
#: Added to a distance limit so that places equal to the nearest in whole metres stay (Earth radii).
MARGIN = 1.01 / EARTH_METRES
POINT = ["x", "y", "z"]


def clean_location(name: str) -> Column:
    """A city, state or postal code without outer white space, in lower case; ZIP+4 becomes ZIP, empty null."""
    value = F.regexp_replace(F.lower(trim_whitespace(name)), r"^([0-9]{5})-[0-9]{4}\z", "$1")
    return F.when(value != "", value)


def _usable() -> Column:
    """Whether coordinates say where a business is: on the globe, and not the 0, 0 of an unknown place."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def _on_sphere() -> list[Column]:
    """The point of a latitude and longitude on a sphere of radius 1, as x, y and z."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cell(level: int) -> Column:
    """The cell of a point: its place in a grid of cubes, each ``2 ** (1 - level)`` wide."""
    return F.struct(*[F.floor((F.col(c) + 1) * 2.0 ** (level - 1)).alias(c) for c in POINT])


def _length(*sides: Column) -> Column:
    return F.sqrt(sum((s * s for s in sides), F.lit(0.0)))


def _nearest(seekers: DataFrame, donors: DataFrame) -> DataFrame:
    """For each of ``seekers(key, latitude, longitude)`` the nearest of ``donors`` with its ``key``.

    The search goes from wide cells to narrow ones.  Some place of each cell tells how far
    the nearest can be at most, and cells that lie wholly beyond that are left out.  So a
    seeker meets a few dozen cells and the donors of the last few, wherever the nearest is.
    Distances run straight through the globe, which orders places as the way along its
    surface does and knows neither poles nor a date line.
    """
    donors = donors.select("*", *_on_sphere())
    found = seekers.select("key", "latitude", "longitude", *_on_sphere(), F.lit(None).alias("cell"))
    above = None
    for level in LEVELS:
        cells = (donors.groupBy("key", _cell(level).alias("inner")).agg(F.min(F.struct(*POINT)).alias("place"))
                 .select("key", "inner", "place", *([] if above is None else [
                     F.struct(*[F.floor(F.col("inner")[c] / 2 ** (level - above)).alias(c) for c in POINT]).alias("cell")])))
        on = ["key"] if above is None else ["key", "cell"]
        width = 2.0 ** (1 - level)
        gaps = []
        for c in POINT:
            low = F.col("inner")[c] * width - 1
            gaps.append(F.greatest(low - F.col(c), F.col(c) - low - width, F.lit(0.0)))
        limit = F.min(_length(*[F.col("place")[c] - F.col(c) for c in POINT])).over(
            Window.partitionBy("key", "latitude", "longitude"))
        found = (found.drop(*(["cell"] if above is None else [])).join(cells, on)
                 .select("key", "latitude", "longitude", *POINT, "inner", _length(*gaps).alias("least"), limit.alias("limit"))
                 .where(F.col("least") <= F.col("limit") + MARGIN)
                 .select("key", "latitude", "longitude", *POINT, F.col("inner").alias("cell")))
        above = level
    places = donors.select("key", _cell(above).alias("cell"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                           "business_id", "location")
    metres = F.round(metres_between(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
    return (found.join(places, ["key", "cell"]).groupBy("key", "latitude", "longitude")
            .agg(F.min_by("location", F.struct(metres, "business_id")).alias("location")))


def repair_locations(business: DataFrame) -> DataFrame:
    """The listing with clean cities, states and postal codes, and missing ones filled in.

    A business that lacks some of the three takes them from the nearest business that has
    them all and agrees in those that it has.  Distances are compared in whole metres, and
    ties go to the smaller ``business_id``.  Businesses with unusable coordinates neither give
    nor take, and values without a donor stay null.  Repairing the result changes nothing.

    One row per ``business_id``; the other columns stay as they are.
    """
    # Kept, as the givers, the takers and the rest are all read from it.
    listings = materialize(business.dropDuplicates(["business_id"])
                           .withColumns({c: clean_location(c) for c in NEIGHBOURHOOD} | {"usable": _usable()}))
    complete = F.concat(*NEIGHBOURHOOD).isNotNull()
    # What a business has, with "" for what it lacks (clean values are never empty).
    had = F.struct(*[F.coalesce(c, F.lit("")).alias(c) for c in NEIGHBOURHOOD])
    takers = listings.where(F.col("usable") & ~complete).withColumn("key", had)
    seekers = takers.select("key", "latitude", "longitude").distinct()

    # A donor can serve everyone who has no more than some of its values.
    parts = [F.struct(*[(F.col(c) if kept >> i & 1 else F.lit("")).alias(c) for i, c in enumerate(NEIGHBOURHOOD)])
             for kept in range(2 ** len(NEIGHBOURHOOD) - 1)]
    donors = (listings.where(F.col("usable") & complete)
              .groupBy(*NEIGHBOURHOOD, "latitude", "longitude").agg(F.min("business_id").alias("business_id"))
              .select("business_id", "latitude", "longitude", F.struct(*NEIGHBOURHOOD).alias("location"),
                      F.explode(F.array(*parts)).alias("key"))
              .join(seekers.select("key").distinct(), "key", "left_semi"))

    filled = (takers.join(_nearest(seekers, donors), ["key", "latitude", "longitude"], "left")
              .withColumns({c: F.coalesce(F.col(c), F.col("location")[c]) for c in NEIGHBOURHOOD}))
    columns = BUSINESS.fieldNames()
    return listings.where(~F.col("usable") | complete).select(*columns).union(filled.select(*columns))
