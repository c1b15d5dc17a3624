"""The one listed business behind each inspection permit, found by similar names.

Permits and listings share no key, and their names are often misspelt.  A permit's
candidates are the businesses at its street address and ZIP, compared by edit distance.

Most addresses hold a few businesses, and all their names are compared.  A resort or a mall
may hold very many.  There, names meet only where they have a piece of text in common: a
name cut into more pieces than there may be edits keeps at least one piece intact.  That
loses no match, and the pieces spread a crowded address over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodlens.functions.text import trim_spaces
from hoodlens.operators.inspections import Day, snapshot
from hoodlens.operators.matching import nevada_rows

#: Distinct business names at one address from which on names are compared by pieces.
CROWDED = 50
ADDRESS = ["street", "zip"]


def clean_text(c: str | Column) -> Column:
    """Lower-cased, without outer white space, and each inner run of it one space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def _places(df: DataFrame, key: str, name: str, zip_code: str) -> DataFrame:
    """``(key, name, street, zip)`` of the rows that have all of them."""
    street = clean_text(F.substring_index("address", ",", 1))
    found = df.select(key, clean_text(name).alias("name"), street.alias("street"),
                      F.substring(trim_spaces(zip_code), 1, 5).alias("zip"))
    return found.where("name <> '' and street <> '' and zip <> ''")


def _pieces(name: Column, width: int, step: int) -> Column:
    """Whole pieces of ``width`` characters, ``step`` apart, with their positions."""
    last = F.length(name) - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)), lambda i: F.struct(
        i.alias("at"), F.substring(name, i + 1, F.lit(width)).alias("piece")))).otherwise(F.array())


def most_edits(length: Column, similarity: float) -> Column:
    """Edits that two names may be apart when one of them has ``length`` characters."""
    # The other may be longer, by the same share.  The margin keeps rounding from losing one.
    return F.floor(length * (1 - similarity) / similarity + 1e-6)


def _keys(name: Column, crowded: Column, widths: list[int], similarity: float, whole: bool) -> Column:
    """What names meet under: nothing at a quiet address, otherwise pieces.

    A listed name is cut into pieces of the greatest width that leaves more pieces than
    edits; a permit's name offers every piece of every width.
    """
    if whole:
        pieces = F.flatten(F.array(*[_pieces(name, w, 1) for w in widths]))
    else:
        pieces = F.lit(None)
        for width in sorted(widths):
            enough = F.floor(F.length(name) / width) > most_edits(F.length(name), similarity)
            pieces = F.when(enough, _pieces(name, width, width)).otherwise(pieces)
    nothing = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("piece")))
    return F.explode(F.when(crowded, pieces).otherwise(nothing))


def link_permits_to_listings(business: DataFrame, inspection: DataFrame, ds: Day = None, similarity: float = 0.8,
                             crowded: int = CROWDED) -> DataFrame:
    """The most similar listed Nevada business at each permit's address.

    Returns ``permit_number``, ``business_id`` and ``similarity`` for every permit of day
    ``ds`` (graded or not) that has a business of at least ``similarity`` at its street and
    five-digit ZIP.  Similarity is one minus the share of characters to change.  Of equally
    similar businesses the smallest id counts.  Suites and other parts of an address after
    its first comma do not matter.  ``similarity`` must be above one half.
    """
    if not 0.5 < similarity <= 1:
        raise ValueError("similarity must be above 0.5 and at most 1")
    listed = (_places(nevada_rows(business), "business_id", "name", "postal_code")
              .groupBy(*ADDRESS, "name").agg(F.min("business_id").alias("business_id")))
    permits = _places(snapshot(inspection, ds), "permit_number", "restaurant_name", "zip_code") \
        .dropDuplicates(["permit_number"])
    busy = (listed.groupBy(*ADDRESS).agg(F.count("*").alias("names")).where(F.col("names") > crowded)
            .select(*ADDRESS, F.lit(True).alias("busy")))
    # One-character pieces serve every length at a similarity above one half.
    widest = math.ceil(similarity / (1 - similarity) - 1e-6) - 1 if similarity < 1 else 8
    widths = sorted({1, 2, max(2, widest)})

    def met(names: DataFrame, whole: bool) -> DataFrame:
        keys = _keys(F.col("name"), F.col("busy").isNotNull(), widths, similarity, whole)
        return names.join(busy, ADDRESS, "left").select("*", keys.alias("key")).select("*", "key.*").drop("key", "busy")

    ours = met(listed, False).withColumnsRenamed({"name": "listed_name", "at": "listed_at"})
    theirs = met(permits.select(*ADDRESS, "name").distinct(), True)
    longer = F.greatest(F.length("name"), F.length("listed_name"))
    edits = F.floor(longer * (1 - similarity) + 1e-6).cast("int")
    near = (F.abs(F.length("name") - F.length("listed_name")) <= edits) & (F.abs(F.col("at") - F.col("listed_at")) <= edits)
    alike = 1 - F.levenshtein("name", "listed_name") / longer
    best = (theirs.join(ours, [*ADDRESS, "piece"]).where(near)
            .select(*ADDRESS, "name", "business_id", alike.alias("similarity")).where(F.col("similarity") >= similarity)
            .groupBy(*ADDRESS, "name")
            .agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "business_id")).alias("best")))
    return (permits.join(best, [*ADDRESS, "name"])
            .select("permit_number", "best.business_id", (-F.col("best.unlike")).alias("similarity")))
