"""How customers react to inspections: visits before and after, by the grade given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodlens.functions.times import parse_local_time
from hoodlens.operators.checkins import delivered_chunks, landed_visits
from hoodlens.operators.inspections import Day, normalized_grade, snapshot
from hoodlens.operators.matching import strict_pairs


def permit_inspections(inspection: DataFrame, ds: Day = None) -> DataFrame:
    """``(permit_number, grade, day)``: the current and the previous inspection of each permit.

    Those without a grade or a valid date are left out; two of equal grade and day are one.
    """
    told = [F.struct(normalized_grade(f"{which}_grade").alias("grade"), parse_local_time(f"date_{which}").cast("date").alias("day"))
            for which in ("current", "previous")]
    return (snapshot(inspection, ds).select("permit_number", F.explode(F.array(*told)).alias("i")).select("permit_number", "i.*")
            .where("grade <> '' and day is not null").distinct())


def visits_around_inspections(business: DataFrame, checkin: DataFrame, inspection: DataFrame, ds: Day = None,
                              days: int = 28) -> DataFrame:
    """Visits to inspected places in the ``days`` before and after each inspection, per grade.

    Places are the strict matches of day ``ds``.  The inspection's own day counts for
    neither side, and inspections too close to the first or last day of all visits are left
    out.

    Visits are counted per business and day first, and each inspection looks its days up one
    by one, so a place with very many visits is no task of its own.
    """
    visits, _ = landed_visits(delivered_chunks(checkin))
    daily = visits.groupBy("business_id", F.to_date("checkin_time").alias("visit_day")).agg(F.count("*").alias("visits"))
    first, last = visits.agg(F.min(F.to_date("checkin_time")), F.max(F.to_date("checkin_time"))).first()
    places = strict_pairs(business, inspection, ds).select("business_id", "permit_number").distinct()
    judged = (places.join(permit_inspections(inspection, ds), "permit_number")
              .where((F.date_sub("day", days) >= F.lit(first)) & (F.date_add("day", days) <= F.lit(last))))
    around = F.explode(F.filter(F.sequence(F.lit(-days), F.lit(days)), lambda d: d != 0))
    counted = (judged.select("business_id", "grade", "day", around.alias("offset"))
               .withColumn("visit_day", F.expr("date_add(day, offset)")).join(daily, ["business_id", "visit_day"])
               .groupBy("grade").agg(F.sum(F.when(F.col("offset") < 0, F.col("visits"))).alias("visits_before"),
                                     F.sum(F.when(F.col("offset") > 0, F.col("visits"))).alias("visits_after")))
    return (judged.groupBy("grade").agg(F.count("*").alias("inspections")).join(counted, "grade", "left")
            .fillna(0, ["visits_before", "visits_after"]))
