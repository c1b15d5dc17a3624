"""Operators over daily inspection snapshots.

The inspection table holds one row per permit per snapshot day ``ds``; lines
repeated within a day are identical copies.  Snapshot history is handled with
per-permit windows, whose partitions are bounded by the number of days a permit
appears in, not by data volume.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodlens import schemas
from hoodlens.functions.numbers import parse_decimal_12_8, parse_int
from hoodlens.functions.text import trim_spaces
from hoodlens.functions.times import parse_local_time

COLUMNS = schemas.INSPECTION_COLUMNS

# A snapshot day: a date, an ISO date string, or None for the latest day.
Day = _dt.date | str | None


def latest_day(inspection: DataFrame) -> _dt.date | None:
    """The greatest snapshot day (one scalar; answered from the ``ds`` column only)."""
    return inspection.agg(F.max("ds")).first()[0]


def resolve_day(inspection: DataFrame, ds: Day) -> _dt.date:
    """``ds`` as a date, defaulting to the latest snapshot day.

    Resolving the day up front turns the snapshot filter into a literal, which
    prunes partitions of a day-partitioned table at planning time.
    """
    if ds is None:
        return latest_day(inspection)
    if isinstance(ds, str):
        return _dt.date.fromisoformat(ds)
    return ds


def snapshot(inspection: DataFrame, ds: Day = None) -> DataFrame:
    """All rows of one snapshot day."""
    return inspection.where(F.col("ds") == F.lit(resolve_day(inspection, ds)))


def health_grade(inspection: DataFrame, ds: Day = None) -> DataFrame:
    """One day's snapshot with the export's twenty columns, unchanged."""
    return snapshot(inspection, ds).select(*COLUMNS)


def normalized_grade(c: str = "current_grade") -> Column:
    """Grade trimmed of spaces and upper-cased; NULL stays NULL (never graded)."""
    return F.upper(trim_spaces(c))


def demerits(c: str = "current_demerits") -> Column:
    """Demerits as the integer the text spells, else NULL."""
    return parse_int(c)


def latest_permit_state(inspection: DataFrame) -> DataFrame:
    """Each permit's row from the latest day it appears in, with first and last day seen.

    ``max_by`` over a struct is a declarative aggregate, so it is partially
    aggregated on every task and never gathers one permit's history in memory.
    """
    latest = F.max_by(F.struct(*COLUMNS), "ds")
    agg = inspection.groupBy("permit_number").agg(
        latest.alias("row"), F.min("ds").alias("first_seen"), F.max("ds").alias("last_seen"))
    return agg.select(*[F.col("row")[c].alias(c) for c in COLUMNS], "first_seen", "last_seen")


def _permit_days(inspection: DataFrame, *cols: str) -> DataFrame:
    """One row per permit and day (repeated lines are copies)."""
    return inspection.select("permit_number", "ds", *cols).dropDuplicates(["permit_number", "ds"])


def grade_changes(inspection: DataFrame) -> DataFrame:
    """Every change of a permit's grade between consecutive days it appears in."""
    days = _permit_days(inspection, "current_grade", "current_demerits").select(
        "permit_number", "ds", normalized_grade().alias("grade"),
        demerits().alias("demerits"))
    w = Window.partitionBy("permit_number").orderBy("ds")
    prev = days.select(
        "permit_number", "ds",
        F.lag("ds").over(w).alias("previous_ds"),
        F.lag("grade").over(w).alias("old_grade"), F.col("grade").alias("new_grade"),
        F.lag("demerits").over(w).alias("old_demerits"), F.col("demerits").alias("new_demerits"))
    return prev.where(F.col("previous_ds").isNotNull()
                      & ~F.col("old_grade").eqNullSafe(F.col("new_grade")))


def _any_differs(cols: list[str], left: str, right: str) -> Column:
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a | b, diffs)


def snapshot_diff(inspection: DataFrame, ds_old: Day = None, ds_new: Day = None) -> DataFrame:
    """Permits added, removed or changed between two snapshot days.

    ``ds_new`` defaults to the latest day and ``ds_old`` to the day before ``ds_new``.  Both
    days are read in one filtered scan and
    compared with a full outer join on the permit number.
    """
    ds_new = resolve_day(inspection, ds_new)
    if ds_old is None:
        ds_old = inspection.where(F.col("ds") < F.lit(ds_new).cast("date")).agg(F.max("ds")).first()[0] or ds_new
    ds_old = resolve_day(inspection, ds_old)
    old = snapshot(inspection, ds_old).select(*COLUMNS).dropDuplicates(["permit_number"]).alias("o")
    new = snapshot(inspection, ds_new).select(*COLUMNS).dropDuplicates(["permit_number"]).alias("n")
    joined = old.join(new, F.col("o.permit_number") == F.col("n.permit_number"), "full_outer")
    change = (F.when(F.col("o.permit_number").isNull(), F.lit("added"))
              .when(F.col("n.permit_number").isNull(), F.lit("removed"))
              .when(_any_differs(COLUMNS, "o", "n"), F.lit("changed")))
    return (joined.select(F.coalesce("o.permit_number", "n.permit_number").alias("permit_number"),
                          change.alias("change"))
            .where(F.col("change").isNotNull()))


def permit_grade_history(inspection: DataFrame) -> DataFrame:
    """Validity intervals of each permit's unchanged inspection result (type-2 history).

    Snapshot days are numbered densely; a run continues while the permit appears
    on the next numbered day with the same grade, demerits and inspection date.
    A day's number is its place in the array of all snapshot days.
    """
    attrs = ["current_grade", "current_demerits", "date_current"]
    rows = _permit_days(inspection, *attrs)
    all_days = inspection.agg(F.array_sort(F.collect_set("ds"))).scalar()
    last_day = inspection.agg(F.max("ds")).scalar()
    indexed = rows.withColumn("day_no", F.array_position(all_days, F.col("ds")))
    w = Window.partitionBy("permit_number").orderBy("day_no")
    same = reduce(lambda a, b: a & b,
                  [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in attrs])
    starts = ~((F.lag("day_no").over(w) == F.col("day_no") - 1) & same)
    flagged = indexed.withColumn("new_run", F.coalesce(starts, F.lit(True)).cast("int"))
    runs = flagged.withColumn("run", F.sum("new_run").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hist = runs.groupBy("permit_number", "run").agg(
        F.min("ds").alias("valid_from"), F.max("ds").alias("valid_to"),
        *[F.first(c).alias(c) for c in attrs])
    return hist.select("permit_number", "valid_from", "valid_to", *attrs,
                       (F.col("valid_to") == last_day).alias("is_current"))


def zip5(c: str = "zip_code") -> Column:
    """First five characters of the trimmed ZIP; NULL when empty."""
    return F.nullif(F.substring(trim_spaces(c), 1, 5), F.lit(""))


def grade_distribution_by_zip(inspection: DataFrame, ds: Day = None) -> DataFrame:
    """Distinct permits per five-digit ZIP and grade in one snapshot."""
    day = snapshot(inspection, ds)
    return (day.select(zip5().alias("zip5"), normalized_grade().alias("grade"), "permit_number")
            .groupBy("zip5", "grade").agg(F.count_distinct("permit_number").alias("permits")))


def grade_counts_by_day(inspection: DataFrame) -> DataFrame:
    """Distinct permits per snapshot day and grade."""
    return (inspection.select("ds", normalized_grade().alias("grade"), "permit_number")
            .groupBy("ds", "grade").agg(F.count_distinct("permit_number").alias("permits")))


def conform_inspection(inspection: DataFrame) -> DataFrame:
    """Declared column types and defaults; text that is not a valid value becomes NULL."""
    out = []
    for c in inspection.columns:
        if c in schemas.INSPECTION_INT_COLUMNS:
            v = parse_int(c)
            if c == "city_id":
                v = F.coalesce(v, F.lit(0))
        elif c in schemas.INSPECTION_DECIMAL_COLUMNS:
            v = parse_decimal_12_8(c)
        elif c in schemas.INSPECTION_DATETIME_COLUMNS:
            v = parse_local_time(c)
        else:
            v = F.col(c)
        out.append(v.alias(c))
    return inspection.select(*out)


def constraint_breaks() -> list[tuple[str, str, Column]]:
    """The declared rules that concern one row: rule, column, and whether the row breaks it."""
    breaks = [("not_null", c, F.col(c).isNull()) for c in schemas.INSPECTION_NOT_NULL]
    breaks += [("max_length", c, F.length(c) > n) for c, n in schemas.INSPECTION_MAX_LENGTH]
    readers = [(schemas.INSPECTION_INT_COLUMNS, parse_int), (schemas.INSPECTION_DECIMAL_COLUMNS, parse_decimal_12_8),
               (schemas.INSPECTION_DATETIME_COLUMNS, parse_local_time)]
    return breaks + [("type", c, F.col(c).isNotNull() & read(c).isNull()) for columns, read in readers for c in columns]


def audit_inspection(inspection: DataFrame) -> DataFrame:
    """Violations of the declared constraints per snapshot day and rule.

    All column rules are counted in one pass with conditional counts; the key
    rule (rows beyond the first per permit and day) needs one more aggregate.
    Counters are unpivoted to one row per (day, rule, column).
    """
    checks = constraint_breaks()
    counters = inspection.groupBy("ds").agg(
        *[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
    keys = (inspection.groupBy("ds", "permit_number").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("ds").agg(F.sum(F.col("n") - 1).alias("v_key")))
    wide = counters.join(keys, "ds")
    cells = [F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"),
                      F.col(f"v{i}").cast("long").alias("violations"))
             for i, (rule, c, _) in enumerate(checks)]
    cells.append(F.struct(F.lit("primary_key").alias("rule"),
                          F.lit("permit_number").alias("column_name"),
                          F.col("v_key").cast("long").alias("violations")))
    return wide.select("ds", F.explode(F.array(*cells)).alias("cell")).select("ds", "cell.*")


def health_grade_conformed(inspection: DataFrame, ds: Day = None) -> DataFrame:
    """One day's snapshot with the declared column types and defaults, without ``ds``."""
    return conform_inspection(snapshot(inspection, ds)).drop("ds")


def load_inspections(inspection: DataFrame, ds: Day = None) -> tuple[DataFrame, DataFrame]:
    """One day's permits as (rows that keep the declared constraints, rows that break some).

    Accepted rows have the declared column types and defaults, without ``ds``.  Rejected
    rows keep their texts, with every rule they break and its column in ``broken``.  Lines
    repeated within the day count once, so ``permit_number`` is unique over both.
    """
    day = snapshot(inspection, ds).select(*COLUMNS).dropDuplicates(["permit_number"])
    broken = F.filter(F.array(*[F.when(F.coalesce(breaks, F.lit(False)), F.struct(
        F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))) for rule, c, breaks in constraint_breaks()]),
        lambda b: b.isNotNull())
    checked = day.withColumn("broken", broken)
    accepted = conform_inspection(checked.where(F.size("broken") == 0).drop("broken"))
    return accepted, checked.where(F.size("broken") > 0)
