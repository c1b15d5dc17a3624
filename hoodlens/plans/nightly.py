"""The nightly publish: four outputs computed for one snapshot day and written out.

All four results are computed and checkpointed to shared storage before the
first table is replaced, so a failed computation leaves every published table
as it was.  Overwriting is per table; a failure during the writes themselves can
still leave a mix of old and new tables, as with any non-transactional sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoodlens.operators.categories import business_agg
from hoodlens.operators.checkins import avg_checkin
from hoodlens.operators.inspections import Day, health_grade, resolve_day
from hoodlens.operators.matching import grade_review
from hoodlens.sinks import TableStore, materialize

PUBLISHED_TABLES = ["business_agg", "avg_checkin", "health_grade", "grade_review"]


def nightly_outputs(business: DataFrame, checkin: DataFrame, inspection: DataFrame,
                    ds: Day = None) -> dict[str, DataFrame]:
    """The four published outputs for snapshot day ``ds`` (default: latest)."""
    day = resolve_day(inspection, ds)
    return {
        "business_agg": business_agg(business),
        "avg_checkin": avg_checkin(business, checkin),
        "health_grade": health_grade(inspection, day),
        "grade_review": grade_review(business, inspection, day),
    }


def publish(spark: SparkSession, outputs: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Materialise every output, then overwrite each table; returns rows written per table."""
    ready = {name: materialize(df) for name, df in outputs.items()}
    counts = [(name, df.count()) for name, df in ready.items()]
    for name, df in ready.items():
        store.overwrite(name, df)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def publish_all(spark: SparkSession, business: DataFrame, checkin: DataFrame,
                inspection: DataFrame, store: TableStore, ds: Day = None) -> DataFrame:
    """Compute the four outputs for ``ds`` and overwrite the four published tables."""
    return publish(spark, nightly_outputs(business, checkin, inspection, ds), store)
