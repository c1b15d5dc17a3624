"""Mean hours between check-ins per neighbourhood, maintained as chunks stream in.

The per-business state is the count of valid times, the least and the greatest
time (and whether any row had a date): exactly what the mean needs, because gaps
telescope.  It is a streaming aggregate keyed by business in the checkpointed
state store, so late chunks simply update their business and a restart never
counts a chunk twice.  After each micro-batch the neighbourhood means are
recomputed from the complete state joined to the static listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodlens.functions.times import visit_summary_columns
from hoodlens.operators.checkins import avg_checkin_from_summary
from hoodlens.sinks import ParquetTables


def business_state(checkin_stream: DataFrame) -> DataFrame:
    """Per business: rows with a date, valid times, first and last time."""
    per_row = checkin_stream.select("business_id", F.col("date").isNotNull().alias("dated"),
                                    *visit_summary_columns("date"))
    return per_row.groupBy("business_id").agg(
        F.count_if("dated").alias("dated_rows"), F.sum("times").alias("times"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def start_checkin_hours(checkin_stream: DataFrame, business: DataFrame, store: ParquetTables,
                        table: str):
    """Writer that republishes the neighbourhood means after every micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(table, avg_checkin_from_summary(business, batch, 3600, False))

    return business_state(checkin_stream).writeStream.outputMode("complete").foreachBatch(write)
