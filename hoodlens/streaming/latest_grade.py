"""Streaming upsert of each permit's latest inspection result.

Snapshot days may arrive late and out of order.  The state is a streaming
aggregate per permit: the maximum of ``(ds, grade, demerits, inspection date)``
ordered by day first, so a day older than the kept one never replaces it.  The
aggregate lives in the checkpointed state store; every micro-batch rewrites the
result table from the complete state, so a replayed batch writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodlens.sinks import ParquetTables

LATEST_COLUMNS = ["ds", "current_grade", "current_demerits", "date_current"]


def latest_grade_state(inspection_stream: DataFrame) -> DataFrame:
    """Per permit, the row of the greatest day seen so far (works on a stream or a table)."""
    latest = F.max(F.struct(*LATEST_COLUMNS)).alias("latest")
    return (inspection_stream.groupBy("permit_number").agg(latest)
            .select("permit_number", *[F.col("latest")[c].alias(c) for c in LATEST_COLUMNS]))


def start_latest_grade(inspection_stream: DataFrame, store: ParquetTables, table: str, checkpoint: str):
    """Writer of the latest-grade table; run it with ``run_available`` or ``start``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(table, batch)

    return (latest_grade_state(inspection_stream).writeStream.outputMode("complete")
            .foreachBatch(write))
