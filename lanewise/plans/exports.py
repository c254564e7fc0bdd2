"""CSV snapshot exports. Each plan returns the rows read back from its output files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import panels, rollups
from lanewise.plans.inputs import NOW, ORDER_LANE, events
from lanewise.warehouse import Warehouse, layers, snapshots


def export_parsed_csv(
    spark: SparkSession, data_dir: str, name: str = "parsed"
) -> DataFrame:
    """Export all parsed events, ordered by event time and ID."""
    return snapshots.export_snapshot(
        Warehouse.scratch(spark), name, snapshots.parsed_rows(events(spark, data_dir))
    )


def export_fact_csv(
    spark: SparkSession, data_dir: str, name: str = "counts"
) -> DataFrame:
    """Materialize the count rollup and export its minutes and counts in chronological order."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layers.COUNTS).replace(
        rollups.events_minute(events(spark, data_dir))
    )
    return snapshots.export_snapshot(warehouse, name, snapshots.fact_rows(warehouse))


def peek_recent(
    spark: SparkSession, data_dir: str, lane: str = ORDER_LANE, now: datetime = NOW
) -> DataFrame:
    """Export a lane's ten most recently ingested events as a sanity check after a load."""
    return snapshots.export_snapshot(
        Warehouse.scratch(spark),
        "peek",
        panels.peek_recent(events(spark, data_dir, lane), now),
    )
