"""Input readers, default reference time and default lanes shared by the plans."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.lanes import Lane, lanes_from_registry
from lanewise.operators.skew import ensure_parallelism
from lanewise.sources.datasets import read_table

# Use a fixed reference time so that plan results are reproducible.
NOW = datetime(2025, 3, 21, 18, tzinfo=timezone.utc)
# Range of whole days used to align time series; the end is exclusive.
PERIOD = (
    datetime(2025, 3, 1, tzinfo=timezone.utc),
    datetime(2025, 3, 22, tzinfo=timezone.utc),
)

ORDER_LANE = "mongodb_cdc"
CAPTURED_COLLECTIONS = ("demo.orders",)


def events(spark: SparkSession, data_dir: str, lane: str | None = None) -> DataFrame:
    """Read parsed events, optionally filtered to one lane."""
    parsed = read_table(spark, data_dir, "parsed_events")
    return parsed if lane is None else parsed.where(F.col("source") == lane)


def read_repartitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parsed events, partitioned to use every core, for plans that decode or encode most rows."""
    return ensure_parallelism(events(spark, data_dir))


def registered_lanes(spark: SparkSession, data_dir: str, **overrides) -> list[Lane]:
    """Load lanes from the registry and apply `overrides` to each lane's settings."""
    return [
        replace(lane, **overrides)
        for lane in lanes_from_registry(read_table(spark, data_dir, "lane_registry"))
    ]
