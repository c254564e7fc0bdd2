"""Data quality checks for events and their rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.clock import DAY
from lanewise.operators import quality, rollups, series
from lanewise.operators.filters import filter_lookback
from lanewise.plans.inputs import NOW, events, read_repartitioned_events
from lanewise.sources.datasets import read_table

CANDIDATE_DIMENSIONS = ("ns", "event_type", "op", "severity", "status", "event_id")


def check_non_empty(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check that every registered lane has fact rows for today and for the last hour."""
    counts = rollups.events_minute(
        filter_lookback(events(spark, data_dir), "ts_ingest", DAY, now)
    )
    return quality.check_non_empty(
        counts, read_table(spark, data_dir, "lane_registry"), now
    )


def check_dim_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each lane's count rollup has no empty strings in its dimension columns."""
    return quality.check_blank_dimensions(
        rollups.events_minute(events(spark, data_dir))
    )


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which event columns have low enough cardinality to serve as fact dimensions."""
    limits = dict.fromkeys(CANDIDATE_DIMENSIONS, quality.MAX_CARDINALITY)
    return quality.check_cardinality(events(spark, data_dir), limits)


def check_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that uncapped p95 latency is under 30 seconds for every minute, lane and namespace."""
    return quality.check_latency(
        rollups.latency_minute(events(spark, data_dir), cap_ms=None)
    )


def check_drift(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Check each namespace for volume drift between the last seven days and the previous seven."""
    recent_events = filter_lookback(
        events(spark, data_dir), "ts_ingest", 2 * quality.WEEK, now
    )
    return quality.check_drift(rollups.events_minute(recent_events), now)


def check_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that events were ingested within five minutes, per lane and day."""
    return quality.check_lateness(events(spark, data_dir))


def check_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that duplicates make up at most 5% of events per lane and day."""
    return quality.check_duplicates(read_repartitioned_events(spark, data_dir))


def lane_silences(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Find ingest gaps of 30 minutes or more in each lane."""
    return series.find_ingest_gaps(rollups.events_minute(events(spark, data_dir)), now)
