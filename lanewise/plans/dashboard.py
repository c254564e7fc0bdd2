"""Plans for the overview dashboard's individual panels and its full refresh.

A standalone panel aggregates only events ingested within its time range, so the scan skips older data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.clock import DAY, HOUR
from lanewise.operators import panels, rollups
from lanewise.operators.filters import filter_lookback
from lanewise.operators.panels import DEFAULT_RANGE
from lanewise.plans.inputs import NOW, events
from lanewise.warehouse import Warehouse, dashboard, layers


def events_by_lane(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count events per minute and lane over the last six hours."""
    return _events_by(spark, data_dir, "lane", now)


def events_by_type(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count events per minute and event type over the last six hours."""
    return _events_by(spark, data_dir, "event_type", now)


def events_by_namespace(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count events per minute and namespace over the last six hours."""
    return _events_by(spark, data_dir, "ns", now)


def events_last_hour(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count events ingested in the last hour."""
    return panels.events_last_hour(
        rollups.events_minute(_read_recent_events(spark, data_dir, HOUR, now)), now
    )


def top_namespaces(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the top ten namespaces by event count over the last 24 hours."""
    return panels.top_namespaces(
        rollups.events_minute(_read_recent_events(spark, data_dir, DAY, now)), now
    )


def distinct_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lanes that have data."""
    return panels.distinct_lanes(rollups.events_minute(events(spark, data_dir)))


def latency_trend(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return p95 ingest latency by namespace over the last six hours."""
    latency = rollups.latency_minute(
        _read_recent_events(spark, data_dir, DEFAULT_RANGE, now)
    )
    return panels.latency_trend(latency, now - DEFAULT_RANGE, now)


def latency_series(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return p50 and p95 ingest latency as two time series over the last six hours."""
    latency = rollups.latency_minute(
        _read_recent_events(spark, data_dir, DEFAULT_RANGE, now)
    )
    return panels.latency_series(latency, now - DEFAULT_RANGE, now)


def op_mix(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Count events per namespace and operation over the last six hours."""
    return panels.op_mix(events(spark, data_dir), now - DEFAULT_RANGE, now)


def avg_lag(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the mean lag from event time to ingest time per minute over the last six hours."""
    return panels.avg_lag(events(spark, data_dir), now - DEFAULT_RANGE, now)


def recent_events(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the latest 200 events from the last hour."""
    return panels.recent_events(events(spark, data_dir), now)


def recent_alerts(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the latest 500 warnings and errors from the last six hours."""
    return panels.recent_alerts(events(spark, data_dir), now - DEFAULT_RANGE, now)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Write the count and latency rollups and all panels, and return each panel's row count and total."""
    warehouse = Warehouse.scratch(spark)
    parsed = events(spark, data_dir)
    counts = rollups.events_minute(parsed)
    latency = rollups.latency_minute(parsed)
    warehouse.replace_all({layers.COUNTS: counts, layers.LATENCY: latency})
    return dashboard.summarize_panels(
        dashboard.refresh(warehouse, parsed, now, lookback)
    )


def _read_recent_events(
    spark: SparkSession, data_dir: str, lookback: timedelta, now: datetime
) -> DataFrame:
    return filter_lookback(events(spark, data_dir), "ts_ingest", lookback, now)


def _events_by(
    spark: SparkSession, data_dir: str, dimension: str, now: datetime
) -> DataFrame:
    counts = rollups.events_minute(
        _read_recent_events(spark, data_dir, DEFAULT_RANGE, now)
    )
    return panels.events_by(counts, dimension, now - DEFAULT_RANGE, now)
