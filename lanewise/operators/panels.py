"""Queries for the overview dashboard panels.

Panels that take `counts` or `latency` read only the minute rollups. Queries for the latest rows use a per-task top-k
instead of a full sort, and break ties on the remaining columns so results are deterministic across refreshes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, HOUR, MINUTE, floor_to_bucket, ingest_lag
from lanewise.functions.text import fill_null_strings, null_to_empty
from lanewise.operators.filters import filter_lookback, filter_time_range
from lanewise.operators.rollups import ERROR_SEVERITIES

DEFAULT_RANGE = timedelta(hours=6)
PEEK_RANGE = timedelta(minutes=10)
MESSAGE_PREVIEW_LENGTH = 200


def events_by(
    counts: DataFrame, dimension: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a time series of event counts per minute for each value of `dimension`."""
    return (
        filter_time_range(counts, "t_min", start, end)
        .groupBy(F.col("t_min").alias("time"), dimension)
        .agg(F.sum("c").alias("c"))
        .orderBy("time", dimension)
    )


def events_last_hour(counts: DataFrame, now: datetime) -> DataFrame:
    """Return a single row with the number of events ingested in the last hour."""
    return filter_lookback(counts, "t_min", HOUR, now).agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("events_last_hour")
    )


def top_namespaces(counts: DataFrame, now: datetime, limit: int = 10) -> DataFrame:
    """Return the top namespaces by event count over the last 24 hours."""
    totals = (
        filter_lookback(counts, "t_min", DAY, now)
        .groupBy("ns")
        .agg(F.sum("c").alias("events_24h"))
    )
    return totals.orderBy(F.desc("events_24h"), "ns").limit(limit)


def distinct_lanes(counts: DataFrame) -> DataFrame:
    """Return the lanes that have data, to populate a lane selector."""
    return counts.select("lane").distinct().orderBy("lane")


def latency_trend(latency: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return p95 latency over time by namespace. Percentiles are not additive, so each lane keeps its own data point."""
    points = filter_time_range(latency, "t_min", start, end)
    return points.select(
        F.col("t_min").alias("time"), "ns", F.col("p95_ms").alias("value")
    ).orderBy("time", "ns")


def latency_series(latency: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Unpivot p50 and p95 latency into two time series."""
    points = filter_time_range(latency, "t_min", start, end).selectExpr(
        "t_min AS time", "p50_ms AS p50", "p95_ms AS p95"
    )
    return points.unpivot("time", ["p50", "p95"], "series", "value").orderBy(
        "time", "series"
    )


def op_mix(parsed: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count events per namespace and operation, sorted by descending count."""
    counts = (
        filter_time_range(parsed, "ts_ingest", start, end)
        .groupBy("ns", "op")
        .agg(F.count("*").alias("c"))
    )
    return counts.orderBy(F.desc("c"), "ns", "op")


def avg_lag(parsed: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the mean lag per ingest minute, uncapped and including negative lags."""
    return (
        filter_time_range(parsed, "ts_ingest", start, end)
        .groupBy(floor_to_bucket("ts_ingest", MINUTE).alias("time"))
        .agg(F.avg(ingest_lag()).alias("avg_ms"))
        .orderBy("time")
    )


def recent_events(parsed: DataFrame, now: datetime, limit: int = 200) -> DataFrame:
    """Return the latest events from the last hour, with messages truncated for preview."""
    events = filter_lookback(parsed, "ts_ingest", HOUR, now).select(
        F.col("ts_ingest").alias("time"),
        "ns",
        "event_type",
        "op",
        *fill_null_strings("severity", "status"),
        F.substring(null_to_empty("message"), 1, MESSAGE_PREVIEW_LENGTH).alias(
            "message"
        ),
    )
    return _get_latest_rows(events, limit)


def recent_alerts(
    parsed: DataFrame, start: datetime, end: datetime, limit: int = 500
) -> DataFrame:
    """Return the latest warnings and errors across all event types."""
    alerts = filter_time_range(parsed, "ts_ingest", start, end).where(
        F.lower("severity").isin(*ERROR_SEVERITIES)
    )
    return _get_latest_rows(
        alerts.select(
            "ts_ingest",
            "source",
            "ns",
            "severity",
            *fill_null_strings("status", "message"),
        ),
        limit,
    )


def peek_recent(parsed: DataFrame, now: datetime, limit: int = 10) -> DataFrame:
    """Return the latest events ingested in the last ten minutes, as a spot check after a load."""
    events = filter_lookback(parsed, "ts_ingest", PEEK_RANGE, now).select(
        "ts_ingest",
        "ts_event",
        "event_type",
        "ns",
        "event_id",
        *fill_null_strings("severity"),
        "op",
    )
    return _get_latest_rows(events, limit).drop("ts_ingest")


def _get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    time_column, *tiebreakers = df.columns
    return df.orderBy(F.desc(time_column), *tiebreakers).limit(limit)
