"""Data quality checks. Each returns one row per checked group, with the observed metrics and a `passed` flag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    DAY,
    HOUR,
    as_utc,
    date_of,
    ingest_lag,
    timestamp_lit,
    utc_date,
)
from lanewise.operators.filters import filter_lookback, filter_half_open_range
from lanewise.operators.rollups import LAG_CAP_MS, lane
from lanewise.operators.views import EVENT_COLUMNS

REQUIRED_DIMENSIONS = ("ns", "event_type", "op")
MAX_CARDINALITY = 10_000
MAX_LAG = timedelta(minutes=5)
MAX_DRIFT = 0.25
MAX_DUPLICATE_RATIO = 0.05
INGEST_CHECK_RANGE = timedelta(minutes=10)
WEEK = timedelta(days=7)


def check_ingest_counts(
    parsed: DataFrame,
    counts: DataFrame,
    now: datetime,
    lookback: timedelta = INGEST_CHECK_RANGE,
) -> DataFrame:
    """Reconcile the count rollup with the parsed row count per lane over the `lookback` window.

    The rollup has minute granularity, so both sides are counted from a minute boundary.
    """
    window_start = timestamp_lit(
        (as_utc(now) - lookback).replace(second=0, microsecond=0)
    )
    parsed_counts = parsed.groupBy(lane()).agg(
        F.count_if(F.col("ts_ingest") >= window_start).alias("parsed_rows")
    )
    rollup_counts = (
        counts.where(F.col("t_min") >= window_start)
        .groupBy("lane")
        .agg(F.sum("c").alias("fact_events"))
    )
    joined = parsed_counts.join(rollup_counts, "lane", "full").fillna(0)
    return joined.withColumn("passed", F.col("parsed_rows") == F.col("fact_events"))


def check_non_empty(counts: DataFrame, lanes: DataFrame, now: datetime) -> DataFrame:
    """Check that each of `lanes` has count rollup rows for 'today' and 'last_hour'. Lanes with no data are included."""
    metrics = (
        filter_lookback(counts, "t_min", DAY, now)
        .groupBy("lane")
        .agg(
            F.count_if(utc_date("t_min") == F.lit(date_of(now))).alias("today"),
            F.count_if(F.col("t_min") >= timestamp_lit(as_utc(now) - HOUR)).alias(
                "last_hour"
            ),
        )
    )
    per_lane = lanes.select("lane").join(metrics, "lane", "left").fillna(0)
    periods = per_lane.unpivot("lane", ["today", "last_hour"], "period", "fact_rows")
    return periods.withColumn("passed", F.col("fact_rows") > 0)


def check_blank_dimensions(
    counts: DataFrame, dimensions: Sequence[str] = REQUIRED_DIMENSIONS
) -> DataFrame:
    """Check for empty strings per lane and required dimension, counting the affected rollup rows and events."""

    def count_blanks(dimension: str) -> Column:
        is_blank = F.col(dimension) == ""
        return F.struct(
            F.lit(dimension).alias("dimension"),
            F.count_if(is_blank).alias("blank_rows"),
            F.sum(F.when(is_blank, F.col("c")).otherwise(0)).alias("blank_events"),
        )

    metrics = counts.groupBy("lane").agg(
        F.array(*map(count_blanks, dimensions)).alias("dimensions")
    )
    return metrics.select("lane", F.inline("dimensions")).withColumn(
        "passed", F.col("blank_rows") == 0
    )


def check_cardinality(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Check that the exact distinct count of each column in `limits` is strictly below its limit."""
    agg_exprs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            F.count_distinct(dimension).alias("distinct_values"),
            F.lit(limit).cast("bigint").alias("max_values"),
        )
        for dimension, limit in limits.items()
    ]
    metrics = df.agg(F.array(*agg_exprs).alias("dimensions")).select(
        F.inline("dimensions")
    )
    return metrics.withColumn("passed", F.col("distinct_values") < F.col("max_values"))


def check_latency(latency: DataFrame, limit_ms: int = LAG_CAP_MS) -> DataFrame:
    """Check that every minute's p95 is below `limit_ms`, per lane and namespace. Requires an uncapped rollup."""
    metrics = latency.groupBy("lane", "ns").agg(
        F.count("*").alias("minutes"),
        F.count_if(F.col("p95_ms") >= limit_ms).alias("slow_minutes"),
        F.max("p95_ms").alias("worst_p95_ms"),
    )
    return metrics.withColumn("passed", F.col("slow_minutes") == 0)


def check_drift(
    counts: DataFrame, now: datetime, tolerance: float = MAX_DRIFT
) -> DataFrame:
    """Check that the last seven days' volume is within `tolerance` of the prior seven days, per lane and namespace."""
    now = as_utc(now)
    in_last_7d = F.col("t_min") >= timestamp_lit(now - WEEK)
    weekly_counts = (
        filter_half_open_range(counts, "t_min", now - 2 * WEEK, now)
        .groupBy("lane", "ns")
        .agg(
            F.sum(F.when(in_last_7d, F.col("c")).otherwise(0)).alias("last_7d"),
            F.sum(F.when(~in_last_7d, F.col("c")).otherwise(0)).alias("prior_7d"),
        )
    )
    drift = F.try_divide(F.col("last_7d") - F.col("prior_7d"), "prior_7d")
    return weekly_counts.withColumns(
        {"drift": drift, "passed": F.coalesce(F.abs(drift) <= tolerance, F.lit(False))}
    )


def check_lateness(parsed: DataFrame, max_lag: timedelta = MAX_LAG) -> DataFrame:
    """Check that no event's lag exceeds `max_lag`, per lane and ingest day. Also count events with negative lag."""
    lag = ingest_lag()
    metrics = parsed.groupBy(lane(), utc_date("ts_ingest").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(lag > max_lag // timedelta(milliseconds=1)).alias("late_events"),
        F.count_if(lag < 0).alias("early_events"),
        F.max(lag).alias("max_lag_ms"),
    )
    return metrics.withColumn("passed", F.col("late_events") == 0)


def check_duplicates(
    parsed: DataFrame, max_ratio: float = MAX_DUPLICATE_RATIO
) -> DataFrame:
    """Check that the duplicate ratio is at most `max_ratio`, per lane and event day.

    Duplicates match another row on everything except ingest time, and inflate the counts. Rows are compared by hash
    to avoid shuffling their text columns.
    """
    content_columns = [
        column for column in EVENT_COLUMNS if column not in ("ts_event", "ts_ingest")
    ]
    row_hash = F.unhex(
        F.sha2(F.to_json(F.struct(F.unix_micros("ts_event"), *content_columns)), 256)
    )
    metrics = (
        parsed.groupBy(lane(), utc_date("ts_event").alias("day"), row_hash)
        .agg(F.count("*").alias("copies"))
        .groupBy("lane", "day")
        .agg(
            F.sum("copies").alias("events"),
            F.sum(F.col("copies") - 1).alias("resent_events"),
        )
    )
    duplicate_ratio = F.col("resent_events") / F.col("events")
    return metrics.withColumns(
        {"resent_share": duplicate_ratio, "passed": duplicate_ratio <= max_ratio}
    )


def check_lane_days(
    counts: DataFrame, lanes: Sequence[str], max_namespaces: int = MAX_CARDINALITY
) -> DataFrame:
    """Check that each of `lanes` is ready to publish for each day in the count rollup.

    To pass, a lane's day must have rows, no blank namespace or event type, and fewer than `max_namespaces` namespaces.
    """
    is_blank = (F.col("ns") == "") | (F.col("event_type") == "")
    metrics = counts.groupBy("lane", utc_date("t_min").alias("day")).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_blank).alias("blank_rows"),
        F.count_distinct("ns").alias("namespaces"),
    )
    exploded_lanes = F.explode(F.lit(list(lanes)).cast("array<string>")).alias("lane")
    expected = metrics.select("day").distinct().select(exploded_lanes, "day")
    passed = (
        (F.col("fact_rows") > 0)
        & (F.col("blank_rows") == 0)
        & (F.col("namespaces") < max_namespaces)
    )
    return (
        expected.join(metrics, ["lane", "day"], "left")
        .fillna(0)
        .withColumn("passed", passed)
    )
