"""Time-bucketed fact tables built from parsed events.

Facts are bucketed by ingest time, so a late event counts in the minute it arrived and finalized minutes never change.
Rows are not deduplicated, because an event ID identifies an entity rather than a single event.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, MINUTE, floor_to_bucket, ingest_lag
from lanewise.operators.dimensions import is_type
from lanewise.operators.merging import merge_additive
from lanewise.operators.percentiles import histogram, percentiles
from lanewise.operators.skew import split_hot_keys

COUNT_KEYS = ("t_min", "ns", "event_type", "op", "lane")
LATENCY_KEYS = ("t_min", "ns", "lane")

# The upper bound that lags are clamped to, the statuses of a failed order, and the severities counted as errors.
LAG_CAP_MS = 30_000
FAILURE_STATUSES = ("failed", "payment_failed")
ERROR_SEVERITIES = ("error", "warn")


def lane() -> Column:
    """Return the `source` column aliased as `lane`, its name in the fact tables."""
    return F.col("source").alias("lane")


def arrival_minute() -> Column:
    """Return the ingest time truncated to the minute, as `t_min`."""
    return floor_to_bucket("ts_ingest", MINUTE).alias("t_min")


def arrival_hour() -> Column:
    """Return the ingest time truncated to the hour, as `t_hour`."""
    return floor_to_bucket("ts_ingest", HOUR).alias("t_hour")


def is_failure() -> Column:
    """Return a predicate matching failed order or payment events."""
    return F.col("status").isin(*FAILURE_STATUSES)


def events_minute(parsed: DataFrame) -> DataFrame:
    """Build the count rollup: event count (`c`) per minute, namespace, event type, operation and lane."""
    return _count_per_lane(parsed, arrival_minute(), "ns", "event_type", "op")


def order_failures_minute(parsed: DataFrame) -> DataFrame:
    """Count failure events per minute, namespace and lane."""
    return _count_per_lane(parsed.where(is_failure()), arrival_minute(), "ns")


def ticket_starts_hour(parsed: DataFrame) -> DataFrame:
    """Count ticket transitions to In Progress per hour, namespace and lane, regardless of the previous status."""
    starts = parsed.where(
        is_type("ticket_transition") & (F.lower("status") == "in progress")
    )
    return _count_per_lane(starts, arrival_hour(), "ns")


def errors_minute(parsed: DataFrame) -> DataFrame:
    """Compute the event count, error count (including warnings) and error rate per minute and namespace."""
    counts = parsed.groupBy(arrival_minute(), "ns").agg(
        F.count("*").alias("events"),
        F.count_if(F.lower("severity").isin(*ERROR_SEVERITIES)).alias("errors"),
    )
    return counts.withColumn("error_rate", F.col("errors") / F.col("events"))


def writes_minute(parsed: DataFrame) -> DataFrame:
    """Count creates, updates and deletes per minute and namespace."""
    op_columns = {"c": "creates", "u": "updates", "d": "deletes"}
    return (
        parsed.where(F.col("op").isin(*op_columns))
        .groupBy(arrival_minute(), "ns")
        .agg(
            *(
                F.count_if(F.col("op") == op).alias(name)
                for op, name in op_columns.items()
            )
        )
    )


def roll_up(
    fact: DataFrame,
    time_column: str,
    grain: timedelta,
    output_column: str,
    measures: Sequence[str] = ("c",),
) -> DataFrame:
    """Sum the `measures` of an additive fact table to a coarser `grain`, with the time bucket in `output_column`."""
    bucketed = fact.withColumn(
        time_column, floor_to_bucket(time_column, grain)
    ).withColumnRenamed(time_column, output_column)
    return merge_additive(
        bucketed, [column for column in bucketed.columns if column not in measures]
    )


def lags(parsed: DataFrame, cap_ms: int | None = LAG_CAP_MS) -> DataFrame:
    """Keep events with a non-negative ingest lag and add `lane` and `lag_ms`, capped unless `cap_ms` is None."""
    lag = ingest_lag()
    capped_lag = lag if cap_ms is None else F.least(lag, F.lit(cap_ms))
    return parsed.where(lag >= 0).select("*", lane(), capped_lag.alias("lag_ms"))


def lag_histogram(parsed: DataFrame, cap_ms: int | None = LAG_CAP_MS) -> DataFrame:
    """Build a mergeable latency histogram: the count (`n`) of each lag value per minute, namespace and lane."""
    return histogram(
        lags(parsed, cap_ms).select("*", arrival_minute()), LATENCY_KEYS, "lag_ms"
    )


def pack_histograms(counts: DataFrame) -> DataFrame:
    """Collect a capped lag histogram into one `lags` array per minute, namespace and lane. The cap bounds its size."""
    return counts.groupBy(*LATENCY_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("lag_ms", "n"))).alias("lags")
    )


def unpack_histograms(packed: DataFrame) -> DataFrame:
    """Explode the output of `pack_histograms` back into one row per lag value."""
    return packed.select(*LATENCY_KEYS, F.inline("lags"))


def merge_histograms(packed: DataFrame) -> DataFrame:
    """Merge packed histograms by summing their counts per minute, namespace and lane."""
    return pack_histograms(
        merge_additive(unpack_histograms(packed), [*LATENCY_KEYS, "lag_ms"])
    )


def lag_percentiles(
    counts: DataFrame,
    keys: Sequence[str] = LATENCY_KEYS,
    percents: Sequence[int] = (50, 95),
    narrow: bool = True,
) -> DataFrame:
    """Compute the sample count `n` and each percentile (`p<percent>_ms`) per key of a lag histogram."""
    return percentiles(
        counts,
        keys,
        "lag_ms",
        {f"p{percent}_ms": percent for percent in percents},
        narrow,
    )


def latency_minute(parsed: DataFrame, cap_ms: int | None = LAG_CAP_MS) -> DataFrame:
    """Build the latency rollup: sample count `n` and p50 and p95 lag per minute, namespace and lane.

    A cap bounds the size of every histogram. Without one, hot keys too large for one task are processed separately.
    """
    if cap_ms is not None:
        return lag_percentiles(lag_histogram(parsed, cap_ms))
    regular_rows, hot_key_rows = split_hot_keys(
        parsed, [arrival_minute(), "ns", "source"]
    )
    return lag_percentiles(lag_histogram(regular_rows, None)).union(
        lag_percentiles(lag_histogram(hot_key_rows, None), narrow=False)
    )


def latency_hour(packed: DataFrame) -> DataFrame:
    """Compute exact hourly p50, p95 and p99 by merging `packed` minute histograms rather than averaging percentiles."""
    hourly = roll_up(unpack_histograms(packed), "t_min", HOUR, "t_hour", measures=["n"])
    return lag_percentiles(hourly, ["t_hour", "ns", "lane"], (50, 95, 99))


def _count_per_lane(parsed: DataFrame, *keys: Column | str) -> DataFrame:
    counts = parsed.groupBy(*keys, lane()).agg(F.count("*").alias("c"))
    return counts.select(*counts.columns[: len(keys)], "c", "lane")
