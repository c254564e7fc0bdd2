"""Time series of event counts: alignment, lag/lead analysis and anomaly detection.

Events are aggregated into time buckets first, so later steps scale with the length of the time range rather than
the number of events.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    HOUR,
    MINUTE,
    bucket_number,
    datetime_to_bucket,
    bucket_start,
    floor_to_bucket,
)
from lanewise.operators.dimensions import (
    is_error_log,
    is_type,
    with_required_payload_fields,
)
from lanewise.operators.filters import filter_half_open_range
from lanewise.operators.merging import merge_additive
from lanewise.operators.skew import hash_repartition
from lanewise.operators.tickets import has_status


def align(
    parsed: DataFrame,
    series: Mapping[str, Column],
    start: datetime,
    end: datetime,
    grain: timedelta = MINUTE,
) -> DataFrame:
    """Count the events matching each `series` condition per `bucket` in [`start`, `end`), zero-filling gaps."""
    buckets = bucket_range(start, end, grain)
    events = filter_half_open_range(parsed, "ts_event", start, end).where(
        reduce(or_, series.values())
    )
    indicators = events.select(
        bucket_number("ts_event", grain).alias("bucket"),
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in series.items()
        ),
    )
    time_spine = parsed.sparkSession.range(buckets.start, buckets.stop).toDF("bucket")
    zero_counts = time_spine.withColumns({name: F.lit(0) for name in series})
    counts = merge_additive(indicators.unionByName(zero_counts), ["bucket"])
    return counts.withColumn("bucket", bucket_start(F.col("bucket"), grain))


def bucket_range(start: datetime, end: datetime, grain: timedelta) -> range:
    """Return the numbers of the buckets that overlap the half-open interval [`start`, `end`)."""
    return range(
        datetime_to_bucket(start, grain),
        datetime_to_bucket(end - timedelta.resolution, grain) + 1,
    )


def sum_between(
    column: str, keys: Sequence[str], time_col: str, start: timedelta, end: timedelta
) -> Column:
    """Sum `column` per key over a range window from offset `start` through `end`; negative offsets look back.

    Offsets are time-based, so a series may have gaps. Expects one row per key and bucket.
    """
    window = Window.partitionBy(*keys).orderBy(F.unix_seconds(time_col))
    total = F.sum(column).over(
        window.rangeBetween(int(start.total_seconds()), int(end.total_seconds()))
    )
    return F.coalesce(total, F.lit(0))


def service_activity(parsed: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count error logs, deploys and opened tickets per service and event-time minute."""
    events = with_required_payload_fields(
        parsed.where(is_error_log() | is_type("deploy")), "service"
    )
    opened_tickets = tickets.where(has_status("open") & (F.col("service") != ""))
    activity = events.select("service", "ts_event", "event_type").unionByName(
        opened_tickets.select(
            "service", "ts_event", F.lit("ticket").alias("event_type")
        )
    )
    return activity.groupBy(
        "service", floor_to_bucket("ts_event", MINUTE).alias("t_min")
    ).agg(
        F.count_if(is_type("log")).alias("errors"),
        F.count_if(is_type("deploy")).alias("deploys"),
        F.count_if(is_type("ticket")).alias("tickets"),
    )


def lag_lead_features(
    minute_counts: DataFrame, keys: Sequence[str], offsets: Sequence[tuple[str, int]]
) -> DataFrame:
    """Add a lag (negative offset) or lead (positive offset) feature for each (column, minutes) pair in `offsets`."""
    features = {
        f"{column}_{'before' if offset < 0 else 'after'}_{abs(offset)}m": sum_between(
            column, keys, "t_min", offset * MINUTE, offset * MINUTE
        )
        for column, offset in offsets
    }
    return minute_counts.withColumns(features)


def lag_correlation(
    aligned: DataFrame, pairs: Sequence[tuple[str, str]], max_lag: int = 60
) -> DataFrame:
    """Compute the Pearson cross-correlation at each `lag_minutes` for each pair of per-minute series from `align`.
    The correlation is null if either series is constant. A peak at a positive lag means the first series leads.
    """
    # Both sides of the self-join reuse this shuffle, which also distributes the fan-out across all tasks.
    values = F.struct(*sorted({name for pair in pairs for name in pair})).alias(
        "values"
    )
    minute_counts = hash_repartition(
        aligned.select(bucket_number("bucket", MINUTE).alias("minute"), values),
        "minute",
    )
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag_minutes")
    left = minute_counts.toDF("minute", "first").select("*", lags)
    right = minute_counts.toDF("later", "second")
    joined = left.join(right, F.expr("minute + lag_minutes <=> later"), "left")

    def pearson_corr(first: str, second: str) -> Column:
        x = F.col("first")[first]
        y = F.col("second")[second]
        return F.try_divide(
            F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
        ).alias(f"{first}_{second}")

    by_lag = joined.groupBy("lag_minutes").agg(*(pearson_corr(*pair) for pair in pairs))
    return by_lag.unpivot("lag_minutes", None, "pair", "correlation").select(
        "pair", "lag_minutes", "correlation"
    )


def find_ingest_gaps(
    counts: DataFrame, now: datetime, min_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find gaps in the count rollup before `now` during which a previously active lane ingested no events.

    A gap spans whole `minutes` from `silent_from` up to `silent_until`, which is null if the gap is ongoing.
    """
    current_minute = datetime_to_bucket(now, MINUTE)
    minute = F.col("minute")
    active = (
        counts.select("lane", bucket_number("t_min", MINUTE).alias("minute"))
        .where(minute < current_minute)
        .distinct()
    )
    gaps = active.withColumn(
        "resumed", F.lead(minute).over(Window.partitionBy("lane").orderBy(minute))
    ).select(
        "lane",
        bucket_start(minute + 1, MINUTE).alias("silent_from"),
        bucket_start(F.col("resumed"), MINUTE).alias("silent_until"),
        (F.coalesce("resumed", F.lit(current_minute)) - minute - 1).alias("minutes"),
    )
    return gaps.where(F.col("minutes") >= min_gap / MINUTE)


def rate_anomalies(
    parsed: DataFrame, history: int = 24, threshold: float = 3.0
) -> DataFrame:
    """Compare each namespace's hourly ingest count with its previous `history` hours, counting empty hours as 0.

    An hour is anomalous if its absolute z-score is at least `threshold`, or if it differs from a constant baseline.
    """
    hour = F.col("hour")
    counts = parsed.groupBy("ns", bucket_number("ts_ingest", HOUR).alias("hour")).agg(
        F.count("*").alias("c")
    )
    # Referencing `c` keeps this aggregation identical to `counts`, so Spark reuses it and scans the events once.
    hour_bounds = counts.where("c > 0").agg(F.array(F.min(hour), F.max(hour))).scalar()
    ns_window = Window.partitionBy("ns").orderBy("hour")

    # Fill gaps: each row covers the empty hours after it, and a namespace's first row also covers those before it.
    ranges = counts.withColumn("span", hour_bounds).withColumns(
        {
            "first": F.when(
                F.lag(hour).over(ns_window).isNull(), F.col("span")[0]
            ).otherwise(hour),
            "last": F.coalesce(F.lead(hour).over(ns_window) - 1, F.col("span")[1]),
        }
    )
    filled = ranges.select(
        "ns",
        "c",
        hour.alias("counted"),
        F.explode(F.sequence("first", "last")).alias("hour"),
    )
    filled = filled.withColumn(
        "c", F.when(hour == F.col("counted"), F.col("c")).otherwise(0)
    )

    lookback = ns_window.rowsBetween(-history, -1)
    rolling_stats = filled.withColumns(
        {
            "known": F.count("c").over(lookback),
            "mean": F.avg("c").over(lookback),
            "stddev": F.stddev("c").over(lookback),
        }
    )
    z_score = F.try_divide(F.col("c") - F.col("mean"), "stddev")
    return rolling_stats.where(F.col("known") == history).select(
        "ns",
        bucket_start(hour, HOUR).alias("t_hour"),
        "c",
        F.col("mean").alias(f"mean_{history}h"),
        F.col("stddev").alias(f"stddev_{history}h"),
        z_score.alias("z"),
        F.coalesce(
            F.round(F.abs(z_score), 6) >= threshold, F.col("c") != F.col("mean")
        ).alias("anomalous"),
    )
