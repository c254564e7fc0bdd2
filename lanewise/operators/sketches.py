"""Compact, mergeable sketches for approximate queries over long time ranges without rescanning events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, floor_to_bucket, utc_date
from lanewise.operators.rollups import arrival_hour, lags

# A KLL sketch of this size has a rank error of at most about 0.3%, at 99% confidence.
QUANTILE_SKETCH_SIZE = 1024
# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def latency_sketches(parsed: DataFrame) -> DataFrame:
    """Build a quantile sketch of uncapped lags per arrival hour and lane, with the sample count `n`."""
    return (
        lags(parsed, cap_ms=None)
        .groupBy(arrival_hour(), "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("lag_ms", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def daily_latency(
    sketches: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate lag percentiles per lane and day by merging the hourly sketches."""
    daily_sketches = sketches.groupBy("lane", utc_date("t_hour").alias("day")).agg(
        F.sum("n").alias("n"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}_ms")
        for p in percentiles
    ]
    return daily_sketches.select("lane", "day", "n", *estimates)


def entity_sketches(parsed: DataFrame) -> DataFrame:
    """Build a distinct-count sketch of entity ids per arrival day and namespace, with the exact event count."""
    return (
        parsed.where(F.col("event_id") != "")
        .groupBy(floor_to_bucket("ts_ingest", DAY).alias("t_day"), "ns")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("event_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def entity_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct entity counts per namespace, for each day with events."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_same_day = F.col("age") == 0
    rolling_counts = exploded.groupBy(
        "ns", F.date_add(utc_date("t_day"), "age").alias("day")
    ).agg(
        F.max(F.when(is_same_day, F.col("events"))).alias("events"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "entities_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entities_7d"),
    )
    return rolling_counts.where(F.col("events").isNotNull())
