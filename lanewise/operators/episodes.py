"""Sessionize alerts from two monitors into episodes to compare which monitor detects a problem first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import to_micros, millis_between

# Grouping keys for each alert matching strategy.
MATCH_KEYS = {
    "service": ("service",),
    "host": ("service", "host"),
    "pod": ("service", "pod"),
}
MAX_GAP = timedelta(minutes=30)


def sessionize_alerts(
    events: DataFrame,
    monitor_a: str,
    monitor_b: str,
    strategies: Mapping[str, Sequence[str]] = MATCH_KEYS,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Return one row per strategy (`match_on`) and episode: raised alerts with equal keys and no gap over `max_gap`.

    Keys are trimmed and lowercased, and host domains are stripped. Alerts missing a required key are excluded, and
    unused keys are ''. `a_lead_ms` is how much earlier monitor A first fired than B, or null unless both fired.

    Alerts in the same `max_gap`-sized time bucket belong to the same episode, so they are pre-aggregated. The window
    then processes one row per key and bucket, regardless of alert volume.
    """
    keys = list(
        dict.fromkeys(key for match_keys in strategies.values() for key in match_keys)
    )
    group_cols = ["match_on", *keys]

    def build_match_key(name: str, match_keys: Sequence[str]) -> Column:
        values = [
            (_normalize_key(key) if key in match_keys else F.lit("")).alias(key)
            for key in keys
        ]
        has_all_keys = ~F.array_contains(F.array(*map(_normalize_key, match_keys)), "")
        return F.when(has_all_keys, F.struct(F.lit(name).alias("match_on"), *values))

    alerts = events.where(
        (F.col("op") == "c") & F.col("source").isin(monitor_a, monitor_b)
    ).select(
        "ts_event",
        "source",
        F.inline(
            F.array_compact(
                F.array(*(build_match_key(*item) for item in strategies.items()))
            )
        ),
    )
    ts_micros = F.unix_micros("ts_event")
    monitors = {"a": F.col("source") == monitor_a, "b": F.col("source") == monitor_b}
    buckets = alerts.groupBy(
        *group_cols, ts_micros - F.pmod(ts_micros, F.lit(max(to_micros(max_gap), 1)))
    ).agg(
        F.min("ts_event").alias("started_ts"),
        F.max("ts_event").alias("ended_ts"),
        *(
            F.count_if(condition).alias(f"alerts_{suffix}")
            for suffix, condition in monitors.items()
        ),
        *(
            F.min(F.when(condition, F.col("ts_event"))).alias(f"first_{suffix}")
            for suffix, condition in monitors.items()
        ),
    )
    window = Window.partitionBy(*group_cols).orderBy("started_ts")
    gap = F.unix_micros("started_ts") - F.unix_micros(F.lag("ended_ts").over(window))
    sessionized = buckets.withColumn("opens", gap > to_micros(max_gap))
    sessionized = sessionized.withColumn("episode", F.count_if("opens").over(window))
    return (
        sessionized.groupBy(*group_cols, "episode")
        .agg(
            F.min("started_ts").alias("started_ts"),
            F.max("ended_ts").alias("ended_ts"),
            *(
                F.sum(f"alerts_{suffix}").alias(f"alerts_{suffix}")
                for suffix in monitors
            ),
            millis_between(F.min("first_a"), F.min("first_b")).alias("a_lead_ms"),
        )
        .drop("episode")
    )


def _normalize_key(key: str) -> Column:
    value = F.lower(F.trim(key))
    return F.substring_index(value, ".", 1) if key == "host" else value
