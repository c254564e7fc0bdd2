"""Surprisal (rarity) scores: an event kind with n of the last 24 hours' N events scores log2(N / n) bits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    DAY,
    HOUR,
    as_utc,
    bucket_number,
    bucket_start,
    timestamp_lit,
    to_micros,
)
from lanewise.functions.text import fill_null_strings, null_to_empty
from lanewise.operators.merging import merge_latest
from lanewise.operators.rollups import arrival_hour
from lanewise.operators.skew import lookup_join

KIND_KEYS = ("ns", "event_type", "op", "status")
SCORING_WINDOW = DAY


def score_kinds(parsed: DataFrame, now: datetime) -> DataFrame:
    """Compute the surprisal as of `now` for each event kind that occurred in the 24 hours up to and including `now`."""
    recent = parsed.where(
        (F.col("ts_event") > timestamp_lit(as_utc(now) - SCORING_WINDOW))
        & (F.col("ts_event") <= timestamp_lit(now))
    )
    counts = recent.groupBy(*fill_null_strings(*KIND_KEYS)).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(
        *KIND_KEYS, timestamp_lit(now).alias("asof_ts"), _surprisal_bits(total)
    )


def newest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score for each event kind, breaking ties by the highest score."""
    return merge_latest(scores, KIND_KEYS, ["asof_ts", "surprisal"])


def upsert_scores(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing`, keeping the latest score per event kind. Updates take precedence on ties."""
    combined = existing.withColumn("fresh", F.lit(False)).unionByName(
        updates.withColumn("fresh", F.lit(True))
    )
    return merge_latest(combined, KIND_KEYS, ["asof_ts", "fresh", "surprisal"]).drop(
        "fresh"
    )


def attach_scores(
    events: DataFrame, scores: DataFrame, on: Sequence[str] = KIND_KEYS
) -> DataFrame:
    """Add `surprisal_24h` from `scores`, which must have one row per join key `on`. Unmatched events get 0.0."""
    scored = lookup_join(
        events.withColumn("status", null_to_empty("status")),
        scores.select(*on, "surprisal"),
        on,
    )
    score = F.coalesce(F.col("surprisal").cast("double"), F.lit(0.0))
    return scored.select(*events.columns, score.alias("surprisal_24h"))


def count_by_refresh_range(parsed: DataFrame) -> DataFrame:
    """Count events (`n`) by kind and the range of hourly refreshes, `first_hour` through `last_hour`, they fall in.

    A refresh includes events that arrived before it and occurred in the 24 hours up to it. The counts are additive
    across batches, so they are the only state that rolling scores need. Rows are also keyed by arrival hour, `t_hour`.
    Events that fall in no refresh are grouped into one row per arrival hour, with a null range and kind.
    """
    event_hour_ceil = bucket_number(
        F.timestamp_micros(F.unix_micros("ts_event") + (to_micros(HOUR) - 1)), HOUR
    )
    first = F.greatest(event_hour_ceil, bucket_number("ts_ingest", HOUR) + 1)
    last = event_hour_ceil + (SCORING_WINDOW // HOUR - 1)
    keys = {
        "last_hour": bucket_start(last, HOUR),
        "first_hour": bucket_start(first, HOUR),
    }
    keys |= {name: null_to_empty(name) for name in KIND_KEYS}
    group_cols = (F.when(first <= last, key).alias(name) for name, key in keys.items())
    return parsed.groupBy(arrival_hour(), *group_cols).agg(F.count("*").alias("n"))


def hourly_scores(
    range_counts: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Compute scores for every refresh from `first_hour` through `last_hour`, given in hours since the epoch."""
    first = F.greatest(bucket_number("first_hour", HOUR), F.lit(first_hour))
    last = F.least(bucket_number("last_hour", HOUR), F.lit(last_hour))
    exploded = range_counts.where(first <= last).select(
        *KIND_KEYS, "n", F.explode(F.sequence(first, last)).alias("hour")
    )
    # `lookup_join` drops null keys from the totals. Both sides need that same filter to reuse one scan and shuffle.
    counts = (
        exploded.dropna(subset=["hour"])
        .groupBy("hour", *KIND_KEYS)
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("hour").agg(F.sum("n").alias("total"))
    asof_ts = bucket_start(F.col("hour"), HOUR).alias("asof_ts")
    return lookup_join(counts, totals, ["hour"]).select(
        *KIND_KEYS, asof_ts, _surprisal_bits(F.col("total"))
    )


def event_entropy(parsed: DataFrame) -> DataFrame:
    """Compute the Shannon entropy (mean surprisal, in bits) of event kinds per arrival hour and namespace."""
    kind_counts = parsed.groupBy(arrival_hour(), *fill_null_strings(*KIND_KEYS)).agg(
        F.count("*").alias("n")
    )
    entropy = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    return kind_counts.groupBy("t_hour", "ns").agg(
        F.sum("n").alias("events"),
        F.count("*").alias("kinds"),
        F.when(F.count("*") > 1, F.greatest(entropy, F.lit(0.0)))
        .otherwise(0.0)
        .alias("entropy_bits"),
    )


def _surprisal_bits(total: Column) -> Column:
    return F.log2(total / F.col("n")).alias("surprisal")
