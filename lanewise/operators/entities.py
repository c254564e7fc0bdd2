"""Entity state and history, keyed by (source, ns, event_id). Events without an ID do not belong to any entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import millis_between, utc_date
from lanewise.functions.text import fill_null_strings
from lanewise.operators.dimensions import is_type
from lanewise.operators.merging import merge_latest
from lanewise.operators.skew import lookup_join, split_hot_keys
from lanewise.operators.temporal import Measure, first_occurrence, running_aggregate

ENTITY_KEYS = ("source", "ns", "event_id")


def latest_state(parsed: DataFrame) -> DataFrame:
    """Return each entity's latest event by event time, excluding entities whose latest event is a delete."""
    order_cols = ("ts_event", "ts_ingest")
    history = _filter_nonempty_ids(parsed).select(
        *ENTITY_KEYS,
        *order_cols,
        "op",
        *fill_null_strings("status", "severity", "message"),
    )
    return merge_latest(history, ENTITY_KEYS, order_cols).where(F.col("op") != "d")


def flag_out_of_order(parsed: DataFrame) -> DataFrame:
    """Flag events older than an earlier arrival for the same entity as `out_of_order`, with the lag in `behind_ms`.

    Regular keys use a single window. Hot keys, which are too large to sort in one task, are processed in hourly blocks.
    """
    regular_events, hot_key_events = split_hot_keys(parsed, ENTITY_KEYS)
    combined = _with_max_prior_event_time(regular_events).unionByName(
        _with_max_prior_event_time_by_blocks(hot_key_events)
    )
    behind_ms = F.greatest(millis_between("ts_event", "seen_ts"), F.lit(0))
    return combined.select(
        *parsed.columns,
        (behind_ms > 0).alias("out_of_order"),
        behind_ms.alias("behind_ms"),
    )


def order_retry_recovery(parsed: DataFrame) -> DataFrame:
    """Count failed and recovered orders, with mean recovery time, by namespace and date of first payment failure."""
    status = F.lower("status")
    orders = _filter_nonempty_ids(parsed).where(is_type("order"))
    failures = first_occurrence(
        orders,
        ENTITY_KEYS,
        status == "payment_failed",
        status == "paid",
        strictly_later=True,
    )
    return failures.groupBy("ns", utc_date("started_ts").alias("day")).agg(
        F.count("*").alias("failed_orders"),
        F.count("ended_ts").alias("recovered_orders"),
        (F.avg(millis_between("started_ts", "ended_ts")) / 1000).alias(
            "mean_recovery_seconds"
        ),
    )


def _with_max_prior_event_time(parsed: DataFrame) -> DataFrame:
    """Add `seen_ts`, the maximum event time among the entity's previously ingested events."""
    window = Window.partitionBy(*ENTITY_KEYS).orderBy(F.unix_micros("ts_ingest"))
    max_event_ts = F.max(F.when(F.col("event_id") != "", F.col("ts_event")))
    return parsed.withColumn(
        "seen_ts", max_event_ts.over(window.rangeBetween(Window.unboundedPreceding, -1))
    )


def _with_max_prior_event_time_by_blocks(parsed: DataFrame) -> DataFrame:
    keys = [*ENTITY_KEYS, "ts_ingest"]
    time_bounds = F.min("ts_event").alias("oldest"), F.max("ts_event").alias("newest")
    arrivals = _filter_nonempty_ids(parsed).groupBy(*keys).agg(*time_bounds)
    running_max = running_aggregate(
        arrivals, ENTITY_KEYS, ["ts_ingest"], Measure(F.max, F.col("newest")), "seen_ts"
    )
    return lookup_join(
        parsed,
        running_max.where(F.col("seen_ts") > F.col("oldest")).select(*keys, "seen_ts"),
        keys,
    )


def _filter_nonempty_ids(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("event_id") != "")
