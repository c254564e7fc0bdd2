"""Interval joins, as-of joins and running aggregates that avoid join fan-out and sorting a whole key in one task.

Rows are pre-aggregated by key and timestamp, then bucketed into time blocks. Each window partition covers one block
of one key, so its size is bounded by the block duration regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, bucket_number, to_micros
from lanewise.operators.skew import lookup_join, repartition_by_size

BLOCK_DURATION = HOUR


class Measure(NamedTuple):
    """A per-row `value` and its `combine` aggregate (`F.sum`, `F.min` or `F.max`), which also merges partial results."""

    combine: Callable[[Column | str], Column]
    value: Column


def count_where(condition: Column | None = None) -> Measure:
    """Return a measure that counts the rows matching `condition`, or all rows by default."""
    return Measure(
        F.sum, F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def aggregate_nearby_events(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Measure],
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    include_end: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Add `measures` to each anchor, aggregated over events with the same `keys` and a ts_event near its `time_col`.

    The interval runs from `time_col - before` (inclusive) to `time_col + after`. If it has no events, sums are 0 and
    other measures are null. Blocks are exactly as long as the interval, so each interval is a suffix of one block plus
    a prefix of the next, both computed with running aggregates. The cost is linear in anchors plus events, and the
    task count scales with their combined size. Pass that size as `row_count` if it is known.
    """
    interval_micros = to_micros(before + after) + include_end
    if interval_micros <= 0:
        raise ValueError("the interval is empty")

    def build_merge_exprs() -> list[Column]:
        return [measure.combine(name).alias(name) for name, measure in measures.items()]

    events_by_ts = events.groupBy(*keys, F.unix_micros("ts_event").alias("_time")).agg(
        *(
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    start = F.unix_micros(time_col) - to_micros(before)
    boundaries = (
        anchors.select(*keys, time_col)
        .distinct()
        .select(
            "*",
            F.posexplode(F.array(start, start + interval_micros)).alias(
                "_edge", "_time"
            ),
        )
    )
    timeline = events_by_ts.unionByName(boundaries, allowMissingColumns=True)
    timeline = timeline.withColumn(
        "_block", F.col("_time") - F.pmod("_time", F.lit(interval_micros))
    )

    # Boundaries sort before events with the same timestamp, making the start inclusive and the end exclusive.
    block_window = Window.partitionBy(*keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix = block_window.orderBy("_time", F.desc_nulls_last("_edge"))
    suffix = block_window.orderBy(F.desc("_time"), F.asc_nulls_first("_edge"))
    running_aggs = repartition_by_size(
        timeline, [*keys, "_block"], row_count
    ).withColumns(
        {
            name: F.when(F.col("_edge") == 0, combine(name).over(suffix)).otherwise(
                combine(name).over(prefix)
            )
            for name, (combine, _) in measures.items()
        }
    )
    partial_aggs = repartition_by_size(
        running_aggs.where(F.col("_edge").isNotNull()), [*keys, time_col], row_count
    )
    interval_aggs = partial_aggs.groupBy(*keys, time_col).agg(*build_merge_exprs())
    sum_cols = [name for name, measure in measures.items() if measure.combine is F.sum]
    return lookup_join(anchors, interval_aggs, [*keys, time_col]).fillna(0, sum_cols)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measure: Measure,
    output_col: str,
    wanted: Column | None = None,
    inclusive: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Return the rows matching `wanted`, with `measure` over their key's preceding rows (following if `backwards`).

    `order_by` must start with a timestamp and be unique within a key. `inclusive` includes the current row.
    The aggregate of the preceding blocks is carried into each block as one extra row that sorts first.
    """
    combine = measure.combine
    sort_order = F.desc_nulls_first if backwards else F.asc_nulls_first
    df = df.withColumns(
        {
            "_block": bucket_number(order_by[0], BLOCK_DURATION),
            "_wanted": F.lit(True) if wanted is None else wanted,
            "_value": measure.value,
        }
    )
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        df.groupBy(*keys, "_block")
        .agg(combine("_value").alias("_value"), F.bool_or("_wanted").alias("_wanted"))
        .withColumn("_value", combine("_value").over(prior_blocks))
        .where(F.col("_wanted") & F.col("_value").isNotNull())
        .drop("_wanted")
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*map(sort_order, order_by))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        df.unionByName(carryover, allowMissingColumns=True)
        .withColumn(output_col, combine("_value").over(block_window))
        .where("_wanted")
        .drop("_block", "_value", "_wanted")
    )


def next_occurrence(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_end: Column,
    strictly_later: bool = False,
) -> DataFrame:
    """Match start events to the next end event with a forward as-of self-join on ts_event.

    Returns one row per key and timestamp with start events: `started_ts`, their count `starts`, and `ended_ts`, the
    timestamp of the key's next end event (with no time limit), or null if there is none.
    """
    events_by_ts = (
        events.where(is_start | is_end)
        .groupBy(*keys, "ts_event")
        .agg(F.count_if(is_start).alias("starts"), F.bool_or(is_end).alias("ends"))
    )
    next_end = Measure(F.min, F.when(F.col("ends"), F.col("ts_event")))
    with_next_end = running_aggregate(
        events_by_ts,
        keys,
        ["ts_event"],
        next_end,
        "ended_ts",
        F.col("starts") > 0,
        not strictly_later,
        backwards=True,
    )
    return with_next_end.select(
        *keys, F.col("ts_event").alias("started_ts"), "starts", "ended_ts"
    )


def first_occurrence(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_end: Column,
    strictly_later: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """For each key with a start event, return its first start (`started_ts`) and the next end (`ended_ts`, or null).

    The `carry` columns come from the first start event, with ties broken by the smallest values. Two min aggregations
    find the start and the end, which avoids sorting by time.
    """
    role_mask = F.when(is_start, 1).otherwise(0) + F.when(is_end, 2).otherwise(0)
    # Packing both roles into one bitmask lets both sides of the join read the same columns and reuse one scan.
    events_by_ts = (
        events.where(is_start | is_end)
        .groupBy(*keys, "ts_event", *carry)
        .agg(F.bit_or(role_mask).alias("_roles"))
    )
    first_start = F.min(
        F.when(
            F.col("_roles") % 2 == 1,
            F.struct(F.col("ts_event").alias("started_ts"), *carry),
        )
    )
    starts_by_key = events_by_ts.groupBy(
        *(F.col(key).alias(f"_{key}") for key in keys)
    ).agg(first_start.alias("_first"))
    started_ts = F.col("_first.started_ts")
    is_valid_end = (F.col("_roles") >= 2) & (
        F.col("ts_event") > started_ts
        if strictly_later
        else F.col("ts_event") >= started_ts
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    joined = events_by_ts.join(
        starts_by_key.where("_first IS NOT NULL"), join_condition
    )
    start_cols = [F.col("_first")[name].alias(name) for name in ("started_ts", *carry)]
    return joined.groupBy(*keys, *start_cols).agg(
        F.min(F.when(is_valid_end, F.col("ts_event"))).alias("ended_ts")
    )
