"""Full and incremental builds of the shared rollups: the lanes' fact modules and their coarser grains."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, HOUR, Period, date_of
from lanewise.lanes import Lane
from lanewise.operators import rollups
from lanewise.operators.filters import (
    filter_time_range,
    filter_half_open_range,
    get_time_bounds,
)
from lanewise.operators.incidents import count_by_stored_service_minute
from lanewise.operators.merging import merge_additive
from lanewise.operators.skew import lookup_join
from lanewise.sources.tables import Batch, PartitionFilter, TableSpec
from lanewise.warehouse import declared, layers
from lanewise.warehouse.store import Warehouse


def rebuild_modules(
    warehouse: Warehouse, parsed: DataFrame, lanes: Sequence[Lane]
) -> None:
    """Recompute every shared rollup from the events of the lanes that enable its module."""
    warehouse.replace_all(
        {
            module.table: module.build(events)
            for module, events in _enabled_modules(parsed, lanes)
        }
    )


def build_fact_increments(
    warehouse: Warehouse, parsed: DataFrame, lanes: Sequence[Lane], batch: Batch | None
) -> dict[TableSpec, DataFrame]:
    """Aggregate newly parsed events into rows to append to the shared rollups that their lanes enable."""
    increments = declared.build_module_rows(warehouse, parsed, lanes)
    for module, events in _enabled_modules(parsed, lanes):
        if module.table is layers.LATENCY:
            increments |= _build_latency_increments(warehouse, events, batch)
        else:
            increments[module.table] = module.build(events)
    return increments


def recompute_modules(
    warehouse: Warehouse, period: Period
) -> dict[TableSpec, DataFrame]:
    """Recompute each module's rows for `period` from stored events, using the current lane configuration."""
    lanes = warehouse.lanes()
    period_events = filter_half_open_range(
        warehouse.events(arrived_since=period[0]), "ts_ingest", *period
    )
    outputs = declared.build_module_rows(warehouse, warehouse.events(), lanes, period)
    for module, events in _enabled_modules(period_events, lanes):
        outputs[module.table] = module.build(events)
        if module.table is layers.LATENCY:
            outputs[layers.LAG_HISTOGRAM] = rollups.pack_histograms(
                rollups.lag_histogram(events)
            )
    return outputs


def rebuild_service_facts(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> None:
    """Rebuild deploy and incident counts per service and minute for the given event dates, using stored dimensions.

    Partitions older than the parsed table's earliest date are left unchanged.
    """
    parsed_table = warehouse.table(layers.PARSED)
    if stored_dates := parsed_table.dates():
        partitions = PartitionFilter(max(start or date.min, stored_dates[0]), end)
        events = parsed_table.read(partitions)
        kind_by_table = {layers.DEPLOYS: "deploy", layers.INCIDENTS: "incident"}
        warehouse.replace_all(
            {
                spec: count_by_stored_service_minute(events, kind)
                for spec, kind in kind_by_table.items()
            },
            partitions,
        )


def roll_up_counts(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> None:
    """Roll up the stored minute counts to hourly and daily grain.

    Partitions older than the minute table's earliest date are left unchanged.
    """
    minute_table = warehouse.table(layers.COUNTS)
    if not (stored_dates := minute_table.dates()):
        return
    partitions = PartitionFilter(max(start or date.min, stored_dates[0]), end)
    hour_table = warehouse.table(layers.COUNTS_HOUR)
    hour_table.replace(
        rollups.roll_up(minute_table.read(partitions), "t_min", HOUR, "t_hour"),
        partitions,
    )
    warehouse.table(layers.COUNTS_DAY).replace(
        rollups.roll_up(hour_table.read(partitions), "t_hour", DAY, "t_day"), partitions
    )


def _build_latency_increments(
    warehouse: Warehouse, parsed: DataFrame, batch: Batch | None
) -> dict[TableSpec, DataFrame]:
    """Return lag histograms for new events and recomputed percentiles for the affected minutes.

    The percentiles include histograms from earlier batches, so they cover the whole minute even if it spans batches.
    """
    histogram_table = warehouse.table(layers.LAG_HISTOGRAM)
    keys = list(rollups.LATENCY_KEYS)
    increment = merged = rollups.lag_histogram(parsed)
    affected_keys = parsed.select(rollups.arrival_minute(), "ns", rollups.lane())
    if not histogram_table.is_empty() and (
        bounds := get_time_bounds(affected_keys, "t_min")
    ):
        stored = histogram_table.scan(
            PartitionFilter(*map(date_of, bounds)), arrived_since=bounds[0]
        ).drop("dt")
        stored = lookup_join(
            filter_time_range(stored, "t_min", *bounds),
            affected_keys.distinct(),
            keys,
            "left_semi",
        )
        stored = rollups.unpack_histograms(stored)
        merged = merge_additive(
            stored if histogram_table.has(batch) else stored.unionByName(increment),
            [*keys, "lag_ms"],
        )
    return {
        layers.LAG_HISTOGRAM: rollups.pack_histograms(increment),
        layers.LATENCY: rollups.lag_percentiles(merged),
    }


def _enabled_modules(
    parsed: DataFrame, lanes: Sequence[Lane]
) -> Iterator[tuple[layers.FactModule, DataFrame]]:
    for name, module in layers.FACT_MODULES.items():
        if enabled_lanes := [lane.name for lane in lanes if name in lane.facts]:
            yield module, parsed.where(F.col("source").isin(enabled_lanes))
