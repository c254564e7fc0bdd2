"""Refresh all panels of the overview dashboard as of the same timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lanewise.functions.clock import DAY, as_utc, date_of
from lanewise.lanes import create_lanes_df
from lanewise.operators import panels
from lanewise.operators.merging import union_all
from lanewise.session import run_concurrently
from lanewise.sources.tables import PartitionFilter
from lanewise.specs import FactSpec
from lanewise.warehouse import layers
from lanewise.warehouse.store import Warehouse


def overview(
    warehouse: Warehouse,
    parsed: DataFrame,
    now: datetime,
    lookback: timedelta = panels.DEFAULT_RANGE,
) -> dict[str, DataFrame]:
    """Return panels by name for the `lookback` window ending at `now`. Fact panels prune rollup partitions by date."""
    now = as_utc(now)
    start = now - lookback
    count_table = warehouse.table(layers.COUNTS)
    # The count panels sum their input, so the stored partial counts need not be merged first.
    counts = count_table.scan(PartitionFilter(start=date_of(min(start, now - DAY))))
    latency = warehouse.table(layers.LATENCY).read(
        PartitionFilter(date_of(start), date_of(now))
    )
    return {
        "events_by_lane": panels.events_by(counts, "lane", start, now),
        "events_by_type": panels.events_by(counts, "event_type", start, now),
        "events_by_namespace": panels.events_by(counts, "ns", start, now),
        "events_last_hour": panels.events_last_hour(counts, now),
        "top_namespaces": panels.top_namespaces(counts, now),
        "distinct_lanes": panels.distinct_lanes(
            create_lanes_df(warehouse.spark, count_table.lanes())
        ),
        "latency_trend": panels.latency_trend(latency, start, now),
        "latency_series": panels.latency_series(latency, start, now),
        "op_mix": panels.op_mix(parsed, start, now),
        "avg_lag": panels.avg_lag(parsed, start, now),
        "recent_events": panels.recent_events(parsed, now),
        "recent_alerts": panels.recent_alerts(parsed, start, now),
    }


def refresh(
    warehouse: Warehouse,
    parsed: DataFrame,
    now: datetime,
    lookback: timedelta = panels.DEFAULT_RANGE,
) -> dict[str, DataFrame]:
    """Compute all panels concurrently, write each to its own directory, and return the persisted results."""

    def write_panel(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = warehouse.output("panels", name).replace(df.write.parquet)
        return name, warehouse.spark.read.schema(df.schema).parquet(path)

    write_tasks = [
        partial(write_panel, name, df)
        for name, df in overview(warehouse, parsed, now, lookback).items()
    ]
    return dict(run_concurrently(warehouse.spark, write_tasks))


def declared_panels(
    warehouse: Warehouse, spec: FactSpec, start: datetime, end: datetime
) -> dict[str, DataFrame]:
    """Return the panels declared in a fact spec, keyed by title.

    Each query receives the time range as `:start` and `:end`, and its UTC dates as `:start_date` and `:end_date`.
    Filter `dt` on those dates to prune partitions and avoid a full table scan.
    """
    catalog, parameters = warehouse.catalog(), {
        "start": as_utc(start),
        "end": as_utc(end),
    }
    parameters |= {"start_date": date_of(start), "end_date": date_of(end)}
    return {
        title: catalog.select(statement, parameters)
        for title, statement in spec.panels.items()
    }


def summarize_panels(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per panel with its `row_count` and the `total` of its first numeric column (null if none)."""

    def summarize_panel(name: str, df: DataFrame) -> DataFrame:
        numeric_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        total = (
            F.coalesce(F.sum(numeric_columns[0]), F.lit(0))
            if numeric_columns
            else F.lit(None)
        ).cast("double")
        return df.agg(
            F.lit(name).alias("panel"),
            F.count("*").alias("row_count"),
            total.alias("total"),
        )

    return union_all(summarize_panel(name, df) for name, df in results.items())
