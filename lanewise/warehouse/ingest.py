"""Ingest broker records into the raw, parsed and quarantine tables, and update the fact tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, MINUTE, bucket_number, date_of
from lanewise.functions.text import extract_first_ticket_id
from lanewise.lanes import Lane, find_lane, lanes_from_registry
from lanewise.operators import cdc, dimensions, mapping, parsing, quality
from lanewise.operators.filters import get_time_bounds
from lanewise.operators.skew import (
    lookup_join,
    split_large_partitions,
    ensure_parallelism,
)
from lanewise.session import cached
from lanewise.sources import jsonl
from lanewise.sources.tables import Batch, PartitionFilter
from lanewise.warehouse import layers
from lanewise.warehouse.facts import build_fact_increments
from lanewise.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class LineCounts(NamedTuple):
    """Counts of a lane's non-blank lines that were parsed into events or quarantined."""

    accepted: int
    rejected: int


class FeedReport(NamedTuple):
    """A lane's event counts in the parsed table and the count rollup over the last ten minutes."""

    parsed_rows: int = 0
    fact_events: int = 0


def ingest(
    warehouse: Warehouse,
    records: DataFrame,
    lanes: Sequence[Lane],
    batch: Batch | None = None,
) -> dict[str, LineCounts]:
    """Ingest new `records` for `lanes`: append events to the parsed and fact tables, and quarantine malformed lines.

    Each line is decoded once for all of these writes. Every table tracks its own committed batches, so retrying a
    `batch` after an interruption performs only the missing writes.
    """
    with ExitStack() as stack:
        tagged = parsing.tag_lanes(ensure_parallelism(records), lanes)
        if raw_lanes := [lane.name for lane in lanes if lane.keep_raw]:
            tagged = stack.enter_context(cached(tagged))
            warehouse.table(layers.RAW).append(
                tagged.where(F.col("lane").isin(raw_lanes)), batch
            )
        decoded = stack.enter_context(cached(parsing.decode_lanes(tagged, lanes)))
        lane_stats = (
            decoded.groupBy("source")
            .agg(F.count("*"), F.count("rejected"), _last_arrival())
            .collect()
        )
        counts = {
            lane: LineCounts(total - rejected, rejected)
            for lane, total, rejected, _ in lane_stats
        }
        events = parsing.parsed_events(decoded)
        active_lanes = [lane for lane in lanes if lane.name in counts]
        increments = build_fact_increments(warehouse, events, active_lanes, batch)
        increments[layers.PARSED] = _with_dimensions(warehouse, events, active_lanes)
        if any(line_counts.rejected for line_counts in counts.values()):
            increments[layers.QUARANTINE] = parsing.rejected_lines(decoded)
        warehouse.append_all(
            increments,
            batch,
            max((row.last_arrival for row in lane_stats), default=None),
        )
    log.info("ingested %s", counts)
    return counts


def rebuild_parsed(
    warehouse: Warehouse, records: DataFrame, lanes: Sequence[Lane]
) -> None:
    """Overwrite the parsed tables of `lanes` with the events in `records`. This is idempotent."""
    payload_fields = (
        dimensions.DIMENSION_FIELDS if any(lane.keep_payload for lane in lanes) else ()
    )
    events = parsing.parsed_events(
        parsing.decode_lanes(
            parsing.tag_lanes(ensure_parallelism(records), lanes), lanes, payload_fields
        )
    )
    lane_partitions = PartitionFilter(lanes=[lane.name for lane in lanes])
    warehouse.table(layers.PARSED).replace(
        _with_dimensions(warehouse, events, lanes), lane_partitions
    )


def rebuild_mapped(
    warehouse: Warehouse, records: DataFrame, mappings: DataFrame
) -> None:
    """Like `rebuild_parsed`, but for sources with custom JSON schemas, each parsed using its row in `mappings`."""
    lanes = lanes_from_registry(
        mappings.withColumn("facts", F.array().cast("array<string>"))
    )
    events = mapping.parse_mapped_events(
        ensure_parallelism(records), mappings
    ).withColumnRenamed("item_no", "line_no")
    events = dimensions.with_blank_dimensions(
        events.withColumn("ticket_id", extract_first_ticket_id("message"))
    )
    warehouse.table(layers.PARSED).replace(
        events, PartitionFilter(lanes=[lane.name for lane in lanes])
    )


def land_raw(warehouse: Warehouse, records: DataFrame, lanes: Sequence[Lane]) -> None:
    """Append the `records` of `lanes` to the raw table unmodified, including malformed and null bodies."""
    warehouse.table(layers.RAW).append(parsing.tag_lanes(records, lanes))


def reparse_raw(warehouse: Warehouse, lanes: Sequence[Lane]) -> None:
    """Reparse the raw records of `lanes` with the current lane definitions, and replace the corresponding events.

    Raw retention is much shorter than parsed retention, so events that arrived before a lane's oldest raw record
    are preserved.
    """
    lane_names = [lane.name for lane in lanes]
    raw = warehouse.table(layers.RAW).read(PartitionFilter(lanes=lane_names))
    parsed_table = warehouse.table(layers.PARSED)
    # Include the body in the key, since records loaded from files have no ID and share one ingest timestamp.
    records = split_large_partitions(raw, ["record_id", "ts_ingest", "body"])
    events = _with_dimensions(
        warehouse, parsing.parsed_events(parsing.decode_lanes(records, lanes)), lanes
    )
    if parsed_table.is_empty():
        parsed_table.append(events)
        return
    raw_start_times = raw.groupBy(F.col("lane").alias("source")).agg(
        F.min("ts_ingest").alias("first_landed")
    )
    is_superseded = F.coalesce(
        F.col("ts_ingest") >= F.col("first_landed"), F.lit(False)
    )

    def read_stored_events(partitions: PartitionFilter) -> DataFrame:
        return lookup_join(parsed_table.read(partitions), raw_start_times, ["source"])

    with cached(events):
        # A new mapping can move an event to another date partition, so its old partition must be rewritten too.
        old_event_times = (
            read_stored_events(PartitionFilter(lanes=lane_names))
            .where(is_superseded)
            .select("ts_event")
        )
        if bounds := get_time_bounds(
            events.select("ts_event").union(old_event_times), "ts_event"
        ):
            affected = PartitionFilter(*map(date_of, bounds), lane_names)
            parsed_table.replace(
                read_stored_events(affected)
                .where(~is_superseded)
                .drop("first_landed")
                .unionByName(events),
                affected,
            )


def ingest_changes(
    warehouse: Warehouse,
    records: DataFrame,
    collections: Collection[str],
    lane: Lane,
    batch: Batch | None = None,
) -> None:
    """Ingest a connector's CDC `records` for the captured `collections` into a lane's parsed and fact tables."""
    with cached(
        cdc.unwrap_changes(ensure_parallelism(records), collections, lane.name)
    ) as events:
        increments = build_fact_increments(warehouse, events, [lane], batch)
        increments[layers.PARSED] = _with_dimensions(
            warehouse, events, [replace(lane, keep_payload=True)]
        )
        warehouse.append_all(
            increments, batch, events.agg(_last_arrival()).first().last_arrival
        )


def feed_files(
    warehouse: Warehouse, folder: str, lane_name: str, now: datetime
) -> FeedReport:
    """Ingest the JSON Lines files in `folder` into a registered lane, with `now` as the ingest time.

    Return the lane's recent parsed and rollup counts for reconciliation.
    """
    lane = find_lane(warehouse.lanes(), lane_name)
    ingest(
        warehouse, jsonl.read_records(warehouse.spark, folder, lane.topic, now), [lane]
    )
    recent_events = warehouse.events(lane.name, arrived_since=now - HOUR)
    counts = warehouse.table(layers.COUNTS).scan(
        PartitionFilter(start=date_of(now - HOUR), lanes=[lane.name])
    )
    totals = (
        quality.check_ingest_counts(recent_events, counts, now)
        .select(*FeedReport._fields)
        .first()
    )
    report = FeedReport(*(totals or ()))
    log.info("fed %s to %s: %s", folder, lane.name, report)
    return report


def _with_dimensions(
    warehouse: Warehouse, events: DataFrame, lanes: Sequence[Lane]
) -> DataFrame:
    """Add the dimension columns, using `dim_service` if it was imported. They are blank if no lane has payloads."""
    if not any(lane.keep_payload or lane.mapping for lane in lanes):
        return dimensions.with_blank_dimensions(events)
    has_dim_service = "dim_service" in warehouse.table_names()
    return dimensions.with_dimensions(
        events, warehouse.table("dim_service").read() if has_dim_service else None
    )


def _last_arrival() -> Column:
    return bucket_number(F.max("ts_ingest"), MINUTE).alias("last_arrival")
