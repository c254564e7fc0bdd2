"""Streaming ingestion of broker records into the parsed tables and shared rollups."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewise.lanes import Lane
from lanewise.operators import rollups
from lanewise.sources.tables import Batch
from lanewise.streaming import runner
from lanewise.warehouse import Warehouse, layers
from lanewise.warehouse.ingest import ingest, ingest_changes

# Opens a stream of broker records that includes at least the given topics.
RecordSource = Callable[[Sequence[str]], DataFrame]


def start_lanes(
    warehouse: Warehouse, source: RecordSource, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Start all registered lanes from their checkpoints. Lanes with the same reader share one pass over `source`."""
    return [
        _start_reader(warehouse, reader, source, every)
        for reader in warehouse.readers()
    ]


def start_lane(
    warehouse: Warehouse,
    name: str,
    source: RecordSource,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start only the registered lane `name`. Fails if it has already run from a checkpoint shared with other lanes."""
    return _start_reader(warehouse, warehouse.own_reader(name), source, every)


def start_change_lane(
    warehouse: Warehouse,
    records: DataFrame,
    collections: Collection[str],
    lane: Lane,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest a connector's stream of CDC `records` for the captured `collections` into `lane`."""

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        ingest_changes(warehouse, batch_df, collections, lane, batch)

    return runner.start(
        warehouse, f"changes-{lane.name}-v{lane.version}", records, ingest_batch, every
    )


def start_event_log(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Store a stream of parsed `events` partitioned by event date, however late, and count them by arrival minute."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.append_all(
            {
                layers.EVENT_LOG: batch_df,
                layers.COUNTS: rollups.events_minute(batch_df),
            },
            batch,
        )

    return runner.start(warehouse, "event_log", events, write_batch, every)


def _start_reader(
    warehouse: Warehouse, reader: str, source: RecordSource, every: timedelta | None
) -> StreamingQuery:
    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Look up the lanes on every batch, since a version change moves a lane to another reader.
        ingest(warehouse, batch_df, warehouse.readers().get(reader, []), batch)

    return runner.start(
        warehouse, reader, source(warehouse.subscription(reader)), ingest_batch, every
    )
