"""Start and await a warehouse's streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewise.sources.tables import Batch
from lanewise.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], object],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch of `stream`, resuming from the checkpoint for `name`.

    `every` is the trigger interval; by default the query processes all available data and stops. Writes are
    append-only. Small files are left to the compaction job, so no batch waits for a rewrite.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, Batch(name, batch_id))

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.path(f"positions/{name}")
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def await_termination(queries: Iterable[StreamingQuery]) -> None:
    """Block until all `queries` have stopped. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
