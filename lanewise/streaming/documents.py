"""Maintain a table of current documents from a database's change data capture (CDC) stream."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewise.operators import cdc
from lanewise.operators.skew import ensure_parallelism
from lanewise.sources.tables import Batch
from lanewise.streaming import runner
from lanewise.warehouse import Warehouse, layers


def upsert(
    warehouse: Warehouse,
    records: DataFrame,
    collections: Collection[str],
    batch: Batch | None = None,
) -> None:
    """Merge the inserts, updates and deletes in `records` into the stored documents.

    Only the latest change per document is written, so cost scales with batch size rather than table size. The table
    resolves versions by their order in the source database, so late, redelivered and duplicate records are safe.
    """
    versions = cdc.extract_document_versions(ensure_parallelism(records), collections)
    warehouse.table(layers.DOCUMENTS).append(cdc.newest_versions(versions), batch)


def start_upserts(
    warehouse: Warehouse,
    records: DataFrame,
    collections: Collection[str],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert a stream of CDC `records` for the captured `collections`, resuming from the last checkpoint."""

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert(warehouse, batch_df, collections, batch)

    return runner.start(warehouse, "documents", records, upsert_batch, every)


def current_documents(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each document, excluding deleted documents."""
    return cdc.live_documents(warehouse.table(layers.DOCUMENTS).read())
