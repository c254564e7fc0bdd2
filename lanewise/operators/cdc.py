"""Parse and merge change data capture (CDC) records from a document database connector."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.json_text import (
    integer_value,
    string_value,
    with_json_object,
    with_string_members,
)
from lanewise.operators.merging import merge_latest

KEY_SCHEMA = "id variant"
BODY_SCHEMA = "op string, after variant, source struct<db: string, collection: string, ts_ms: variant, ord: variant>"
# Create, snapshot read, update and delete.
CHANGE_OPS = ("c", "r", "u", "d")

_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def parse_changes(records: DataFrame, collections: Collection[str]) -> DataFrame:
    """Parse the CDC records for `collections`, each given as `<database>.<collection>`.

    Heartbeats, tombstones, malformed records and other collections are dropped. Redeliveries are not deduplicated.
    """
    source = F.col("change.source")
    collection_filters = [
        (source["db"] == database) & (source["collection"] == collection)
        for database, _, collection in (name.partition(".") for name in collections)
    ]
    decoded = with_json_object(records, F.col("body"), BODY_SCHEMA, "change").where(
        reduce(or_, collection_filters, F.lit(False))
        & F.col("change.op").isin(*CHANGE_OPS)
    )
    flattened = with_json_object(
        decoded, F.col("record_key"), KEY_SCHEMA, "key"
    ).select(
        "record_id",
        "ts_ingest",
        source["db"].alias("db"),
        source["collection"].alias("ns"),
        string_value(F.col("key.id")).alias("event_id"),
        integer_value(source["ts_ms"]).alias("ts_ms"),
        F.coalesce(integer_value(source["ord"]), F.lit(0)).alias("ord"),
        F.col("change.op").alias("op"),
        string_value(F.col("change.after")).alias("document"),
    )
    valid = flattened.where(
        (F.col("event_id") != "")
        & F.col("ts_ms").between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    )
    return valid.withColumn("ts_event", F.timestamp_millis("ts_ms")).drop("ts_ms")


def unwrap_changes(
    records: DataFrame, collections: Collection[str], lane: str
) -> DataFrame:
    """Convert CDC records to parsed events with `lane` as their source. Snapshot reads are treated as creates."""
    documents = parse_changes(records, collections).withColumn(
        "payload_json", F.coalesce("document", F.lit("{}"))
    )
    return with_string_members(documents, "payload_json", "status", "message").select(
        "record_id",
        F.lit(1).alias("line_no"),
        "ts_event",
        "ts_ingest",
        F.lit(lane).alias("source"),
        F.lit("cdc").alias("event_type"),
        "ns",
        "event_id",
        F.lit("").alias("severity"),
        F.when(F.col("op") == "r", "c").otherwise(F.col("op")).alias("op"),
        "status",
        "message",
        "payload_json",
    )


def extract_document_versions(
    records: DataFrame, collections: Collection[str]
) -> DataFrame:
    """Return the document state after each change. `document` is null for deletes.

    Updates without an after-image are dropped because they do not provide the document's state.
    """
    is_delete = F.col("op") == "d"
    changes = parse_changes(records, collections).where(
        is_delete | F.col("document").isNotNull()
    )
    document = F.when(~is_delete, F.col("document")).alias("document")
    return changes.select(
        "db", "ns", "event_id", "ts_event", "ord", "record_id", document
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each document's latest version. Deletes are kept so late-arriving older changes cannot undo them."""
    return merge_latest(
        versions, ["db", "ns", "event_id"], ["ts_event", "ord", "record_id"]
    )


def live_documents(newest: DataFrame) -> DataFrame:
    """Return the documents whose latest version is not a delete, with their status."""
    active = with_string_members(
        newest.where(F.col("document").isNotNull()), "document", "status"
    )
    return active.select("db", "ns", "event_id", "ts_event", "status", "document")
