"""Parse events from sources with custom JSON schemas using a mapping table.

Each mapping defines, for one topic, the JSON paths to the events in a record body and to each event column. The paths
are joined to the records as data, so adding a source only requires a new row.

Spark can only traverse these dynamic paths by reading fields as text, which makes the string "7" indistinguishable
from the number 7. Every string in a body is therefore prefixed first, so a value's first character identifies its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.event_time import parse_event_time
from lanewise.functions.json_text import STRING_CONTENT, with_json_object
from lanewise.functions.text import null_to_empty
from lanewise.operators.skew import lookup_join

MAPPED_COLUMNS = (
    "ts_event",
    "ns",
    "event_id",
    "severity",
    "op",
    "status",
    "message",
    "service",
    "host",
    "pod",
)
# Maps each operation code to the mapping column that lists its source-specific values. The first match takes precedence.
OP_WORDS = {"c": "create_words", "u": "update_words", "d": "delete_words"}

_VALUE_PREFIX = "s"


def parse_mapped_events(records: DataFrame, mappings: DataFrame) -> DataFrame:
    """Parse `records` from mapped topics into one event per object, with its `item_no` and its JSON as `payload_json`.

    Bodies that are not a single JSON object are dropped. Non-object items are also dropped, but still count toward
    `item_no`. Each column holds the string or integer at its path, or '' otherwise. An unparseable event time falls
    back to the ingest time.
    """
    bodies = with_json_object(
        lookup_join(records, mappings, ["topic"], "inner"),
        F.col("body"),
        "_none string",
        "valid",
    )
    prefixed_body = F.regexp_replace(
        "body", f'"({STRING_CONTENT})"', f'"{_VALUE_PREFIX}$1"'
    )
    is_single_event = F.size("items_path") == 0
    item_array = F.from_json(
        _extract_json_path(prefixed_body, F.col("items_path")), "array<string>"
    )
    items = bodies.where(F.col("valid").isNotNull()).select(
        "*",
        F.posexplode(
            F.when(is_single_event, F.array(prefixed_body)).otherwise(item_array)
        ).alias("place", "item"),
    )
    # Wrap the parse in a generator (explode) so it runs once per item rather than once per column.
    items = items.where(is_single_event | F.col("item").startswith("{"))
    items = items.withColumn("members", F.explode(F.array(_members(F.col("item")))))
    extracted = items.withColumns(
        {name: _value(F.col(f"{name}_path")) for name in MAPPED_COLUMNS}
    )

    normalized_ts = F.regexp_replace(F.trim("ts_event"), r"\A(\d{10})\d{3}\z", "$1")
    op_matches = (
        F.when(F.array_contains(values_column, F.col("op")), op)
        for op, values_column in OP_WORDS.items()
    )
    unprefixed_item = F.regexp_replace(
        "item", f'"{_VALUE_PREFIX}({STRING_CONTENT})"', '"$1"'
    )
    return extracted.select(
        "record_id",
        (F.col("place") + 1).alias("item_no"),
        F.coalesce(parse_event_time(normalized_ts), "ts_ingest").alias("ts_event"),
        "ts_ingest",
        F.col("lane").alias("source"),
        "event_type",
        "ns",
        "event_id",
        F.lower("severity").alias("severity"),
        null_to_empty(F.coalesce(*op_matches)).alias("op"),
        *("status", "message", "service", "host", "pod"),
        F.when(is_single_event, F.col("body"))
        .otherwise(unprefixed_item)
        .alias("payload_json"),
    )


def _members(prefixed_json: Column) -> Column:
    return F.from_json(prefixed_json, "map<string, string>")


def _extract_json_path(prefixed_json: Column, path: Column) -> Column:
    """Return the prefixed text at `path`, or null if a field is missing or the path traverses a non-object."""

    def get_field(json_text: Column, name: Column) -> Column:
        return F.when(
            ~json_text.startswith("["),
            _members(json_text)[F.concat(F.lit(_VALUE_PREFIX), name)],
        )

    return F.aggregate(path, prefixed_json, get_field)


def _value(path: Column) -> Column:
    """Return the string or integer at `path` in an item's `members` column as text, or '' otherwise."""
    raw_value = _extract_json_path(
        F.col("members")[F.concat(F.lit(_VALUE_PREFIX), F.get(path, 0))],
        F.slice(path, 2, F.size(path)),
    )
    return null_to_empty(
        F.regexp_extract(raw_value, rf"(?s)\A(?:{_VALUE_PREFIX}|(?=-?\d+\z))(.*)", 1)
    )
