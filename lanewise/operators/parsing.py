"""From broker records to typed events and back.

A record's body holds one JSON envelope per line. `decode_lanes` parses each line once, and its result feeds both
`parsed_events` and `rejected_lines` without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.event_time import parse_event_time
from lanewise.functions.json_text import (
    preserve_number_literal,
    is_json,
    string_value,
    with_json_object,
    with_string_members,
)
from lanewise.functions.text import fill_null_strings, null_to_empty
from lanewise.lanes import Lane

# The envelope members that are read. The sender's own `source` is not: the lane's name takes its place.
ENVELOPE_FIELDS = ("ts_event", "event_type", "ns", "event_id", "severity", "op")
ENVELOPE_SCHEMA = ", ".join(f"{member} string" for member in ENVELOPE_FIELDS)

_PAYLOAD_TEXT_FIELDS = ("status", "message")
_PAYLOAD_SCHEMA = "payload struct<status: variant, message: variant>"
_NESTED_PAYLOAD_TEXT = r'"(?:status|message)"\s*:\s*[\[{]'
_ESCAPED_OBJECT_OR_NAME = r"\{\\|\\u00[67]"
_BLANK_LINE = r"^[ \t\r]*\z"
_ENVELOPE_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def tag_lanes(records: DataFrame, lanes: Sequence[Lane]) -> DataFrame:
    """The records on the topics of `lanes`, each with its `lane`."""
    return _filter_and_map(
        records, "topic", "lane", [(lane.topic, lane.name) for lane in lanes]
    )


def decode_lines(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per line of each body: `line_no` from 1, `line`, and `envelope`, null unless the line is an object."""
    lines = records.select(
        "*", F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    ).drop("body")
    schema = f"{ENVELOPE_SCHEMA}, payload string" if with_payload else ENVELOPE_SCHEMA
    return with_json_object(
        lines.withColumn("line_no", F.col("line_no") + 1),
        F.col("line"),
        schema,
        "envelope",
    )


def decode_lanes(
    tagged_records: DataFrame, lanes: Sequence[Lane], members: Sequence[str] = ()
) -> DataFrame:
    """One row per non-blank line of lane-tagged records: a parsed event, or the `rejected` text of a broken line.

    Missing members become '', and an unreadable event time becomes the arrival time. Further string `members` of the
    payload are added as columns, and share their parse with its status and message.
    """
    keeping = [lane.name for lane in lanes if lane.keep_payload]
    remapped = {
        lane.name
        for lane in lanes
        if lane.mapping.keys() & {*_PAYLOAD_TEXT_FIELDS, "payload_json"}
    }
    sharing = [name for name in keeping if members and name not in remapped]
    envelope = F.col("envelope")
    lines = decode_lines(tagged_records, with_payload=bool(keeping))
    lines = lines.where(envelope.isNotNull() | ~F.col("line").rlike(_BLANK_LINE))
    lines = lines.withColumn(
        "shared",
        F.col("lane").isin(sharing) & _has_plain_payload() if sharing else F.lit(False),
    )
    shared = F.col("shared")
    found = {
        name: preserve_number_literal(envelope[name], F.col("line"), name)
        for name in ENVELOPE_FIELDS
    }
    # A fractional number is no readable time, however it is written.
    found["ts_event"] = envelope["ts_event"]
    if keeping:
        # As text, an object and a string that holds one look alike; reading it as a struct tells them apart.
        wanted = (
            F.col("lane").isin(keeping) & envelope["payload"].startswith("{") & ~shared
        )
        lines = lines.withColumn(
            "payload", F.when(wanted, F.from_json("line", _PAYLOAD_SCHEMA)["payload"])
        )
        found |= {
            name: string_value(F.col("payload")[name]) for name in _PAYLOAD_TEXT_FIELDS
        }
        found["payload_json"] = F.when(
            shared | F.col("payload").isNotNull(), envelope["payload"]
        )

    def text(column: str, default: str = "") -> Column:
        value = found.get(column, F.lit(default))
        for lane in lanes:
            if column in lane.mapping:
                value = F.when(
                    F.col("lane") == lane.name,
                    F.expr(lane.mapping[column]).cast("string"),
                ).otherwise(value)
        return F.coalesce(value, F.lit(default))

    precise = [lane.name for lane in lanes if lane.keep_millis]
    stated = parse_event_time(
        text("ts_event"), F.col("lane").isin(precise) if precise else None
    )
    decoded = lines.select(
        "record_id",
        "line_no",
        F.coalesce(stated, "ts_ingest").alias("ts_event"),
        "ts_ingest",
        F.col("lane").alias("source"),
        *(text(column).alias(column) for column in ("event_type", "ns", "event_id")),
        F.lower(text("severity")).alias("severity"),
        text("op").alias("op"),
        *(
            F.when(~shared, text(column)).alias(column)
            for column in _PAYLOAD_TEXT_FIELDS
        ),
        text("payload_json", "{}").alias("payload_json"),
        F.when(envelope.isNull(), F.col("line")).alias("rejected"),
    )
    return _with_payload_fields(decoded, lanes, members) if members else decoded


def parsed_events(decoded: DataFrame) -> DataFrame:
    """The accepted lines of `decode_lanes`, each with the record and line that it came from."""
    return decoded.where(F.col("rejected").isNull()).drop("rejected")


def rejected_lines(decoded: DataFrame) -> DataFrame:
    """The broken lines of `decode_lanes`, with the reason: 'not_object' for other JSON, else 'not_json'."""
    line = F.col("rejected")
    return decoded.where(line.isNotNull()).select(
        "record_id",
        "line_no",
        F.col("source").alias("lane"),
        "ts_ingest",
        line.alias("line"),
        F.when(is_json(line), "not_object").otherwise("not_json").alias("reason"),
    )


def event_times(records: DataFrame) -> DataFrame:
    """The event time of every envelope, and whether it fell back to the arrival time."""
    envelopes = decode_lines(records).where(F.col("envelope").isNotNull())
    return envelopes.withColumn("stated", parse_event_time("envelope.ts_event")).select(
        "record_id",
        "line_no",
        F.coalesce("stated", "ts_ingest").alias("ts_event"),
        F.col("stated").isNull().alias("fell_back"),
    )


def profile_fields(tagged_records: DataFrame, lanes: Sequence[Lane]) -> DataFrame:
    """Per lane and `member` that its senders write, also inside the payload: in how many `messages`, and when.

    `kept` says whether the member reaches the parsed table without a mapping. Ingest ignores unknown members, so
    this is where a new or renamed one shows.
    """
    lines = decode_lines(tagged_records).where(F.col("envelope").isNotNull())
    payload = F.from_json("line", "payload map<string, string>")["payload"]
    nested = F.transform(
        F.map_keys(payload), lambda name: F.concat(F.lit("payload."), name)
    )
    names = F.array_union(F.json_object_keys("line"), F.coalesce(nested, F.array()))
    seen = (
        lines.select("lane", "ts_ingest", F.explode(names).alias("member"))
        .groupBy("lane", "member")
        .agg(
            F.count("*").alias("messages"),
            F.min("ts_ingest").alias("first_ts"),
            F.max("ts_ingest").alias("last_ts"),
        )
    )
    keeping = F.col("lane").isin([lane.name for lane in lanes if lane.keep_payload])
    in_payload = F.substring_index("member", ".", 1) == "payload"
    return seen.withColumn(
        "kept", F.col("member").isin(*ENVELOPE_FIELDS) | (keeping & in_payload)
    )


def serialize_events(events: DataFrame, lanes: Sequence[Lane]) -> DataFrame:
    """The events of `lanes` as messages that a lane can take in again: `topic`, and the envelope as `value`."""
    envelope = F.struct(
        "ts_event",
        *fill_null_strings("source", "event_type", "ns", "event_id", "severity", "op"),
        F.struct(*fill_null_strings("status", "message")).alias("payload"),
    )
    addressed = _filter_and_map(
        events, "source", "topic", [(lane.name, lane.topic) for lane in lanes]
    )
    return addressed.select(
        "topic", F.to_json(envelope, _ENVELOPE_TIME_OPTIONS).alias("value")
    )


def _has_plain_payload() -> Column:
    """Whether the payload is surely an object whose text gives the same status and message as the line does.

    A string that holds an object has an escape at or after its brace, and a huge number is printed as "Infinity".
    A status or message that holds an object can end the reading of the line early. The patterns cost nearly as much
    as a parse, so they run only on lines with an escape or a third object.
    """
    line = F.col("line")
    payload = null_to_empty("envelope.payload")
    escaped = line.contains("\\") & line.rlike(_ESCAPED_OBJECT_OR_NAME)
    nested = (F.size(F.split(line, r"\{", 4)) == 4) & line.rlike(_NESTED_PAYLOAD_TEXT)
    return payload.startswith('{"') & ~(escaped | nested | payload.contains("Infinity"))


def _with_payload_fields(
    decoded: DataFrame, lanes: Sequence[Lane], members: Sequence[str]
) -> DataFrame:
    """Add the payload's string `members`, and fill in a status or message that is still null."""
    known = {name: f"_known_{name}" for name in _PAYLOAD_TEXT_FIELDS}
    printed = not any("payload_json" in lane.mapping for lane in lanes)
    rows = with_string_members(
        decoded.withColumnsRenamed(known),
        "payload_json",
        *known,
        *members,
        printed=printed,
    )
    return rows.withColumns(
        {name: F.coalesce(known[name], name) for name in known}
    ).select(*decoded.columns, *members)


def _filter_and_map(
    rows: DataFrame, column: str, into: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """An inner join with a few configured pairs, as a filter that reaches the scan and a literal map."""
    values = defaultdict(list)
    for key, value in pairs:
        values[key].append(value)
    entries: list[Column] = [F.lit(item) for entry in values.items() for item in entry]
    mapping = F.create_map(*entries).cast("map<string, array<string>>")
    return rows.where(F.col(column).isin(list(values))).withColumn(
        into, F.explode(mapping[F.col(column)])
    )
