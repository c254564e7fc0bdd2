"""Lane definitions: a warehouse's source streams and their parsing and aggregation settings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASIC_FACTS = ("events_minute", "latency_minute")
MAPPABLE_COLUMNS = (
    "ts_event",
    "event_type",
    "ns",
    "event_id",
    "severity",
    "op",
    "status",
    "message",
    "payload_json",
)
MAX_LANES = 10_000

_NAME_PART = re.compile(r"[A-Za-z0-9_-]+")


@dataclass(frozen=True)
class Lane:
    """Configuration for one source stream.

    `facts` lists the built-in or declared fact modules that the lane feeds. With `keep_payload`, the message payload
    populates status, message and payload_json; otherwise it is discarded. With `keep_raw`, raw records are also
    stored so they can be reparsed without the broker. Unless `keep_millis` is set, event times are truncated to
    seconds, which overstates ingestion lag. Incrementing `version` replays the topic.

    `mapping` supports sources that do not use the envelope format. It maps parsed columns to SQL expressions over
    the JSON string `line`, such as `{"event_id": "get_json_object(line, '$.issue.key')"}`.
    """

    name: str
    topic: str
    version: int = 1
    facts: tuple[str, ...] = BASIC_FACTS
    keep_payload: bool = False
    keep_raw: bool = False
    keep_millis: bool = False
    mapping: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_columns := sorted(set(self.mapping) - set(MAPPABLE_COLUMNS)):
            raise ValueError(
                f"lane {self.name} cannot map {', '.join(unknown_columns)}"
            )

    @classmethod
    def define(
        cls, org: str, domain: str, source: str, stream: str, version: int, **options
    ) -> Lane:
        """Create the lane `<source>_<stream>` for the topic `<org>.<domain>.<source>.<stream>.v<version>`."""
        parts = {"org": org, "domain": domain, "source": source, "stream": stream}
        invalid_fields = [
            name
            for name, value in parts.items()
            if not _NAME_PART.fullmatch(value or "")
        ]
        if not isinstance(version, int) or version < 0:
            invalid_fields.append("version")
        if invalid_fields:
            raise ValueError(
                f"lane definition lacks a valid {', '.join(invalid_fields)}"
            )
        topic = f"{org}.{domain}.{source}.{stream}.v{version}"
        return cls(f"{source}_{stream}", topic, version, **options)


def lanes_from_registry(registry_df: DataFrame) -> list[Lane]:
    """Load lanes from a registry table (lane, topic, facts), parsing each version from the topic suffix."""
    rows = (
        registry_df.select("lane", "topic", "facts")
        .orderBy("lane")
        .limit(MAX_LANES + 1)
        .collect()
    )
    if len(rows) > MAX_LANES:
        raise ValueError(f"the registry lists more than {MAX_LANES} lanes")
    return [
        Lane(
            row.lane,
            row.topic,
            _topic_version(row.topic),
            tuple(dict.fromkeys(filter(None, row.facts))),
        )
        for row in rows
    ]


def create_lanes_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a `lane` column and one row per name."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names)).cast("array<string>")).alias("lane")
    )


def find_lane(lanes: Iterable[Lane], name: str) -> Lane:
    """Return the lane with the given name, or raise ValueError if there is none."""
    for lane in lanes:
        if lane.name == name:
            return lane
    raise ValueError(f"unknown lane {name!r}")


def _topic_version(topic: str) -> int:
    version_match = re.search(r"\.v([0-9]+)$", topic)
    return int(version_match[1]) if version_match else 1
