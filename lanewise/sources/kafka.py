"""Kafka source and sink for broker records. Requires Spark's Kafka connector package."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OFFSET_BITS = 48


def reader_options(
    brokers: str, topics: Iterable[str], overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build reader options that subscribe to `topics`. A stream without a checkpoint starts at the earliest offset."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(sorted(set(topics))),
        "startingOffsets": "earliest",
        **(overrides or {}),
    }


def as_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to broker records: record_id, topic, ts_ingest, record_key and body.

    record_id packs the partition and offset, so it is unique within a topic and ordered within a partition.
    ts_ingest is the Kafka record timestamp, so replayed records fall into the same minute buckets. Configure the
    topic with `message.timestamp.type=LogAppendTime` so that the broker sets it.
    """
    return kafka_df.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("record_id"),
        "topic",
        F.col("timestamp").alias("ts_ingest"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("body"),
    )


def read_topics(
    spark: SparkSession,
    brokers: str,
    topics: Iterable[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `topics` as a stream of broker records."""
    return as_records(
        spark.readStream.format("kafka")
        .options(**reader_options(brokers, topics, options))
        .load()
    )


def write_topics(messages_df: DataFrame, brokers: str) -> None:
    """Publish each row's `value` to its `topic`. Delivery is at-least-once: task retries can produce duplicates."""
    messages_df.select("topic", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", brokers
    ).save()
