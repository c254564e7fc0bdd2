"""File-based topics in JSON Lines format: ingest a lane from a directory, and publish to one directory per topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import timestamp_lit
from lanewise.session import setting
from lanewise.sources.files import Folder

PUBLISHED_SCHEMA = (
    "ts_event string, source string, event_type string, ns string, event_id string, severity string, op string, "
    "payload struct<status: string, message: string>, topic string"
)

_OPEN_FILES_PER_TASK = 256


def read_records(
    spark: SparkSession, path: str, topic: str, ts_ingest: datetime
) -> DataFrame:
    """Read each line under `path` as a broker record for `topic`. Files provide no offsets or ingestion timestamps."""
    _require_folder(spark, path)
    return _as_records(
        spark.read.schema("value string").text(path, lineSep="\n"),
        topic,
        timestamp_lit(ts_ingest),
    )


def stream_records(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Stream lines from files arriving under `path`, using the micro-batch timestamp as the ingestion time."""
    _require_folder(spark, path)
    return _as_records(
        spark.readStream.text(path, lineSep="\n"), topic, F.current_timestamp()
    )


def write_topics(messages_df: DataFrame, path: str) -> None:
    """Append each row's `value` as a line under `<path>/topic=<topic>`, creating missing directories.

    Each task keeps one file writer open per topic, which avoids buffering and sorting rows by topic. A task falls
    back to sorting its remaining rows only when it reaches `spark.sql.maxConcurrentOutputFileWriters` topics.
    """
    with setting(
        messages_df.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_OPEN_FILES_PER_TASK),
    ):
        messages_df.select("topic", "value").write.mode("append").partitionBy(
            "topic"
        ).text(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes from the topic partitions under `path`, flattening the payload fields into columns."""
    envelopes_df = spark.read.schema(PUBLISHED_SCHEMA).json(
        path, lineSep="\n", mode="FAILFAST"
    )
    return envelopes_df.select(
        "topic", *envelopes_df.drop("topic", "payload").columns, "payload.*"
    )


def _require_folder(spark: SparkSession, path: str) -> None:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is no folder {path} to feed from")


def _as_records(lines_df: DataFrame, topic: str, ts_ingest: Column) -> DataFrame:
    return lines_df.select(
        F.lit(None).cast("bigint").alias("record_id"),
        F.lit(topic).alias("topic"),
        ts_ingest.alias("ts_ingest"),
        F.col("value").alias("body"),
    )
