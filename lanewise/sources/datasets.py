"""Readers for input tables, each stored as `<name>.parquet` in a data directory and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "parsed_events": (
        "ts_event timestamp, ts_ingest timestamp, source string, event_type string, ns string, event_id string, "
        "severity string, op string, status string, message string, payload_json string"
    ),
    "lane_messages": "record_id bigint, topic string, ts_ingest timestamp, body string",
    "cdc_records": "record_id bigint, topic string, ts_ingest timestamp, record_key string, body string",
    "parsed_commits": (
        "commit_sha string, commit_ts timestamp, ticket_id string, author string, repo string, message string"
    ),
    "parsed_tickets": (
        "ticket_id string, ts_event timestamp, ts_ingest timestamp, ns string, status string, service string"
    ),
    "ticket_texts": "ticket_id string, summary string, embedding array<float>",
    "team_comments": (
        "comment_id bigint, ts_event timestamp, channel string, author string, body string, embedding array<float>"
    ),
    "surprisal_scores": "ns string, event_type string, op string, status string, asof_ts timestamp, surprisal float",
    "dim_service": "service string, team string, tier int, repo string, host_prefix string",
    "lane_registry": "lane string, topic string, facts array<string>",
    "severity_map": "vendor_severity string, standard_severity string",
    "vendor_messages": "record_id bigint, topic string, ts_ingest timestamp, body string",
    "lane_mappings": (
        "topic string, lane string, event_type string, items_path array<string>, ts_event_path array<string>, "
        "ns_path array<string>, event_id_path array<string>, severity_path array<string>, op_path array<string>, "
        "status_path array<string>, message_path array<string>, service_path array<string>, host_path array<string>, "
        "pod_path array<string>, create_words array<string>, update_words array<string>, delete_words array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table stored as either a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    return stream_folder(spark, f"{data_dir}/{{{name}.parquet}}", name, max_batch_bytes)


def stream_folder(
    spark: SparkSession, path: str, table_name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving under `path`, oldest first, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)
