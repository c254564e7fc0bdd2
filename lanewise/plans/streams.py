"""Streaming jobs that each run until their input table is fully processed."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.lanes import BASIC_FACTS, Lane, find_lane
from lanewise.operators import rollups, surprisal
from lanewise.plans.inputs import CAPTURED_COLLECTIONS, ORDER_LANE, registered_lanes
from lanewise.sources.datasets import read_table, stream_table
from lanewise.specs import bundled_yaml
from lanewise.streaming.deploy_watch import start_deploy_watch
from lanewise.streaming.documents import current_documents, start_upserts
from lanewise.streaming.lanes import (
    RecordSource,
    start_change_lane,
    start_event_log,
    start_lane,
    start_lanes,
)
from lanewise.streaming.runner import await_termination
from lanewise.streaming.scoring import score_backlog
from lanewise.warehouse import Warehouse, declared, layers

# Cap the input size per micro-batch so that a failure during a backlog reprocesses at most one batch.
MAX_BATCH_BYTES = 256 * 2**30


def stream_lane_parse(
    spark: SparkSession, data_dir: str, lane: str = ORDER_LANE
) -> DataFrame:
    """Stream one lane's topic into its parsed table, and return that table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.add_lanes([find_lane(registered_lanes(spark, data_dir, facts=()), lane)])
    start_lane(warehouse, lane, _make_record_source(spark, data_dir)).awaitTermination()
    return warehouse.events(lane)


def stream_lanes_to_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lanes into their parsed tables and both shared rollups, and return the count rollup."""
    return _run_lanes(spark, data_dir, BASIC_FACTS).table(layers.COUNTS).read()


def stream_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lanes into the shared latency rollup, and return its percentiles per minute."""
    latency_df = (
        _run_lanes(spark, data_dir, ("latency_minute",)).table(layers.LATENCY).read()
    )
    return latency_df.select(*rollups.LATENCY_KEYS, "p50_ms", "p95_ms")


def stream_declared_fact(
    spark: SparkSession, data_dir: str, spec_yaml: str | None = None
) -> DataFrame:
    """Stream all lanes into a fact module defined by a YAML spec. Defaults to event counts per team and severity."""
    warehouse = Warehouse.scratch(spark)
    for lookup_table in ("dim_service", "severity_map"):
        warehouse.save(lookup_table, read_table(spark, data_dir, lookup_table))
    fact = declared.add_module(
        warehouse, spec_yaml or bundled_yaml("fact_team_events_minute")
    )
    warehouse.add_lanes(
        registered_lanes(spark, data_dir, facts=(fact.spec.name,), keep_payload=True)
    )
    await_termination(start_lanes(warehouse, _make_record_source(spark, data_dir)))
    return fact.read()


def lane_version_replay(
    spark: SparkSession, data_dir: str, lane: str = ORDER_LANE
) -> DataFrame:
    """Stream all lanes, replay one as a new version that retains its payload, and return parsed and fact counts."""
    warehouse = _run_lanes(spark, data_dir, ("events_minute",))
    current_lane = find_lane(warehouse.lanes(), lane)
    warehouse.add_lanes(
        [replace(current_lane, version=current_lane.version + 1, keep_payload=True)]
    )
    start_lane(warehouse, lane, _make_record_source(spark, data_dir)).awaitTermination()

    parsed_counts_df = (
        warehouse.events()
        .groupBy(rollups.lane(), "ns")
        .agg(
            F.count("*").alias("parsed_rows"),
            F.count_if(F.col("status") != "").alias("rows_with_status"),
        )
    )
    fact_counts_df = (
        warehouse.table(layers.COUNTS)
        .scan()
        .groupBy("lane", "ns")
        .agg(F.sum("c").alias("fact_events"))
    )
    return parsed_counts_df.join(fact_counts_df, ["lane", "ns"], "full").fillna(0)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into the event log, and count them by date partition, arrival minute and lane."""
    warehouse = Warehouse.scratch(spark)
    start_event_log(
        warehouse, stream_table(spark, data_dir, "parsed_events", MAX_BATCH_BYTES)
    ).awaitTermination()
    event_log_df = warehouse.table(layers.EVENT_LOG).scan()
    by_day_and_minute = event_log_df.groupBy(
        F.col("dt").alias("event_day"), rollups.arrival_minute(), rollups.lane()
    )
    return by_day_and_minute.agg(F.count("*").alias("c"))


def stream_cdc_lane(
    spark: SparkSession,
    data_dir: str,
    collections: Collection[str] = CAPTURED_COLLECTIONS,
) -> DataFrame:
    """Stream CDC records into the order lane's parsed table and per-minute counts, and return the counts."""
    warehouse = Warehouse.scratch(spark)
    lane = Lane(ORDER_LANE, topic="", facts=("events_minute",))
    cdc_df = stream_table(spark, data_dir, "cdc_records", MAX_BATCH_BYTES)
    start_change_lane(warehouse, cdc_df, collections, lane).awaitTermination()
    return warehouse.table(layers.COUNTS).read()


def stream_cdc_upsert(
    spark: SparkSession,
    data_dir: str,
    collections: Collection[str] = CAPTURED_COLLECTIONS,
) -> DataFrame:
    """Upsert a stream of CDC records into the current documents table, and return the non-deleted documents."""
    warehouse = Warehouse.scratch(spark)
    cdc_df = stream_table(spark, data_dir, "cdc_records", MAX_BATCH_BYTES)
    start_upserts(warehouse, cdc_df, collections).awaitTermination()
    return current_documents(warehouse).drop("db", "ns")


def stream_deploy_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deploys and incidents, and return each deploy minute with the incident minutes that followed it."""
    warehouse = Warehouse.scratch(spark)
    start_deploy_watch(
        warehouse, stream_table(spark, data_dir, "parsed_events", MAX_BATCH_BYTES)
    ).awaitTermination()
    return warehouse.table(layers.DEPLOY_INCIDENTS).read()


def stream_surprisal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed events with surprisal scores refreshed hourly, and return the score per event kind and hour."""
    warehouse = Warehouse.scratch(spark)
    score_backlog(warehouse, read_table(spark, data_dir, "parsed_events"))
    return (
        warehouse.table(layers.SCORED_EVENTS)
        .read()
        .groupBy(rollups.arrival_hour(), *surprisal.KIND_KEYS)
        .agg(
            F.count("*").alias("events"), F.max("surprisal_24h").alias("surprisal_24h")
        )
    )


def _make_record_source(spark: SparkSession, data_dir: str) -> RecordSource:
    records_df = stream_table(spark, data_dir, "lane_messages", MAX_BATCH_BYTES)
    return lambda topics: records_df.where(F.col("topic").isin(list(topics)))


def _run_lanes(spark: SparkSession, data_dir: str, facts: tuple[str, ...]) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.add_lanes(registered_lanes(spark, data_dir, facts=facts))
    await_termination(start_lanes(warehouse, _make_record_source(spark, data_dir)))
    return warehouse
