"""Plans for batch ingestion of broker records and for republishing events as messages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.lanes import BASIC_FACTS, Lane
from lanewise.operators import parsing
from lanewise.operators.dimensions import DIMENSIONS
from lanewise.operators.merging import union_all
from lanewise.operators.skew import ensure_parallelism
from lanewise.operators.views import EVENT_COLUMNS
from lanewise.plans.inputs import (
    CAPTURED_COLLECTIONS,
    ORDER_LANE,
    events,
    registered_lanes,
)
from lanewise.sources import jsonl
from lanewise.sources.datasets import read_table, read_tables
from lanewise.warehouse import Warehouse, facts, ingest, layers

CORE_VIEWS = (
    "parsed_all",
    "vw_events",
    "vw_alerts",
    "vw_changes",
    "vw_events_rate_minute",
    "vw_latency_p95_minute",
)


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's event time from mixed timestamp formats, falling back to its ingest time."""
    return parsing.event_times(
        ensure_parallelism(read_table(spark, data_dir, "lane_messages"))
    )


def lane_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lane's JSON fields: frequency, first-seen time and whether ingest retains them."""
    records = ensure_parallelism(read_table(spark, data_dir, "lane_messages"))
    lanes = registered_lanes(spark, data_dir)
    return parsing.profile_fields(parsing.tag_lanes(records, lanes), lanes)


def lane_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each registered lane's messages into its parsed table and return the events from all lanes."""
    warehouse = Warehouse.scratch(spark)
    ingest.rebuild_parsed(
        warehouse,
        read_table(spark, data_dir, "lane_messages"),
        registered_lanes(spark, data_dir),
    )
    return warehouse.events()


def quarantine_broken_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages, quarantining malformed lines, and return the quarantined rows with their failure reasons."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest(
        warehouse,
        read_table(spark, data_dir, "lane_messages"),
        registered_lanes(spark, data_dir, facts=()),
    )
    return warehouse.table(layers.QUARANTINE).read()


def raw_land_and_reparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land messages unmodified in the raw table, then parse them from it, retaining the payload."""
    warehouse = Warehouse.scratch(spark)
    lanes = registered_lanes(spark, data_dir, keep_payload=True)
    ingest.land_raw(warehouse, read_table(spark, data_dir, "lane_messages"), lanes)
    ingest.reparse_raw(warehouse, lanes)
    return warehouse.table(layers.PARSED).read().drop(*DIMENSIONS)


def ingest_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events with their join dimensions as columns, and build service facts and views from those alone."""
    warehouse = Warehouse.scratch(spark)
    warehouse.save("dim_service", read_table(spark, data_dir, "dim_service"))
    lanes = registered_lanes(spark, data_dir, keep_payload=True)
    ingest.rebuild_parsed(
        warehouse, read_table(spark, data_dir, "lane_messages"), lanes
    )
    facts.rebuild_service_facts(warehouse)
    warehouse.catalog().register(["vw_changes_by_service", "vw_alerts_by_service"])
    id_columns = (
        "record_id",
        "line_no",
        "ts_event",
        "source",
        "event_type",
        "ns",
        "event_id",
    )
    return (
        warehouse.table(layers.PARSED)
        .read()
        .select(*id_columns, *DIMENSIONS)
        .drop("pod")
    )


def lane_mapping_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest webhooks with vendor-specific JSON schemas using each lane's field mapping."""
    warehouse = Warehouse.scratch(spark)
    ingest.rebuild_mapped(
        warehouse, *read_tables(spark, data_dir, "vendor_messages", "lane_mappings")
    )
    parsed = (
        warehouse.table(layers.PARSED).read().withColumnRenamed("line_no", "item_no")
    )
    return parsed.select(
        "record_id", "item_no", *EVENT_COLUMNS, "service", "host", "pod"
    ).drop("payload_json")


def cdc_unwrap(
    spark: SparkSession,
    data_dir: str,
    collections: Collection[str] = CAPTURED_COLLECTIONS,
) -> DataFrame:
    """Ingest CDC records from `collections` as events in the order lane."""
    warehouse = Warehouse.scratch(spark)
    lane = Lane(ORDER_LANE, topic="", facts=())
    ingest.ingest_changes(
        warehouse, read_table(spark, data_dir, "cdc_records"), collections, lane
    )
    return (
        warehouse.table(layers.PARSED).read().drop("line_no", "severity", *DIMENSIONS)
    )


def bootstrap_add_lane(
    spark: SparkSession, data_dir: str, first_lane: str = ORDER_LANE
) -> DataFrame:
    """Bootstrap a warehouse with one lane, add the rest, and return the core views' row counts after each stage."""
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "lane_messages")
    lanes = registered_lanes(spark, data_dir, facts=BASIC_FACTS)
    stages = [
        [lane for lane in lanes if lane.name == first_lane],
        [lane for lane in lanes if lane.name != first_lane],
    ]
    row_counts = []
    for stage, new_lanes in enumerate(stages, start=1):
        warehouse.set_up(new_lanes)
        ingest.ingest(warehouse, records, new_lanes)
        # A view's file listing is fixed when it is opened, so later stages do not change these counts.
        catalog = warehouse.catalog()
        row_counts += [
            catalog[view].agg(F.lit(stage), F.lit(view), F.count("*"))
            for view in CORE_VIEWS
        ]
    return union_all(df.toDF("stage", "view_name", "row_count") for df in row_counts)


def publish_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registered lanes' events as JSON Lines, one directory per topic, and read them back."""
    output_dir = Warehouse.scratch(spark).path("topics")
    jsonl.write_topics(
        parsing.serialize_events(
            events(spark, data_dir), registered_lanes(spark, data_dir)
        ),
        output_dir,
    )
    return jsonl.read_published(spark, output_dir)
