"""Built-in table specs (schema, layout and retention) and the fact modules that lanes can enable."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from lanewise.operators import cdc, rollups, surprisal
from lanewise.operators.dimensions import DIMENSIONS
from lanewise.operators.merging import merge_additive, merge_latest
from lanewise.sources.datasets import SCHEMAS
from lanewise.sources.tables import Retention, TableSpec

# Retention period per layer. Facts are retained longer than their source events.
RAW_RETENTION = Retention(days=3)
PARSED_RETENTION = Retention(days=90)
LATENCY_RETENTION = Retention(days=180)
MINUTE_RETENTION = Retention(days=365)
HOUR_RETENTION = Retention(years=2)


def additive_fact(
    name: str, keys: str, retention: Retention, measure: str = "c"
) -> TableSpec:
    """Build a fact table spec that sums `measure` by `keys`, a DDL string whose first column is the time bucket."""
    key_columns = tuple(column.split()[0] for column in keys.split(","))
    return TableSpec(
        name,
        f"{keys}, {measure} bigint",
        sort_by=key_columns,
        dated_by=key_columns[0],
        lane_column="lane" if "lane" in key_columns else None,
        retention=retention,
        merge=partial(merge_additive, keys=key_columns),
    )


RAW = TableSpec(
    "raw",
    f"{SCHEMAS['lane_messages']}, lane string",
    sort_by=("lane", "record_id"),
    dated_by="ts_ingest",
    lane_column="lane",
    retention=RAW_RETENTION,
)
PARSED = TableSpec(
    "parsed",
    ", ".join(
        [
            "record_id bigint, line_no int",
            SCHEMAS["parsed_events"],
            *(f"{name} string" for name in DIMENSIONS),
        ]
    ),
    sort_by=("ns", "event_type", "ts_event", "event_id"),
    dated_by="ts_event",
    arrived_by="ts_ingest",
    lane_column="source",
    retention=PARSED_RETENTION,
)
QUARANTINE = TableSpec(
    "quarantine",
    "record_id bigint, line_no int, lane string, ts_ingest timestamp, line string, reason string",
    sort_by=("lane", "record_id", "line_no"),
    dated_by="ts_ingest",
    lane_column="lane",
    retention=PARSED_RETENTION,
)
# Events that arrive already parsed. Not partitioned by lane.
EVENT_LOG = TableSpec(
    "event_log",
    SCHEMAS["parsed_events"],
    sort_by=PARSED.sort_by,
    dated_by="ts_event",
    retention=PARSED_RETENTION,
)

_COUNT_KEYS = "ns string, event_type string, op string, lane string"
COUNTS = additive_fact(
    "fact_events_minute_all", f"t_min timestamp, {_COUNT_KEYS}", MINUTE_RETENTION
)
COUNTS_HOUR = additive_fact(
    "fact_events_hour_all", f"t_hour timestamp, {_COUNT_KEYS}", HOUR_RETENTION
)
COUNTS_DAY = additive_fact(
    "fact_events_day_all", f"t_day timestamp, {_COUNT_KEYS}", HOUR_RETENTION
)
COUNTS_PUBLISHED = replace(COUNTS, name="fact_events_minute_published")
COUNTS_HELD = replace(COUNTS, name="fact_events_minute_held")
GATE_REPORT = TableSpec(
    "gate_report",
    "lane string, day date, fact_rows bigint, blank_rows bigint, namespaces bigint, published boolean, "
    "published_events bigint",
    sort_by=("lane",),
    dated_by="day",
    retention=MINUTE_RETENTION,
)
ORDER_FAILURES = additive_fact(
    "fact_order_failures_minute_all",
    "t_min timestamp, ns string, lane string",
    MINUTE_RETENTION,
)
TICKET_STARTS = additive_fact(
    "fact_ticket_starts_hour_all",
    "t_hour timestamp, ns string, lane string",
    HOUR_RETENTION,
)
DEPLOYS = additive_fact(
    "fact_deploys_minute", "t_min timestamp, service string", MINUTE_RETENTION
)
INCIDENTS = additive_fact(
    "fact_incidents_minute", "t_min timestamp, service string", MINUTE_RETENTION
)
SERVICE_LOGS = TableSpec(
    "fact_service_logs_hour",
    "t_hour timestamp, service string, logs bigint, bad bigint",
    sort_by=("t_hour", "service"),
    dated_by="t_hour",
    retention=HOUR_RETENTION,
    partials=(("logs", "sum"), ("bad", "sum")),
)
LAG_HISTOGRAM = TableSpec(
    "state_lag_histogram_minute",
    "t_min timestamp, ns string, lane string, lags array<struct<lag_ms: bigint, n: bigint>>",
    sort_by=rollups.LATENCY_KEYS,
    dated_by="t_min",
    lane_column="lane",
    retention=LATENCY_RETENTION,
    merge=rollups.merge_histograms,
)
# A minute's percentiles are rewritten whenever new lag samples arrive, so the row with the highest `n` is the latest.
LATENCY = TableSpec(
    "fact_latency_minute_all",
    "t_min timestamp, ns string, p50_ms bigint, p95_ms bigint, lane string, n bigint",
    sort_by=rollups.LATENCY_KEYS,
    dated_by="t_min",
    lane_column="lane",
    retention=LATENCY_RETENTION,
    merge=partial(merge_latest, keys=rollups.LATENCY_KEYS, newest_by=["n"]),
)
LATENCY_SKETCHES = TableSpec(
    "state_latency_sketch_hour",
    "t_hour timestamp, lane string, n bigint, sketch binary",
    sort_by=("t_hour", "lane"),
    dated_by="t_hour",
    retention=HOUR_RETENTION,
)
ENTITY_SKETCHES = TableSpec(
    "state_entity_sketch_day",
    "t_day timestamp, ns string, events bigint, sketch binary",
    sort_by=("t_day", "ns"),
    dated_by="t_day",
    retention=HOUR_RETENTION,
)
SCORES = TableSpec(
    "enrich_surprisal_24h",
    "ns string, event_type string, op string, status string, asof_ts timestamp, surprisal double",
    sort_by=surprisal.KIND_KEYS,
    merge=surprisal.newest_scores,
)
SCORE_HISTORY = TableSpec(
    "enrich_surprisal_history",
    SCORES.schema,
    sort_by=("asof_ts", *surprisal.KIND_KEYS),
    dated_by="asof_ts",
    retention=PARSED_RETENTION,
)
SCORE_EVIDENCE = additive_fact(
    "state_surprisal_evidence",
    "last_hour timestamp, first_hour timestamp, ns string, event_type string, op string, status string",
    PARSED_RETENTION,
    "n",
)
SCORED_EVENTS = replace(
    EVENT_LOG, name="events_scored", schema=f"{EVENT_LOG.schema}, surprisal_24h double"
)
DOCUMENTS = TableSpec(
    "documents",
    "db string, ns string, event_id string, ts_event timestamp, ord bigint, record_id bigint, document string",
    sort_by=("db", "ns", "event_id"),
    merge=cdc.newest_versions,
    keys=("db", "ns", "event_id"),
    key_buckets=32,
)
# A minute pair is rewritten whenever either count increases, so the row with the highest counts is the latest.
DEPLOY_INCIDENTS = TableSpec(
    "deploy_incident_minutes",
    "service string, deploy_min timestamp, incident_min timestamp, deploys bigint, incidents bigint",
    sort_by=("deploy_min", "service", "incident_min"),
    dated_by="deploy_min",
    retention=MINUTE_RETENTION,
    merge=partial(
        merge_latest,
        keys=["service", "deploy_min", "incident_min"],
        newest_by=["deploys", "incidents"],
    ),
)


@dataclass(frozen=True)
class FactModule:
    """A shared rollup table that lanes can opt into, and the transform that builds it from parsed events."""

    table: TableSpec
    build: Callable[[DataFrame], DataFrame]


FACT_MODULES = {
    "events_minute": FactModule(COUNTS, rollups.events_minute),
    "latency_minute": FactModule(LATENCY, rollups.latency_minute),
    "order_failures_minute": FactModule(ORDER_FAILURES, rollups.order_failures_minute),
    "ticket_starts_hour": FactModule(TICKET_STARTS, rollups.ticket_starts_hour),
}

# All tables that ingestion writes per-lane rows to.
LANE_TABLES = (
    RAW,
    PARSED,
    QUARANTINE,
    LAG_HISTOGRAM,
    *(module.table for module in FACT_MODULES.values()),
)

BUILT_IN = {
    spec.name: spec
    for spec in (
        *LANE_TABLES,
        *(
            COUNTS_HOUR,
            COUNTS_DAY,
            COUNTS_PUBLISHED,
            COUNTS_HELD,
            GATE_REPORT,
            LATENCY_SKETCHES,
            ENTITY_SKETCHES,
        ),
        *(EVENT_LOG, DEPLOYS, INCIDENTS, DEPLOY_INCIDENTS, DOCUMENTS),
        *(SCORES, SCORE_HISTORY, SCORE_EVIDENCE, SCORED_EVENTS),
    )
}
