"""Reliability plans for alerts, incidents and failed orders: ownership, preceding events and response times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import (
    causes,
    entities,
    episodes,
    incidents,
    mapping,
    objectives,
    services,
)
from lanewise.operators.skew import ensure_parallelism
from lanewise.plans.inputs import (
    NOW,
    ORDER_LANE,
    PERIOD,
    events,
    read_repartitioned_events,
)
from lanewise.sources.datasets import read_table, read_tables
from lanewise.warehouse import Warehouse, layers


def alerts_with_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its service's team and tier."""
    return services.alerts_with_service(
        *read_tables(spark, data_dir, "parsed_events", "dim_service")
    )


def alerts_cross_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Splunk and Dynatrace alerts per day, service and host."""
    return services.alerts_cross_source(
        events(spark, data_dir), "splunk_alerts", "dynatrace_alerts"
    )


def fact_alerts_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per severity, namespace and service."""
    return services.alerts_per_service(events(spark, data_dir))


def fact_mttd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to detect (MTTD) per service, from a logged error to the next raised alert."""
    return services.mean_time_to_detect(events(spark, data_dir))


def fact_mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to resolve (MTTR) per service, from declaring an incident to closing it."""
    return incidents.mean_time_to_resolve(events(spark, data_dir))


def fact_change_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each service's deploys that failed, were reverted or were followed by an incident."""
    return incidents.change_failure_rate(events(spark, data_dir))


def service_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logs, alerts, incidents and deploys per service and day, with the owning team."""
    dim_service, severity_map = read_tables(
        spark, data_dir, "dim_service", "severity_map"
    )
    return services.health_daily(
        read_repartitioned_events(spark, data_dir), dim_service, severity_map
    )


def order_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovery counts and times for orders with a failed payment."""
    return entities.order_retry_recovery(events(spark, data_dir))


def deploy_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deploy and incident counts per service and minute, then count incidents within 30 minutes of each deploy."""
    warehouse = Warehouse.scratch(spark)
    parsed = events(spark, data_dir)
    event_type_by_table = {layers.DEPLOYS: "deploy", layers.INCIDENTS: "incident"}
    warehouse.replace_all(
        {
            spec: incidents.count_by_service_minute(parsed, event_type)
            for spec, event_type in event_type_by_table.items()
        }
    )
    return incidents.deploy_incidents(
        warehouse.table(layers.DEPLOYS).read(), warehouse.table(layers.INCIDENTS).read()
    )


def deploys_before_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deploys in the 30 minutes before each incident."""
    return incidents.deploys_before_incidents(events(spark, data_dir))


def api_calls_before_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cloud API calls in the 30 minutes before each outage."""
    return incidents.api_calls_before_outage(events(spark, data_dir))


def incidents_after_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents in the 30 minutes after each ticket was opened."""
    return incidents.incidents_after_tickets(
        *read_tables(spark, data_dir, "parsed_tickets", "parsed_events")
    )


def db_events_before_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order database events in the 30 minutes before each ticket was opened."""
    tickets = read_table(spark, data_dir, "parsed_tickets")
    return incidents.db_events_before_tickets(
        tickets, events(spark, data_dir, ORDER_LANE)
    )


def outage_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the types of deploy, API call and database change preceding each incident, most likely cause first."""
    return causes.rank_causes(read_repartitioned_events(spark, data_dir))


def monitor_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    monitors: tuple[str, str] = ("splunk_hooks", "dynatrace_hooks"),
    match_keys: Mapping[str, Sequence[str]] = episodes.MATCH_KEYS,
    max_gap: timedelta = episodes.MAX_GAP,
) -> DataFrame:
    """Sessionize both monitors' webhooks into episodes per service, host and pod, with the first monitor's lead time."""
    records, mappings = read_tables(spark, data_dir, "vendor_messages", "lane_mappings")
    alerts = mapping.parse_mapped_events(
        ensure_parallelism(records), mappings.where(F.col("lane").isin(*monitors))
    )
    return episodes.sessionize_alerts(alerts, *monitors, match_keys, max_gap)


def slo_error_budget(
    spark: SparkSession,
    data_dir: str,
    allowed_error_ratio: float = objectives.ALLOWED_ERROR_RATIO,
    start: datetime = PERIOD[0] + timedelta(days=7),
    end: datetime = NOW,
) -> DataFrame:
    """Materialize hourly log counts per service and use them to compute the error budget burn rate."""
    hourly_counts = objectives.service_logs_hour(
        read_repartitioned_events(spark, data_dir),
        read_table(spark, data_dir, "severity_map"),
    )
    stored_counts = (
        Warehouse.scratch(spark)
        .table(layers.SERVICE_LOGS)
        .replace(hourly_counts)
        .read()
    )
    return objectives.error_budget(stored_counts, start, end, allowed_error_ratio)
